"""Approximate profiles of deposits: distinct cards, amount quantiles, latency
quantiles and heavy-hitter cards.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
built into Spark; both merge partial sketches, so memory per group is fixed by
the accuracy, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C

# Relative standard deviation of the distinct-count sketch (1%, so 5% is five deviations).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000_000


def approx_distinct_cards_per_day(requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Approximate distinct deposit cards per UTC day and partner."""
    rows = requests.where(F.col("agg_id").isin(*cfg.partners) & F.col("card_no").isNotNull())
    return (rows.groupBy(C.utc_day("log_date_time").alias("day"), F.col("agg_id").alias("partner"))
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.approx_count_distinct("card_no", DISTINCT_RSD).cast("double")
                 .alias("approx_card_count")))


def deposit_amount_quantiles(requests: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful deposit amounts."""
    rows = requests.where(F.col("agg_id").isin(*cfg.partners)
                          & (F.col("processing_status") == cfg.success)
                          & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (rows.groupBy(F.col("agg_id").alias("partner"))
           .agg(F.count(F.lit(1)).alias("amount_count"), q.alias("q")))
    return agg.select("partner", "amount_count", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_credit_latency_quantiles(latency: DataFrame) -> DataFrame:
    """Approximate daily median and 95th percentile of request-to-credit latency."""
    q = F.percentile_approx("latency_seconds", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = (latency.groupBy(C.utc_day("logged_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("credited_requests"), q.alias("q")))
    return agg.select("day", "credited_requests", F.col("q")[0].cast("double").alias("p50_seconds"),
                      F.col("q")[1].cast("double").alias("p95_seconds"))


def approx_top_cards(requests: DataFrame, cfg: ReconConfig, share: float = 0.01) -> DataFrame:
    """Cards carrying at least ``share`` of all successful partner deposits.

    Counting per card is a map-side-combined aggregate, so it is exact at no
    extra cost; the total is one scalar computed first, and the threshold is a
    literal filter. The counts returned are exact (well inside any error bound).
    """
    rows = requests.where((F.col("agg_id") == cfg.partner)
                          & (F.col("processing_status") == cfg.success)
                          & F.col("card_no").isNotNull())
    total = rows.count()
    per_card = rows.groupBy("card_no").agg(F.count(F.lit(1)).alias("n"))
    return (per_card.where(F.col("n") >= F.lit(share * total))
            .select("card_no", F.col("n").cast("double").alias("approx_count")))
