"""Review aids built on the reconciliation data: pairing unreferenced bank rows
with requests, scoring unusual card activity, and forecasting deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators.matching import greedy_time_match

FORECAST_DAYS = 7
ANOMALY_THRESHOLD = 3.0
# Earlier days a card needs before it is compared with itself.
OWN_DAYS = 5


def fuzzy_bank_request_match(requests: DataFrame, deduped_bank: DataFrame,
                             cfg: ReconConfig) -> DataFrame:
    """Pairs bank rows without a reference with partner requests without one,
    by card, amount and a deposit time at most ``cfg.match_window_seconds``
    apart, one to one and closest first."""
    sf = (F.col("agg_id") == cfg.partner) & F.col("processing_status").isin(cfg.success,
                                                                            cfg.failed)
    first = (requests.groupBy("log_id")
             .agg(F.max(F.col("ref_no").isNotNull()).alias("has_ref"),
                  F.min(F.when(sf, F.struct("log_date_time", "card_no", "amount"))).alias("e"))
             .where(~F.col("has_ref") & F.col("e").isNotNull()
                    & F.col("e.card_no").isNotNull() & F.col("e.amount").isNotNull()))
    left = first.select(F.col("log_id").alias("id"),
                        F.concat_ws("|", "e.card_no", F.col("e.amount").cast("string")).alias("key"),
                        F.col("e.log_date_time").alias("ts"))
    bank = deduped_bank.where(F.col("transaction_id").isNull() & F.col("cdm_card_num").isNotNull())
    right = bank.select(F.concat_ws("#", "source_file", F.col("sheet_row").cast("string"))
                        .alias("id"),
                        F.concat_ws("|", "cdm_card_num", F.col("transaction_amount").cast("string"))
                        .alias("key"),
                        F.col("transaction_date").alias("ts"),
                        F.struct(F.col("source_file").alias("a"), F.col("sheet_row").alias("b"))
                        .alias("tie"))
    pairs = greedy_time_match(left, right, cfg.match_window_seconds)
    # the bank row id is "<file>#<row>": split at the last '#' instead of joining back
    row = F.substring_index("right_id", "#", -1)
    source_file = F.expr("substring(right_id, 1, length(right_id) - "
                         "length(substring_index(right_id, '#', -1)) - 1)")
    return pairs.select(F.col("left_id").alias("log_id"), source_file.alias("source_file"),
                        row.cast("int").alias("sheet_row"), "gap_seconds")


def card_deposit_anomaly_scores(requests: DataFrame, deduped_bank: DataFrame,
                                cfg: ReconConfig) -> DataFrame:
    """Scores every card-day of the partner's deposits for unusual behaviour.

    Features per card and UTC day: successful deposit count and amount, failed
    attempts, and bank rows reported for the card that day. ``z_own`` compares
    the day's amount with the card's own earlier days, ``z_peer`` with all
    cards that day; ``score`` is the larger magnitude, plus the share of the
    day's deposits the bank did not report. Card-days at or above the review
    threshold are ``flagged``. The peer statistics are one row per day, joined
    back, so no task ever holds a whole day's cards.
    """
    part = requests.where((F.col("agg_id") == cfg.partner) & F.col("card_no").isNotNull())
    ok = F.col("processing_status") == cfg.success
    days = (part.groupBy("card_no", C.utc_day("log_date_time").alias("day"))
            .agg(F.count_if(ok).alias("deposit_count"),
                 C.total(F.coalesce(F.sum(F.when(ok, F.col("amount"))), F.lit(0))).alias("amount"),
                 F.count_if(F.col("processing_status") == cfg.failed).alias("failed_count")))
    bank = (deduped_bank.where(F.col("cdm_card_num").isNotNull())
            .groupBy(F.col("cdm_card_num").alias("b_card"),
                     C.utc_day("transaction_date").alias("b_day"))
            .agg(F.count(F.lit(1)).alias("bank_rows")))
    days = (days.join(bank, (days.card_no == bank.b_card) & (days.day == bank.b_day), "left")
            .drop("b_card", "b_day").withColumn("bank_rows", F.coalesce("bank_rows", F.lit(0))))
    amount = F.col("amount").cast("double")
    own = Window.partitionBy("card_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # A short or steady history says little about spread: it takes OWN_DAYS earlier days to
    # judge a card by itself, and a spread of at least a quarter of its mean is assumed.
    days = (days.withColumn("own_mean", F.when(F.count(amount).over(own) >= OWN_DAYS, F.avg(amount).over(own)))
            .withColumn("own_std", F.greatest(F.stddev_samp(amount).over(own), F.col("own_mean") / 4, F.lit(1.0))))
    peers = days.groupBy(F.col("day").alias("p_day")).agg(F.avg(amount).alias("peer_mean"),
                                                          F.stddev_samp(amount).alias("peer_std"))
    days = days.join(F.broadcast(peers), days.day == peers.p_day, "inner")

    def z(mean, std):
        return F.when(F.col(mean).isNotNull() & (F.col(std) > 0), (amount - F.col(mean)) / F.col(std)).otherwise(F.lit(0.0))

    unreported = F.when(F.col("deposit_count") > 0,
                        F.greatest(F.lit(0.0), (F.col("deposit_count") - F.col("bank_rows"))
                                   / F.col("deposit_count"))).otherwise(F.lit(0.0))
    out = days.select("card_no", "day", F.col("deposit_count").cast("bigint"), "amount",
                      F.col("failed_count").cast("bigint"), F.col("bank_rows").cast("bigint"),
                      z("own_mean", "own_std").alias("z_own"),
                      z("peer_mean", "peer_std").alias("z_peer"), unreported.alias("unreported"))
    score = F.greatest(F.abs("z_own"), F.abs("z_peer")) + F.col("unreported")
    return (out.withColumn("score", score)
            .withColumn("flagged", F.col("score") >= F.lit(ANOMALY_THRESHOLD)))


def daily_deposit_forecast(requests: DataFrame, cfg: ReconConfig,
                           horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecasts each partner's successful deposit count and amount for the
    ``horizon`` days after the last complete day of the log.

    Days at the end of the log that hold less than half of a usual day's deposits are
    still coming in. They are left out, and all partners are forecast from the same day.

    Per partner: a least-squares trend over the daily totals (built-in
    regression aggregates) plus the average residual of each weekday. The fit
    tables hold one row per partner (and weekday), so every join is small.
    """
    ok = F.col("agg_id").isin(*cfg.partners) & (F.col("processing_status") == cfg.success)
    daily = (requests.where(ok)
             .groupBy(F.col("agg_id").alias("partner"), C.utc_day("log_date_time").alias("day"))
             .agg(F.count(F.lit(1)).cast("double").alias("n"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amt"))
             .withColumn("x", F.datediff("day", F.lit("1970-01-01").cast("date")).cast("double")))
    # one row per calendar day, so the window over all of them stays small
    everything = Window.partitionBy(F.lit(1))
    complete = (daily.groupBy("day").agg(F.sum("n").alias("all"))
                .withColumn("usual", F.percentile("all", F.lit(0.5)).over(everything))
                .withColumn("last_day", F.max(F.when(F.col("all") >= F.col("usual") / 2, F.col("day"))).over(everything))
                .where("day <= last_day").select("day", "last_day"))
    daily = daily.join(complete, "day")
    fit = (daily.groupBy("partner")
           .agg(F.regr_slope("n", "x").alias("bn"), F.regr_intercept("n", "x").alias("an"),
                F.regr_slope("amt", "x").alias("ba"), F.regr_intercept("amt", "x").alias("aa"),
                F.avg("n").alias("mn"), F.avg("amt").alias("ma"),
                F.max("last_day").alias("last_day"), F.count(F.lit(1)).alias("basis_days")))

    def trend(a, b, mean, x):
        return F.coalesce(F.col(a) + F.col(b) * x, F.col(mean))

    resid = (daily.join(fit, "partner")
             .groupBy("partner", F.dayofweek("day").alias("dow"))
             .agg(F.avg(F.col("n") - trend("an", "bn", "mn", F.col("x"))).alias("rn"),
                  F.avg(F.col("amt") - trend("aa", "ba", "ma", F.col("x"))).alias("ra")))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    ahead = ahead.withColumn("day", F.date_add("last_day", F.col("k")))
    ahead = ahead.withColumn("x", F.datediff("day", F.lit("1970-01-01").cast("date"))
                             .cast("double"))
    ahead = ahead.join(resid, (ahead.partner == resid.partner)
                       & (F.dayofweek(ahead.day) == resid.dow), "left").drop(resid.partner)
    count = F.greatest(F.lit(0.0), trend("an", "bn", "mn", F.col("x")) + F.coalesce("rn", F.lit(0.0)))
    amt = F.greatest(F.lit(0.0), trend("aa", "ba", "ma", F.col("x")) + F.coalesce("ra", F.lit(0.0)))
    return ahead.select("partner", "day", F.col("k").alias("days_ahead"),
                        F.round(count, 1).alias("forecast_count"),
                        C.total(F.round(amt, 2)).alias("forecast_amount"),
                        F.col("basis_days").cast("bigint"))
