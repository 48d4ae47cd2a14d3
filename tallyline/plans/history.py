"""Reports over the whole history: every day at once, per partner, per month.

The all-days reports compute in one job what the daily reports give one day
at a time, by carrying the day as a grouping key through every step. The
restartable history jobs write one partition per day and can resume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators.topups import accepted_topups
from tallyline.plans import reports
from tallyline.schemas import TOTAL
from tallyline.sinks import tables as sinks


def partner_daily_tracker(requests: DataFrame, ledger: DataFrame, approvals: DataFrame,
                          topups: DataFrame, cfg: ReconConfig, start: date | None = None,
                          end: date | None = None) -> DataFrame:
    """Daily control totals per partner: requests by status against ledger credits
    and accepted top-ups. One row per day and partner with requests that day.

    Ledger credits are attributed to a partner by their comment text, top-ups
    by the request's partner; all sources fold into one aggregate.
    """
    partners = list(cfg.partners)
    req = requests.where(F.col("agg_id").isin(*partners))
    if start is not None:
        req = req.where(C.in_days("log_date_time", start, end))
    req = req.select(C.utc_day("log_date_time").alias("day"), F.col("agg_id").alias("partner"),
                     F.lit("request").alias("source"), F.col("processing_status").alias("status"),
                     C.total("amount").alias("amount"))

    by_comment = F.create_map(*[x for p in partners for x in (F.lit(cfg.credit_comment(p)),
                                                              F.lit(p))])
    led = ledger.where(F.col("comments").isin(*[cfg.credit_comment(p) for p in partners]))
    if start is not None:
        led = led.where(C.in_days("transfer_date", start, end))
    led = led.select(C.utc_day("transfer_date").alias("day"),
                     by_comment[F.col("comments")].alias("partner"),
                     F.lit("ledger").alias("source"), F.lit(None).cast("string").alias("status"),
                     C.total("amount_transferred").alias("amount"))

    top = (accepted_topups(approvals, topups, requests, cfg, start, end, by_day=True)
           .where(F.col("reason").isin(*partners))
           .select("day", F.col("reason").alias("partner"), F.lit("topup").alias("source"),
                   F.lit(None).cast("string").alias("status"), "amount"))

    rows = req.unionByName(led).unionByName(top)

    def zsum(source, status=None):
        cond = F.col("source") == source
        if status is not None:
            cond = cond & (F.col("status") == status)
        return C.total(F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)))

    agg = (rows.groupBy("day", "partner")
           .agg(F.count_if(F.col("source") == "request").alias("request_count"),
                zsum("request", cfg.success).alias("success_amount"),
                zsum("request", cfg.failed).alias("failed_amount"),
                zsum("ledger").alias("ledger_amount"),
                zsum("topup").alias("topup_amount"))
           .where(F.col("request_count") > 0))
    return agg.select(
        "day", "partner", F.col("request_count").cast("bigint").alias("request_count"),
        "success_amount", "failed_amount", "ledger_amount", "topup_amount",
        C.total(F.col("success_amount") - F.col("ledger_amount") - F.col("topup_amount"))
        .alias("diff_credited"))


def monthly_rollup(partner_daily: DataFrame) -> DataFrame:
    """Month totals per partner, summed from the daily per-partner control totals."""
    sums = ["request_count", "success_amount", "failed_amount", "ledger_amount", "topup_amount",
            "diff_credited"]
    agg = (partner_daily.groupBy(C.month_start("day").alias("month"), "partner")
           .agg(F.count(F.lit(1)).alias("day_count"), *[F.sum(c).alias(c) for c in sums]))
    return agg.select("month", "partner", "day_count",
                      F.col("request_count").cast("bigint").alias("request_count"),
                      *[C.total(c).alias(c) for c in sums[1:]])


def statement_variance(requests: DataFrame, statement: DataFrame, cfg: ReconConfig,
                       start: date | None = None, end: date | None = None) -> DataFrame:
    """Each day's net partner request amount against the bank statement's
    settlement credits for it, which carry the next day's value date."""
    start = start or cfg.start
    end = end or cfg.end
    req = reports.partner_requests(requests, cfg, start, end).select(
        C.utc_day("log_date_time").alias("day"), F.lit(True).alias("is_request"),
        F.when(F.col("processing_status").isin(cfg.success, cfg.failed), F.col("amount"))
        .cast(TOTAL).alias("request_amount"),
        F.lit(None).cast(TOTAL).alias("credit_amount"))
    settled = statement.where(F.col("narration").startswith(cfg.settlement_prefix)).select(
        F.date_sub(F.col("value_date"), 1).alias("day"), F.lit(False).alias("is_request"),
        F.lit(None).cast(TOTAL).alias("request_amount"), C.total("credit_amount")
        .alias("credit_amount"))
    settled = settled.where(F.col("day").between(F.lit(start), F.lit(end)))
    agg = (req.unionByName(settled).groupBy("day")
           .agg(F.count_if("is_request").alias("n"),
                C.total(F.coalesce(F.sum("request_amount"), F.lit(0))).alias("net_request_amount"),
                C.total(F.coalesce(F.sum("credit_amount"), F.lit(0)))
                .alias("statement_credit_amount"))
           .where(F.col("n") > 0))
    return agg.select("day", "net_request_amount", "statement_credit_amount",
                      C.total(F.col("net_request_amount") - F.col("statement_credit_amount"))
                      .alias("diff_statement"))


def bank_summary_by_deposit_day(deduped: DataFrame) -> DataFrame:
    """The bank's deduplicated total per deposit day, counting rows that came in
    later days' files (``late_rows``)."""
    business = C.file_business_date("source_file")
    day = C.utc_day("transaction_date")
    return (deduped.groupBy(day.alias("day"))
            .agg(C.total(F.sum("transaction_amount")).alias("amount"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.count_if(business > day).alias("late_rows")))


# --------------------------------------------------------------------------- restartable history

def write_days(spark: SparkSession, path: str, days: list[date], column: str,
               build, resume: bool = True) -> DataFrame:
    """Writes one partition ``column=day`` per day into the table at ``path`` and
    returns the whole table.

    ``build(days)`` gives the rows of the given days, with ``column`` holding
    each row's day. A run that was stopped is continued: the days it completely wrote
    are skipped when ``resume`` is set. After a finished run all days are computed anew.
    All pending days are computed by one job and written with dynamic partition
    overwrite, which replaces exactly the partitions of those days and commits
    each partition folder whole; a pending day with no rows gets an empty
    partition written explicitly, replacing any rows it had before.
    """
    run = sinks.begin_run(spark, path)
    pending = [d for d in days if not (resume and sinks.partition_done(spark, path, column, d, run.since))]
    if pending:
        rows = build(pending)
        sinks.replace_days(rows, path, column, pending)
        empty = rows.drop(column).limit(0)
    else:
        empty = build([days[0]]).drop(column).limit(0)
    run.finish()
    schema = T.StructType(list(empty.schema.fields) + [T.StructField(column, T.DateType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(column, *empty.columns)
