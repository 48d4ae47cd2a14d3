"""Why a day's variance is not zero: the tracker's two differences split into causes.

A difference is taken apart by request id or bank reference. All sources are folded to one row
per id and day before anything is joined, then to one row per id that lists its days, so an id
that occurs very often (such as the missing reference) costs a task no more than any other.
The amounts of a day's causes add up to the tracker's difference exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators.topups import accepted_topups
from tallyline.plans import reports

FACTS = ["known", "partner", "successful", "reported"]


def _entries(df: DataFrame, item: str, day: Column, plus: Column | None = None, minus: Column | None = None,
             **facts: Column) -> DataFrame:
    """What one source says about its items: amounts for and against, facts, and the number of
    partner requests, which decides on the days that the tracker has."""
    zero = lambda amount: C.total(C.zero_filled(amount)) if amount is not None else C.total(F.lit(0))
    flags = [F.coalesce(facts.get(name, F.lit(False)), F.lit(False)).alias(name) for name in FACTS]
    return df.select(F.col(item).alias("item"), day.alias("day"), zero(plus).alias("plus"), zero(minus).alias("minus"),
                     F.coalesce(facts.get("counted", F.lit(False)), F.lit(False)).cast("bigint").alias("requests"), *flags)


def _by_cause(entries: DataFrame, cause: Column) -> DataFrame:
    """Adds up each cause's differences per day, over items with one of their own that day.

    ``cause`` may use the facts of an item, ``net`` (its differences over all days) and
    ``countered`` (whether anything stands against it on any day).
    """
    daily = (entries.groupBy("item", "day")
             .agg(F.sum("plus").alias("plus"), F.sum("minus").alias("minus"), F.sum("requests").alias("requests"),
                  *[F.max(f).alias(f) for f in FACTS])
             .withColumn("difference", C.total(F.col("plus") - F.col("minus"))))
    items = daily.groupBy("item").agg(
        F.collect_list(F.struct("day", "difference", "requests")).alias("days"), F.sum("difference").alias("net"),
        F.max(F.col("minus") != 0).alias("countered"), *[F.max(f).alias(f) for f in FACTS])
    spread = items.select(cause.alias("cause"), F.explode("days").alias("at")).select("cause", "at.*")
    named = spread.withColumn("cause", F.when(F.col("difference") != 0, F.col("cause")))
    per_cause = named.groupBy("day", "cause").agg(F.count("*").alias("item_count"), C.total(F.sum("difference")).alias("amount"),
                                                  F.sum("requests").alias("requests"))
    tracked = F.sum("requests").over(Window.partitionBy("day"))
    return (per_cause.withColumn("requests", tracked).where((F.col("requests") > 0) & F.col("cause").isNotNull())
            .select("day", "cause", "item_count", "amount"))


def credit_variance_causes(requests: DataFrame, ledger: DataFrame, approvals: DataFrame, topups: DataFrame,
                           cfg: ReconConfig) -> DataFrame:
    """Each day's difference between successful deposits and credits, by cause.

    A request counts under the first of: ``unlogged`` (credited without a request),
    ``other_partner``, ``unsuccessful``, ``timing`` (evens out over the days),
    ``uncredited`` and ``amount``.
    """
    partner = F.col("agg_id") == cfg.partner
    success = partner & (F.col("processing_status") == cfg.success)
    asked = _entries(requests, "log_id", C.utc_day("log_date_time"), plus=F.when(success, F.col("amount")),
                     known=F.lit(True), partner=partner, successful=success, counted=partner)
    credits = _entries(ledger.where(F.col("comments") == cfg.credit_comment()), "unique_identification_no",
                       C.utc_day("transfer_date"), minus=F.col("amount_transferred"))
    paid = _entries(accepted_topups(approvals, topups, requests, cfg, by_day=True), "log_id", F.col("day"), minus=F.col("amount"))
    cause = (F.when(~F.col("known"), "unlogged").when(~F.col("partner"), "other_partner")
             .when(~F.col("successful"), "unsuccessful").when(F.col("net") == 0, "timing")
             .when(~F.col("countered"), "uncredited").otherwise("amount"))
    return _by_cause(asked.unionByName(credits).unionByName(paid), cause)


def bank_variance_causes(requests: DataFrame, staged: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Each day's difference between completed deposits and the bank's report, by cause.

    A reference counts under the first of: ``no_reference``, ``no_request``, ``timing`` (evens
    out over the days), ``unreported`` (in no bank file), ``uncounted`` (reported, but on no
    day's total) and ``amount``. All rows without a reference are one item.
    """
    done = F.col("processing_status").isin(cfg.success, cfg.failed)
    asked = _entries(requests.where(F.col("agg_id") == cfg.partner), "ref_no", C.utc_day("log_date_time"),
                     plus=F.when(done, F.col("amount")), partner=done, counted=F.lit(True))
    counted = _entries(reports.bank_deposits(staged), "transaction_id", F.col("business_date"), minus=F.col("transaction_amount"))
    seen = _entries(staged, "transaction_id", F.lit(None).cast("date"), reported=F.lit(True))
    cause = (F.when(F.col("item").isNull(), "no_reference").when(~F.col("partner"), "no_request")
             .when(F.col("net") == 0, "timing").when(~F.col("reported"), "unreported")
             .when(~F.col("countered"), "uncounted").otherwise("amount"))
    return _by_cause(asked.unionByName(counted).unionByName(seen), cause)
