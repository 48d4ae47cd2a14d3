"""Accepted limit top-ups: approvals paired with the top-up amounts paid for them.

This step feeds the detail report, the top-up summary and every tracker. Its
row multiplication is deliberate and kept: approvals that differ only in their
accept time each carry the top-up, and repeated request rows multiply the
amount, exactly as the daily reports have always counted it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C

APPROVAL_COLUMNS = ["accept_date_time", "status", "identificationnumber", "client_id", "reason",
                    "txn_date_time"]


def accepted_approvals(approvals: DataFrame, cfg: ReconConfig, start: date | None,
                       end: date | None) -> DataFrame:
    """Accepted card-deposit approvals requested in the period, distinct on all six columns."""
    cond = (F.col("status") == cfg.accepted) & C.has_marker("identificationnumber", cfg.id_marker)
    if start is not None:
        cond = cond & C.in_days("txn_date_time", start, end)
    return approvals.where(cond).select(*APPROVAL_COLUMNS).distinct()


def topup_amounts(topups: DataFrame, requests: DataFrame, cfg: ReconConfig,
                  start: date | None, end: date | None) -> DataFrame:
    """Card-deposit top-ups paid in the period, summed per request partner, request id,
    top-up time and request type.

    The request side is the whole request log (three columns), never filtered by
    date: a top-up paid today may be for a request logged earlier. Spark sends
    the top-ups to every task where its statistics show that they are small; else both
    sides are shuffled on the id.
    """
    cond = C.has_marker("source_tid", cfg.id_marker)
    if start is not None:
        cond = cond & C.in_days("txn_date_time", start, end)
    paid = topups.where(cond).select("source_tid", "amount", "txn_date_time")
    logged = requests.where(F.col("log_id").isNotNull()).select("log_id", "agg_id", "trans_type")
    joined = paid.join(logged, paid.source_tid == logged.log_id, "inner")
    return (joined.groupBy("agg_id", "log_id", "txn_date_time", "trans_type")
            .agg(F.sum("amount").alias("amount")))


def accepted_topups(approvals: DataFrame, topups: DataFrame, requests: DataFrame,
                    cfg: ReconConfig, start: date | None = None, end: date | None = None,
                    partner: str | None = None, by_day: bool = False) -> DataFrame:
    """Pairs each accepted approval with the summed top-ups of the same request id.

    Columns: ``log_id, amount, status, reason, trans_type`` where ``reason`` is
    the request's partner. With ``by_day`` the pairing is done separately for
    every UTC day (approval and top-up both on that day) and a ``day`` column is
    added; this equals running the one-day step for each day, in one job.
    ``partner`` keeps only pairs whose request belongs to that partner.
    """
    a = accepted_approvals(approvals, cfg, start, end)
    u = topup_amounts(topups, requests, cfg, start, end)
    if partner is not None:
        u = u.where(F.col("agg_id") == partner)
    a = a.select(F.col("identificationnumber"), F.col("status"),
                 C.utc_day("txn_date_time").alias("a_day"))
    u = u.withColumn("day", C.utc_day("txn_date_time"))
    cond = a.identificationnumber == u.log_id
    if by_day:
        cond = cond & (a.a_day == u.day)
    out = a.join(u, cond, "inner").select(
        "log_id", C.total("amount").alias("amount"), "status",
        F.col("agg_id").alias("reason"), "trans_type", "day")
    return out if by_day else out.drop("day")
