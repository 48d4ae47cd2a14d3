"""The case file of a deposit request: what every system recorded about it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.plans.settlements import settled_at


def deposit_case_history(requests: DataFrame, approvals: DataFrame, topups: DataFrame, ledger: DataFrame,
                         staged: DataFrame, items: DataFrame, statement: DataFrame, cfg: ReconConfig) -> DataFrame:
    """All events of every logged request, numbered in order of time.

    Requests, approvals, top-ups and wallet postings carry the request's id. Bank rows are
    found by the request's references, and settlements by the bank rows they pay for; a
    settlement whose batch has no statement line has no time yet and comes last. Rows
    that a source repeats in full are one event. Ids that no request has are left out.
    """
    def events(rows: DataFrame, event: str, log_id: str, at: Column | str, detail: Column | str,
               amount: Column | str) -> DataFrame:
        return rows.where(F.col(log_id).isNotNull()).select(
            F.col(log_id).alias("log_id"), C.col(at).alias("event_at"), F.lit(event).alias("event"),
            C.col(detail).cast("string").alias("detail"), C.money(amount).alias("amount"))

    references = (requests.where(F.col("ref_no").isNotNull())
                  .select("log_id", F.col("ref_no").alias("transaction_id")).distinct())
    reported = staged.distinct().join(references, "transaction_id")
    settled = (items.distinct().join(reported.select("log_id", "source_file", "sheet_row").distinct(), ["source_file", "sheet_row"])
               .join(settled_at(statement, cfg), ["deposit_day", "batch_no"], "left"))
    none = F.lit(None)
    found = reduce(DataFrame.unionByName, [
        events(requests.distinct(), "logged", "log_id", "log_date_time", "processing_status", "amount"),
        events(approvals.distinct(), "approval", "identificationnumber",
               F.coalesce("accept_date_time", "txn_date_time"), "status", none),
        events(topups.distinct(), "topup", "source_tid", "txn_date_time", none, "amount"),
        events(ledger.distinct(), "posting", "unique_identification_no", "transfer_date", "comments", "amount_transferred"),
        events(reported, "reported", "log_id", "transaction_date", "source_file", "transaction_amount"),
        events(settled, "settled", "log_id", "paid_at", "source_file", "settled_amount")])
    case = Window.partitionBy("log_id")
    in_time = case.orderBy(*[F.col(c).asc_nulls_last() for c in ("event_at", "event", "detail", "amount")])
    return (found.withColumn("logged", F.max(F.col("event") == "logged").over(case))
            .withColumn("event_no", F.row_number().over(in_time).cast("bigint")).where("logged")
            .select("log_id", "event_no", "event_at", "event", "detail", "amount"))
