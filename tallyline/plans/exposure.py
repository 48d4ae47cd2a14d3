"""What agents were given for deposits that the bank has yet to pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.plans.balances import summed_up
from tallyline.plans.settlements import settled_at


def agent_funding_exposure(requests: DataFrame, ledger: DataFrame, topups: DataFrame, deduped_bank: DataFrame,
                           items: DataFrame, statement: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Each day's closing and highest amount advanced to agents and not yet settled.

    Money goes out with the partner's wallet credits (postings loaded twice count once) and
    the top-ups of its requests. It comes in when a settlement batch pays for a bank row that
    counts and whose reference belongs to a request with money out; batches without a
    statement line have not paid. Every day from the first movement to the last has a row.

    Movements of one instant count together. They fold to minutes and minutes to days, and only
    days meet in one window, so the history is never sorted in one task.
    """
    credits = (ledger.where(F.col("comments") == cfg.credit_comment()).dropDuplicates(["ledger_entry_id"])
               .select(F.col("unique_identification_no").alias("log_id"), F.col("transfer_date").alias("at"),
                       F.col("amount_transferred").alias("paid_out")))
    ours = requests.where(F.col("agg_id") == cfg.partner).select("log_id")
    advances = topups.join(ours, topups.source_tid == ours.log_id, "left_semi").select(
        F.col("source_tid").alias("log_id"), F.col("txn_date_time").alias("at"), F.col("amount").alias("paid_out"))
    out = credits.unionByName(advances)

    references = requests.join(out.select("log_id"), "log_id", "left_semi").select(F.col("ref_no").alias("transaction_id"))
    funded = deduped_bank.join(references, "transaction_id", "left_semi").select("source_file", "sheet_row")
    back = (items.join(funded, ["source_file", "sheet_row"], "left_semi")
            .join(settled_at(statement, cfg), ["deposit_day", "batch_no"])
            .select(F.col("paid_at").alias("at"), F.col("settled_amount").alias("paid_in")))

    # The exposure is a balance below zero: its peak is the lowest balance.
    sums = ("paid_out", "paid_in")
    instants = (out.drop("log_id").unionByName(back, allowMissingColumns=True).where(F.col("at").isNotNull())
                .groupBy(C.utc_day("at").alias("day"), F.date_trunc("minute", "at").alias("minute"), "at")
                .agg(*[C.total(C.zero_filled(F.sum(c))).alias(c) for c in sums])
                .withColumn("net", C.variance("paid_in", "paid_out")).withColumn("lowest", F.col("net")))
    moved = summed_up(summed_up(instants, ["day", "minute"], ["at"], sums), ["day"], ["minute"], sums)
    calendar = (moved.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    before = F.coalesce(F.sum("net").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (calendar.join(moved, "day", "left").withColumn("before", before)
            .select("day", *[C.total(C.zero_filled(c)).alias(c) for c in sums],
                    C.total(-(F.col("before") + C.zero_filled("net"))).alias("closing_exposure"),
                    C.total(-(F.col("before") + F.least(C.zero_filled("lowest"), F.lit(0)))).alias("peak_exposure")))
