"""Running balances of agent wallets from their ledger postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import columns as C


def summed_up(rows: DataFrame, within: list[str], order: list[str], sums: tuple[str, ...] = ("postings",)) -> DataFrame:
    """Folds consecutive steps into one per group of ``within``.

    A step is its change (``net``), its lowest balance counted from zero at its start
    (``lowest``) and further columns that add up (``sums``). Steps put together are a step
    again, so long histories fold level by level and no task ever sorts all of them.
    """
    so_far = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("net").over(so_far), F.lit(0))
    return (rows.withColumn("lowest", C.total(before + F.col("lowest"))).groupBy(*within)
            .agg(C.total(F.sum("net")).alias("net"), F.min("lowest").alias("lowest"), *[F.sum(c).alias(c) for c in sums]))


def wallet_balance_history(ledger: DataFrame) -> DataFrame:
    """Every wallet's postings, change, closing balance and lowest balance on each day with a
    posting, of all products.

    ``CR`` adds the amount and ``DR`` takes it off; other types count but change nothing. A
    wallet starts at zero and its balance runs on over the days, in the order of posting
    times, then posting ids. Postings loaded twice count once; those without a wallet are
    left out. Postings are folded to minutes, minutes to days, and only a wallet's days meet
    in one window, so a wallet with a tenth of all postings is spread over its minutes.
    """
    change = (F.when(F.col("trans_type") == "CR", F.col("amount_transferred"))
              .when(F.col("trans_type") == "DR", -F.col("amount_transferred")).otherwise(F.lit(0)))
    postings = (ledger.where(F.col("retailer_wallet_id").isNotNull()).dropDuplicates(["ledger_entry_id"])
                .select("retailer_wallet_id", C.utc_day("transfer_date").alias("day"),
                        F.date_trunc("minute", "transfer_date").alias("minute"), "transfer_date", "ledger_entry_id",
                        C.total(C.zero_filled(change)).alias("net"), F.lit(1).cast("bigint").alias("postings"))
                .withColumn("lowest", F.col("net")))
    minutes = summed_up(postings, ["retailer_wallet_id", "day", "minute"], ["transfer_date", "ledger_entry_id"])
    days = summed_up(minutes, ["retailer_wallet_id", "day"], ["minute"])
    closing = C.total(F.sum("net").over(Window.partitionBy("retailer_wallet_id").orderBy("day")
                                        .rowsBetween(Window.unboundedPreceding, 0)))
    return (days.withColumn("closing_balance", closing)
            .select("retailer_wallet_id", "day", F.col("postings").alias("posting_count"), F.col("net").alias("net_amount"),
                    "closing_balance", C.total(F.col("closing_balance") - F.col("net") + F.col("lowest")).alias("lowest_balance")))
