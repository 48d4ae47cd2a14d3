"""What the bank's settlements pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.operators import dedup, joins


def settlement_lines(statement: DataFrame, cfg: ReconConfig) -> DataFrame:
    """Statement lines that settle deposits, with the deposit day and batch they name.

    The whole narration must have the settlement's form; other lines are left out.
    """
    form = rf"\A{cfg.settlement_prefix} ([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}) BATCH ([0-9]+)\z"
    part = lambda n: F.regexp_extract("narration", form, n)
    return (statement.where(F.col("narration").rlike(form))
            .withColumn("deposit_day", F.try_to_date(part(1), "yyyy-MM-dd")).withColumn("batch_no", part(2).try_cast("bigint"))
            .where(F.col("deposit_day").isNotNull() & F.col("batch_no").isNotNull()))


def settled_at(statement: DataFrame, cfg: ReconConfig) -> DataFrame:
    """When the bank first paid for each deposit day and batch (``paid_at``)."""
    return settlement_lines(statement, cfg).groupBy("deposit_day", "batch_no").agg(F.min("posted_at").alias("paid_at"))


def settlement_batch_recon(statement: DataFrame, items: DataFrame, deduped_bank: DataFrame, bank_by_day: DataFrame,
                           cfg: ReconConfig) -> DataFrame:
    """Per deposit day and batch: statement credits against the deposits they pay for, as the
    bank advised them and as far as its report counts them, and the day's bank total.

    ``items`` names the bank rows each batch settles; ``deduped_bank`` has the rows that count,
    so settlements of resent or unreadable rows drop out of ``reported_amount``.
    ``day_diff`` is the same on all batches of a day. Whatever is missing counts as zero.
    """
    lines = settlement_lines(statement, cfg).select("deposit_day", "batch_no", F.col("credit_amount").alias("statement_amount"))
    counted = deduped_bank.select(F.col("source_file").alias("_file"), F.col("sheet_row").alias("_row"))
    traced = joins.left_join_nullable_key(items, counted, "source_file", "_file", F.col("sheet_row") == F.col("_row")).select(
        "deposit_day", "batch_no", F.col("settled_amount").alias("advised_amount"),
        F.when(F.col("_file").isNotNull(), F.col("settled_amount")).alias("reported_amount"))
    amounts = ["statement_amount", "advised_amount", "reported_amount"]
    batches = (lines.unionByName(traced, allowMissingColumns=True).groupBy("deposit_day", "batch_no")
               .agg(*[C.total(C.zero_filled(F.sum(c))).alias(c) for c in amounts]))
    days = (batches.select("deposit_day", "statement_amount")
            .unionByName(bank_by_day.select(F.col("day").alias("deposit_day"), "amount"), allowMissingColumns=True)
            .groupBy(F.col("deposit_day").alias("_day"))
            .agg(C.total(C.zero_filled(F.sum("amount"))).alias("day_bank_amount"),
                 C.variance(F.sum("statement_amount"), F.sum("amount")).alias("day_diff")))
    return batches.join(days, F.col("deposit_day").eqNullSafe(F.col("_day"))).select(
        "deposit_day", "batch_no", *amounts, C.variance("statement_amount", "advised_amount").alias("diff_advised"),
        C.variance("statement_amount", "reported_amount").alias("diff_reported"), "day_bank_amount", "day_diff")


def settlement_claims(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Deposits that the bank has not paid for, paid short or paid more than once.

    A deposit is all staged bank rows of one card and whole second. Its due amount is that of
    the row the deduplication keeps, and every settlement item of any of its rows counts as
    paid. Items that name no staged row are left out. A row staged twice brings its items once.
    """
    deposit = ["cdm_card_num", "deposit_second"]
    rows = staged.withColumn("deposit_second", dedup.deposit_second())
    nulls_last = [c for name in dedup.SURVIVOR_ORDER for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    due = rows.select(*deposit, "transaction_id", F.struct(*nulls_last).alias("first"))
    paid = (rows.select(*deposit, "source_file", "sheet_row").distinct()
            .join(items.select("source_file", "sheet_row", "settled_amount"), ["source_file", "sheet_row"])
            .select(*deposit, "settled_amount"))
    deposits = (due.unionByName(paid, allowMissingColumns=True).groupBy(*deposit)
                .agg(F.min("first").alias("first"), F.count_distinct("transaction_id").alias("transaction_id_count"),
                     C.total(C.zero_filled(F.sum("settled_amount"))).alias("settled_amount")))
    return (deposits.select(*deposit, "first.transaction_id", "transaction_id_count",
                            F.col("first.transaction_amount").alias("due_amount"), "settled_amount",
                            C.variance("settled_amount", "first.transaction_amount").alias("difference"))
            .where("difference <> 0"))
