"""Removing rows the bank resent: one row per card and whole second."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The row kept for a card and second is the first in this order (ascending, NULLs last),
# which makes the choice deterministic where the daily job left it open.
SURVIVOR_ORDER = ["transaction_date", "transaction_id", "transaction_amount", "request_id",
                  "source_file", "sheet_row"]

DEDUP_COLUMNS = ["cdm_card_num", "deposit_second", "source_file", "sheet_row", "request_id",
                 "transaction_id", "transaction_amount", "transaction_date", "fncl_posted_date",
                 "time_of_deposit"]


def deposit_second(ts: str = "transaction_date"):
    """The deposit time truncated to its whole second."""
    return F.date_trunc("second", F.col(ts))


def dedup_second(staged: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Keeps one staged bank row per card and whole second of deposit time.

    A NULL card is one card of its own. ``scope`` adds columns (such as the
    file's business date) inside which the deduplication happens separately.
    Rows are shuffled before they are sorted. Nearly all of them survive, so sorting them in the
    tasks that read the files would save little traffic, and those tasks grow with the files.
    A hot card is spread over its many seconds, so no single task holds it. They are sorted by
    second first: card numbers begin alike, which makes them slow to compare.
    """
    keys = list(scope or []) + ["cdm_card_num", "deposit_second"]
    w = Window.partitionBy(*reversed(keys)).orderBy(*[F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER])
    return (staged.withColumn("deposit_second", deposit_second()).repartition(*keys)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def dedup_columns(deduped: DataFrame) -> DataFrame:
    """The deduplicated rows in the report's column order."""
    return deduped.select(*DEDUP_COLUMNS)
