"""Loading the partner bank's daily report into typed staging rows.

The bank sends one workbook per business day (sometimes several batches).
Whatever the file format, each data row arrives as seven text cells plus the
file path and the row number in the sheet. ``conform`` turns those cells into
typed columns; ``staged`` keeps the rows that can be staged and ``quarantined``
the rows whose amount or deposit time cannot be read, which are set aside
with their file and row, never silently dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import columns as C

STAGED_COLUMNS = ["source_file", "sheet_row", "request_id", "cdm_card_num", "transaction_id",
                  "transaction_amount", "transaction_date", "fncl_posted_date", "time_of_deposit"]


def conform(cells: DataFrame, *extra: str) -> DataFrame:
    """Types the seven text cells of bank rows; ``extra`` columns are kept as they are.

    Adds ``bad_amount`` and ``bad_date`` flags; identifiers are trimmed and an
    empty identifier becomes NULL. The raw amount and date text are kept as
    ``raw_amount`` and ``raw_date`` for the quarantine.
    """
    texts = cells.withColumns({"raw_amount": F.col("transaction_amount"), "raw_date": F.col("transaction_date"),
                               "transaction_amount": C.trimmed("transaction_amount"),
                               "transaction_date": C.trimmed("transaction_date")})
    typed = C.computed_once(texts, transaction_amount=C.trimmed_amount("transaction_amount"),
                            transaction_date=C.trimmed_deposit_time("transaction_date"))
    return typed.select(
        "source_file",
        F.col("sheet_row").cast("int").alias("sheet_row"),
        C.blank_to_null("request_id").alias("request_id"),
        C.blank_to_null("cdm_card_num").alias("cdm_card_num"),
        C.blank_to_null("transaction_id").alias("transaction_id"),
        "transaction_amount",
        "transaction_date",
        C.parse_posted_date("fncl_posted_date").alias("fncl_posted_date"),
        C.blank_to_null("time_of_deposit").alias("time_of_deposit"),
        F.col("transaction_amount").isNull().alias("bad_amount"),
        F.col("transaction_date").isNull().alias("bad_date"),
        "raw_amount",
        "raw_date",
        *extra,
    )


def staged(conformed: DataFrame) -> DataFrame:
    """The readable rows, in the staging table's columns."""
    return conformed.where(~F.col("bad_amount") & ~F.col("bad_date")).select(*STAGED_COLUMNS)


def quarantined(conformed: DataFrame) -> DataFrame:
    """The unreadable rows, naming file, row and what could not be read."""
    return conformed.where(F.col("bad_amount") | F.col("bad_date")).select(
        "source_file", "sheet_row", "bad_amount", "bad_date",
        F.col("raw_amount").alias("transaction_amount"),
        F.col("raw_date").alias("transaction_date"))


def files_for_day(rows: DataFrame, day: date) -> DataFrame:
    """Rows of the files named for business day ``day``."""
    return rows.where(C.file_named_for("source_file", day, day))


def files_for_days(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Rows of the files named for a business day from ``start`` to ``end``."""
    return rows.where(C.file_named_for("source_file", start, end))


def stage_rows(rows: DataFrame) -> DataFrame:
    """Staged (readable, typed) bank rows of every file in ``rows``."""
    return staged(conform(rows))


def stage_day(rows: DataFrame, day: date) -> DataFrame:
    """Staged bank rows of the files named for ``day``."""
    return staged(conform(files_for_day(rows, day)))


def with_business_date(df: DataFrame) -> DataFrame:
    """Adds the business date each row's file is named for."""
    return C.computed_once(df, business_date=C.file_business_date("source_file"))


def validate(rows: DataFrame) -> DataFrame:
    """Per-file quality counts of bank rows, before anything is loaded.

    One row per file: its business and folder dates, the row count, and how
    many rows have an unreadable amount, an unreadable date, a blank
    transaction id, or a readable date on another day than the file's.
    """
    c = conform(rows)
    business = C.file_business_date("source_file")
    off_day = (~F.col("bad_date")) & (C.utc_day("transaction_date") != business)
    return (c.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("bad_amount")).alias("bad_amount"),
                 F.count_if(F.col("bad_date")).alias("bad_date"),
                 F.count_if(F.col("transaction_id").isNull()).alias("blank_transaction_id"),
                 F.count_if(F.coalesce(off_day, F.lit(False))).alias("off_day"))
            .select("source_file",
                    C.file_business_date("source_file").alias("business_date"),
                    C.file_folder_date("source_file").alias("folder_date"),
                    "row_count", "bad_amount", "bad_date", "blank_transaction_id", "off_day"))
