"""The bank's files of all days in one table, kept file by file.

The store holds every row of every file with its typed cells, readable or not, so one write
replaces all that a file said before: rows that the file no longer has disappear, and rows that
became unreadable move to the quarantine. It is partitioned by business day and file; a
report on a few days reads only their folders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import ReconConfig
from tallyline.functions import columns as C
from tallyline.plans import reports
from tallyline.sinks import tables as sinks
from tallyline.sources import bank_mis

KEYS = ["business_date", "file_key"]

# Rows of one file that may meet in one task while the store is written.
ROWS_TOGETHER = 100_000


def file_key(path: str):
    """A folder-safe partition value naming one bank file; the digest tells apart paths
    that differ only in characters a folder cannot hold."""
    return F.concat_ws("-", F.regexp_replace(F.col(path), "[^A-Za-z0-9._-]", "_"),
                       F.substring(F.sha2(F.col(path), 256), 1, 12))


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """Of every file only the rows of its highest ``delivery_no``. The highest numbers, one row
    per file, go to every task, so the rows stay where they are read."""
    last = rows.groupBy(F.col("source_file").alias("_file")).agg(F.max("delivery_no").alias("_last"))
    return (rows.join(F.broadcast(last), (F.col("source_file") == F.col("_file")) & (F.col("delivery_no") == F.col("_last")))
            .drop("_file", "_last"))


def take_in(rows: DataFrame, path: str) -> DataFrame:
    """Puts the files in ``rows`` (text cells) into the store at ``path`` and returns the store.

    Without a ``delivery_no`` the rows are a first delivery. The highest delivery of a
    file wins, whatever order deliveries come in; taking one in again changes nothing.
    One job writes all files, and each file's folder is replaced whole. A large file is spread
    over several tasks.
    """
    spark = rows.sparkSession
    if "delivery_no" in rows.columns:
        rows = latest_deliveries(rows)
    else:
        rows = rows.where(F.col("source_file").isNotNull()).withColumn("delivery_no", F.lit(1))
    typed = (bank_mis.conform(rows, "delivery_no")
             .withColumn("business_date", C.file_business_date("source_file")).withColumn("file_key", file_key("source_file")))
    if sinks.path_exists(spark, path):
        held = (spark.read.schema(typed.schema).parquet(path).groupBy(F.col("source_file").alias("_file"))
                .agg(F.max("delivery_no").alias("_held")))
        typed = typed.join(F.broadcast(held), (F.col("source_file") == F.col("_file")) & (F.col("delivery_no") < F.col("_held")), "left_anti")
    (typed.repartition(*KEYS, F.floor(F.col("sheet_row") / ROWS_TOGETHER)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*KEYS).parquet(path))
    return spark.read.schema(typed.schema).parquet(path)


def on_days(store: DataFrame, days: list[date]) -> DataFrame:
    """The rows of these business days' files; other folders are not read."""
    return store.where(F.col("business_date").isin(*days))


# --------------------------------------------------------------------------- reports on the store

def drop_report(store: DataFrame) -> DataFrame:
    """What the drop folders held for every business day, from the first to the last one with
    a file: where its files should lie, how many there are and how many lie elsewhere, and the
    rows and the amount loaded and set aside. Days without a file have a row of zeros.

    Files without a date in their name belong to no day and are left out.
    """
    bad = F.col("bad_amount") | F.col("bad_date")
    per_file = (store.where(F.col("business_date").isNotNull())
                .groupBy(F.col("business_date").alias("day"), "source_file")
                .agg(F.count_if(~bad).alias("loaded_rows"), F.count_if(bad).alias("quarantined_rows"),
                     F.sum(F.when(~bad, F.col("transaction_amount"))).alias("loaded_amount")))
    folder = F.regexp_replace("source_file", "/[^/]*$", "")
    per_day = per_file.groupBy("day").agg(
        F.count("*").alias("file_count"), F.count_if(folder != C.drop_directory("day")).alias("misplaced_files"),
        *[F.sum(c).alias(c) for c in ("loaded_rows", "quarantined_rows", "loaded_amount")])
    calendar = (per_day.agg(F.min("day").alias("first"), F.max("day").alias("last"))
                .where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day")))
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return calendar.join(per_day, "day", "left").select(
        "day", C.drop_pattern("day").alias("drop_path"), whole("file_count"), whole("misplaced_files"),
        whole("loaded_rows"), whole("quarantined_rows"), C.total(C.zero_filled("loaded_amount")).alias("loaded_amount"))


def restated_days(old: DataFrame, new: DataFrame, resends: DataFrame, requests: DataFrame, cfg: ReconConfig,
                  days: list[date]) -> DataFrame:
    """The bank total and bank variance of ``days`` before and after files were delivered again.

    ``old`` and ``new`` are staged bank rows, ``resends`` the rows delivered again. Days whose
    amounts stay the same keep their row.
    """
    empty = F.lit(None).cast("decimal(28,2)")
    bank = lambda df, name: reports.bank_summary_by_day(df).select("day", F.lit(name).alias("kind"), "amount")
    asked = (requests.where((F.col("agg_id") == cfg.partner) & F.col("processing_status").isin(cfg.success, cfg.failed))
             .select(C.utc_day("log_date_time").alias("day"), F.lit("request").alias("kind"), C.total("amount").alias("amount"))
             .where(F.col("day").isin(*days)))
    files = (resends.select(C.file_business_date("source_file").alias("day"), "source_file").distinct()
             .select("day", F.lit("file").alias("kind"), empty.alias("amount")))
    rows = bank(old, "old").unionByName(bank(new, "new")).unionByName(asked).unionByName(files)
    amount = lambda kind: C.total(C.zero_filled(F.sum(F.when(F.col("kind") == kind, F.col("amount")))))
    return (rows.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count_if(F.col("kind") == "file").alias("resent_files"), amount("old").alias("old_bank_amount"),
                 amount("new").alias("new_bank_amount"), amount("request").alias("net_request_amount"))
            .where("resent_files > 0")
            .withColumn("old_diff_bank", C.variance("net_request_amount", "old_bank_amount"))
            .withColumn("new_diff_bank", C.variance("net_request_amount", "new_bank_amount")))
