"""Session settings the jobs rely on, and where they write their tables."""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tallyline.output.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pins the session to UTC (business days are UTC days) and keeps adaptive
    execution on, so shuffle partitions are coalesced and skewed joins split.

    The tables compress well: shuffled rows take many times their size in a task's memory.
    Spark's usual 64 MB for a task would make it sort on disk, so tasks get a quarter of that."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16MB")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs keep their report, staging and history tables.

    ``spark.tallyline.output.dir`` when set; else a ``tallyline`` folder in the
    cluster's shared checkpoint folder; else one in the catalog's warehouse
    folder, where Spark keeps managed tables. All three are meant to be storage
    every executor reaches; no temporary folder is ever chosen here.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return shared.rstrip("/") + "/tallyline"


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Where table ``name`` is kept. Tables that carry progress (stream
    checkpoints, resumable histories, merged staging) pass the input folder as
    ``source``: their state then belongs to that input and is never resumed
    against another one."""
    if source is None:
        return f"{output_root(spark)}/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/by_source/{digest}/{name}"


@contextmanager
def one_file_per_task(spark: SparkSession):
    """While active, Spark plans every input file as its own task.

    Spark packs small files into one task; for whole-file decoding (bank
    workbooks) one file per task spreads the decoding over the cluster. The
    file open cost is raised to the partition size for the jobs started inside
    the block, and the previous setting is restored afterwards.
    """
    key = "spark.sql.files.openCostInBytes"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, spark.conf.get("spark.sql.files.maxPartitionBytes", "134217728"))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
