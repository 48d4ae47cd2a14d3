"""Streaming sources and durable, idempotent sinks.

Streams read the input tables as they grow. Results are written through
``foreachBatch`` into tables partitioned by micro-batch id: replaying a batch
after a failure overwrites exactly the same partition, so together with the
query checkpoint every row is counted once across stops and restarts.

For updating aggregates, each batch writes only the keys it changed (a
changelog); the current result is the last version of every key. That keeps
the per-batch write proportional to the change, not to the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline import schemas, session

BATCH = "batch_id"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams table ``name`` of folder ``root``: every file that appears in the
    table is read once, as a new micro-batch, with the declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p, fs = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    # a single-file table: watch its folder for that file name
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a stream's checkpoint and tables; it belongs to the input folder."""
    return session.table_path(spark, f"streams/{name}", source)


def batch_writer(path: str):
    """foreachBatch function writing each micro-batch to its own partition."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
    return write


def run_available(writer) -> None:
    """Runs a streaming query over everything available now, then stops.

    The same query restarted later with the same checkpoint continues where it
    stopped; run with a processing-time trigger it keeps running.
    """
    writer.trigger(availableNow=True).start().awaitTermination()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``batch_writer`` with their batch id (empty if none yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_by_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The last written version of every key of a changelog (NULL is a key value)."""
    values = [c for c in changes.columns if c not in keys and c != BATCH]
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _snapshot_ids(spark: SparkSession, path: str) -> list[int]:
    """The snapshots that were written to the end; a stop while writing leaves others."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        whole = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith("upto=") and fs.exists(whole):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def current_view(spark: SparkSession, base: str, schema: T.StructType,
                 keys: list[str]) -> DataFrame:
    """The current result of an updating stream whose changes are written by
    ``batch_writer`` under ``base/data``.

    Each call folds only the batches newer than the last snapshot into it and
    stores the outcome as a new snapshot (``base/snapshots/upto=<batch>``), so
    the work per call follows the state and the new changes, not the whole
    history of the stream.
    """
    changes = read_batches(spark, f"{base}/data", schema)
    snaps = _snapshot_ids(spark, f"{base}/snapshots")
    last = snaps[-1] if snaps else None
    newer = changes if last is None else changes.where(F.col(BATCH) > F.lit(last))
    top = newer.agg(F.max(BATCH)).first()[0]
    if top is None:
        if last is None:
            return latest_by_key(changes, keys)
        return spark.read.schema(schema).parquet(f"{base}/snapshots/upto={last}")
    if last is not None:
        previous = (spark.read.schema(schema).parquet(f"{base}/snapshots/upto={last}")
                    .withColumn(BATCH, F.lit(last).cast("long")))
        newer = previous.unionByName(newer)
    merged = latest_by_key(newer, keys).select(*schema.fieldNames())
    target = f"{base}/snapshots/upto={top}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
