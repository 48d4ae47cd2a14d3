"""Writing report, staging and history tables.

Whole tables are published: their rows are written to a new folder first, and one small
catalog file, put in place last, makes all tables of a run visible at once. A run that fails
leaves every table as it was. Partitioned tables replace exactly the partitions they own;
replacing a partition by writing to its own folder means an empty result leaves that
partition empty instead of leaving the previous rows in place (which dynamic partition
overwrite would do).
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CATALOG = "_catalog"


class Publication:
    """Tables of one folder that are replaced together.

    ``write`` stores a table where no reader looks yet and returns its rows; ``commit`` then
    shows all of them. The catalog lists the folder of every table; each commit adds a
    catalog file with the next number, and the highest number counts. Folders of
    earlier versions stay, so queries that still read them can finish; storage rules may
    remove them later.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.run = uuid.uuid4().hex[:12]
        self.written: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        folder = f"{name}/{self.run}"
        df.write.parquet(f"{self.root}/{folder}")
        self.written[name] = folder
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")

    def commit(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = _file_system(self.spark, self.root)
        while True:
            number, tables = _catalog(self.spark, self.root)
            lines = "\n".join(f"{name}\t{folder}" for name, folder in sorted((tables | self.written).items()))
            draft = path(f"{self.root}/{CATALOG}/_draft-{self.run}")
            out = fs.create(draft, True)
            out.write(lines.encode())
            out.close()
            target = path(f"{self.root}/{CATALOG}/{number + 1:08d}")
            if not fs.exists(target) and fs.rename(draft, target):
                return


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _catalog(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The number of the newest catalog below ``root`` (0: none) and the folder of each table."""
    jvm = spark.sparkContext._jvm
    folder, fs = jvm.org.apache.hadoop.fs.Path(f"{root}/{CATALOG}"), _file_system(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    newest = max((n for n in names if n.isdigit()), default=None)
    if newest is None:
        return 0, {}
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{CATALOG}/{newest}"))
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return int(newest), dict(line.split("\t") for line in text.splitlines())


def stored(spark: SparkSession, path: str) -> DataFrame:
    """The published rows of the table at ``path``."""
    root, name = path.rstrip("/").rsplit("/", 1)
    folder = _catalog(spark, root)[1].get(name)
    if folder is None:
        raise FileNotFoundError(f"no table was published at {path}")
    return spark.read.parquet(f"{root}/{folder}")


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replaces the table at ``path`` with ``df`` and returns the stored rows.

    An empty result is written as an empty table, so a rerun never leaves the
    previous day's rows behind.
    """
    root, name = path.rstrip("/").rsplit("/", 1)
    publication = Publication(df.sparkSession, root)
    rows = publication.write(name, df)
    publication.commit()
    return rows


def partition_path(path: str, column: str, value: object) -> str:
    """The folder of partition ``column=value`` of a table."""
    if isinstance(value, date):
        value = value.isoformat()
    return f"{path}/{column}={value}"


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Replaces one partition of a table partitioned by ``column``.

    ``df`` holds the partition's rows without the partition column. The write
    goes through Spark's own overwrite of that folder and commits atomically
    per task output, so a rerun of the same value replaces the partition.
    """
    df.write.mode("overwrite").parquet(partition_path(path, column, value))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Run:
    """One run that fills a partitioned table, recorded by two empty files in the
    table's ``_runs`` folder, which readers skip."""

    def __init__(self, fs, folder, number: int, since: int):
        self.fs, self.folder, self.number, self.since = fs, folder, number, since

    def finish(self) -> None:
        self.fs.create(self.folder.suffix(f"/{self.number:08d}.finished"), True).close()


def begin_run(spark: SparkSession, path: str) -> Run:
    """The table's unfinished run if it has one, else a new run. ``since`` is the time
    the run first started, by the clock of the file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_runs")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(folder)} if fs.exists(folder) else {}
    number = max((int(name.split(".")[0]) for name in found), default=0)
    if not number or f"{number:08d}.finished" in found:
        number += 1
        started = folder.suffix(f"/{number:08d}.started")
        fs.create(started, True).close()
        return Run(fs, folder, number, fs.getFileStatus(started).getModificationTime())
    return Run(fs, folder, number, found[f"{number:08d}.started"])


def partition_done(spark: SparkSession, path: str, column: str, value: object, since: int) -> bool:
    """Whether a partition was completely written after ``since``.

    A partition folder appears only when a write commits (a dynamic overwrite
    renames it into place; a direct overwrite moves its files in at commit), so
    a folder without a pending ``_temporary`` area is complete.
    """
    part = partition_path(path, column, value)
    if not path_exists(spark, part) or path_exists(spark, part + "/_temporary"):
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(part)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).getModificationTime() >= since


def replace_days(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replaces the partitions ``column=v`` for every ``v`` in ``values`` with the
    rows of ``df`` (which must hold only those values).

    One job writes all partitions with rows (dynamic partition overwrite); each
    value without rows then gets an empty partition, withdrawing what it held.
    The job notes the values it writes, so the result is neither stored nor computed twice.
    """
    seen = Observation()
    (df.observe(seen, F.collect_set(column).alias("present")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    present = set(seen.get["present"])
    empty = df.drop(column).limit(0)
    for v in values:
        if v not in present:
            replace_partition(empty, path, column, v)
