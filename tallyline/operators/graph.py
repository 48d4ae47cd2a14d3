"""Connected components over an edge list, as iterated DataFrame joins.

Each node carries a label; in every round a node takes the smallest label
among itself and its neighbours, until no label changes. Only nodes whose
label changed send messages in the next round, so late rounds touch little
data. Lineage is cut each round (reliable checkpoint, or a table written in
the job's work folder), so a lost executor never recomputes earlier rounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import session


class WorkArea:
    """A folder of intermediate tables for one run, removed by the run that made it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{session.output_root(spark)}/_work/{uuid.uuid4().hex}"
        self._n = 0

    def persist(self, df: DataFrame) -> DataFrame:
        """Cuts the lineage of ``df``: a reliable checkpoint when the session has a
        checkpoint folder, else a table written in this run's work folder."""
        if session.checkpoint_dir(self.spark):
            return df.checkpoint(eager=True)
        self._n += 1
        path = f"{self.path}/{self._n}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Deletes this run's own work folder (nothing else)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p):
            fs.delete(p, True)


def min_label_components(edges: DataFrame, labels: DataFrame, work: WorkArea,
                         label_node=None) -> DataFrame:
    """Labels every node with the smallest seed label in its connected component.

    ``edges(src, dst)`` are undirected; ``labels(node, label)`` lists every node
    with its seed label (NULL for nodes that carry none). Returns
    ``(node, label)``; a component without seeds keeps NULL labels.

    When a label names a node (``label_node(label)`` gives its node id), each
    round also lets a node take the current label of the node its label names
    (pointer jumping). Labels never leave their component, so the result is the
    same, but a long chain converges in far fewer rounds than its length.
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())
    both = work.persist(both)
    current = work.persist(labels.select("node", "label"))
    frontier = current.where(F.col("label").isNotNull())
    while True:
        msgs = (frontier.join(both, frontier.node == both.src, "inner")
                .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        step = current.join(msgs, "node", "left").select(
            "node", "label", F.least("label", "offer").alias("new"))
        if label_node is not None:
            named = current.select(F.col("node").alias("j_node"), F.col("label").alias("jump"))
            step = (step.join(named, label_node(F.col("new")) == F.col("j_node"), "left")
                    .select("node", "label", F.least("new", "jump").alias("new")))
        updated = step.select(
            "node", F.col("new").alias("label"),
            (F.col("new").isNotNull() & (F.col("label").isNull() | (F.col("new") < F.col("label"))))
            .alias("changed"))
        updated = work.persist(updated)
        frontier = updated.where("changed").select("node", "label")
        current = updated.select("node", "label")
        if frontier.isEmpty():
            return current
