"""Greedy one-to-one pairing of two sets of events by closeness in time.

Candidates are pairs that share a blocking key (such as card and amount) and
lie within a time window. Pairs are then taken smallest gap first; a taken
pair removes every other candidate of either of its two events.

All candidates have one strict order. A pair that is the best of both its events is taken
by the greedy choice whatever happens elsewhere, so each round takes all such pairs at once and
drops the other candidates of their events; nothing is ever solved inside one task. Most
events have one candidate and leave in the first round; further rounds hold only the contested
rest. Candidates are built with a time-bucketed equi-join (bucket = window width, neighbours
searched in the adjacent buckets), never by pairing every event of a key with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.operators.graph import WorkArea

PAIR_SCHEMA = T.StructType([
    T.StructField("left_id", T.StringType()),
    T.StructField("right_id", T.StringType()),
    T.StructField("gap_seconds", T.DoubleType()),
])


def greedy_time_match(left: DataFrame, right: DataFrame, window_seconds: int) -> DataFrame:
    """Pairs ``left`` and ``right`` events one to one, smallest time gap first.

    Both inputs have ``id`` (unique string), ``key`` (blocking key, non-null)
    and ``ts`` (timestamp); ``right`` also has ``tie``, a struct ``(a, b)``.
    ``gap_seconds`` is left time minus right time. Equal gaps go to the
    smaller left id, then the smaller right ``tie``.
    """
    micros = F.unix_micros("ts")
    width = window_seconds * 1_000_000
    lb = left.select(F.col("id").alias("left_id"), F.col("key").alias("key"),
                     micros.alias("l_us"),
                     F.floor(micros / F.lit(width)).alias("bucket"))
    rb = right.select(F.col("id").alias("right_id"), F.col("key").alias("r_key"),
                      micros.alias("r_us"), F.col("tie").alias("r_tie"),
                      F.explode(F.array(*[F.floor(micros / F.lit(width)) + d for d in (-1, 0, 1)]))
                      .alias("r_bucket"))
    cand = (lb.join(rb, (lb.key == rb.r_key) & (lb.bucket == rb.r_bucket), "inner")
            .where(F.abs(F.col("l_us") - F.col("r_us")) <= F.lit(width))
            .select("left_id", "right_id", F.struct(
                F.abs(F.col("l_us") - F.col("r_us")).alias("abs_gap"), "left_id", "r_tie", "right_id",
                ((F.col("l_us") - F.col("r_us")) / F.lit(1e6)).alias("gap")).alias("order")))

    work, taken = WorkArea(left.sparkSession), []
    open_pairs = work.persist(cand)
    while not open_pairs.isEmpty():
        best = lambda side: open_pairs.groupBy(side).agg(F.min("order").alias("order"))
        chosen = (best("left_id").join(best("right_id").withColumnRenamed("order", "r_order"),
                                       F.col("order") == F.col("r_order")))
        chosen = work.persist(chosen.select("left_id", "right_id", F.col("order.gap").alias("gap_seconds")))
        taken.append(chosen)
        for side in ("left_id", "right_id"):
            open_pairs = open_pairs.join(chosen.select(side), side, "left_anti")
        open_pairs = work.persist(open_pairs)
    pairs = left.sparkSession.createDataFrame([], PAIR_SCHEMA)
    for chosen in taken:
        pairs = pairs.unionByName(chosen)
    return pairs
