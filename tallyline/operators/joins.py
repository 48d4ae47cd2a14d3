"""A join helper that keeps rows without a key from meeting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def left_join_nullable_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           extra: Column | None = None) -> DataFrame:
    """Left outer join on ``left_key == right_key`` where many left rows may have
    a NULL key.

    A NULL key never matches, but a hash join would still send every NULL row
    to the same task. Here a NULL key is replaced by a value no real key can
    equal (a NUL character followed by a hash of the row), so those rows spread
    over all tasks and still find no partner. The plan stays a single join,
    without duplicating the left side's subtree. ``extra`` adds conditions.
    """
    spread = F.coalesce(F.col(left_key),
                        F.concat(F.lit("\u0000"), F.xxhash64(*left.columns).cast("string")))
    keyed = left.withColumn("_join_key", spread)
    cond = keyed["_join_key"] == right[right_key]
    if extra is not None:
        cond = cond & extra
    return keyed.join(right, cond, "left").drop("_join_key")
