"""Number the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.storage import stored


def ordered(df: DataFrame, *order: str, then: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` in ascending order of its columns ``order`` (nulls first) and ``then``; add ``row``, a number that rises with it.

    The rows are dealt out by ranges of ``order``, so a group that comes first in ``order`` spreads over as many tasks as it needs. The upper 31 bits
    of ``row`` are the number of the range; within a range the numbers have no gaps.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order, *then)
    return stored(ranges.withColumn("row", F.monotonically_increasing_id()), "ordered")


def numbered(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``place``, the number of each row (from 0) among those with the same ``group``, in ascending ``order``."""
    rows = ordered(df, group, *order).withColumn("range", F.shiftright("row", 33))
    parts = rows.groupBy(F.col(group).alias("of"), F.col("range").alias("in_range")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("of").orderBy("in_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("of", "in_range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    rows = rows.join(parts, rows[group].eqNullSafe(parts["of"]) & (rows["range"] == parts["in_range"]))
    return rows.withColumn("place", F.col("row") + F.col("shift")).select(*df.columns, "place")
