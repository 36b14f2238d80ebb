"""Exact row numbers that do not gather a group into one task.

A plain ``row_number().over(partitionBy(g).orderBy(h))`` puts each group in one task. When the order
starts with a uniform 60-bit hash, the top bits of the hash split each group into ordered buckets: rows
are numbered inside (group, bucket) and shifted by the sizes of the earlier buckets, which come from a
table with one row per (group, bucket). The result equals the plain row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def bucketed_row_number(df: DataFrame, partition_cols, hash_col: str, tie_cols=(), out: str = "_rank",
                        bucket_bits: int = 10) -> DataFrame:
    """Add ``out``: 1-based row number within ``partition_cols`` ordered by ``hash_col`` then ``tie_cols``.

    ``hash_col`` must be a non-negative BIGINT below 2**60 (see ``seeded_hash``).
    """
    parts = list(partition_cols)
    shift = HASH_BITS - bucket_bits
    with_bucket = df.withColumn("_hb", F.shiftright(F.col(hash_col), shift))
    sizes = with_bucket.groupBy(*parts, "_hb").agg(F.count("*").alias("_bs"))
    w_off = (Window.partitionBy(*parts).orderBy("_hb") if parts else Window.orderBy("_hb"))
    offsets = sizes.withColumn("_bo", F.coalesce(
        F.sum("_bs").over(w_off.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = Window.partitionBy(*parts, "_hb").orderBy(F.col(hash_col), *[F.col(c) for c in tie_cols])
    # null-safe on the partition columns: a null group is a group of its own
    renamed = offsets.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(parts)],
                             F.col("_hb").alias("_kb"), "_bo")
    cond = with_bucket["_hb"] == renamed["_kb"]
    for i, c in enumerate(parts):
        cond = cond & with_bucket[c].eqNullSafe(renamed[f"_k{i}"])
    joined = with_bucket.join(renamed, cond).drop(*[f"_k{i}" for i in range(len(parts))], "_kb")
    return (joined.withColumn(out, (F.row_number().over(inner) + F.col("_bo")).cast("bigint"))
            .drop("_hb", "_bo"))
