"""Append-only and versioned Parquet tables, written without deleting anything.

* An append-only table is a folder that only ever receives new files (``append_rows``); readers
  de-duplicate by key.
* A versioned table has a folder for each version below ``data`` and a list of them in ``versions``. A
  write adds a complete version and then its line in the list, with a number above all earlier ones, and readers
  take the version with the highest number. A write that breaks off leaves no line, so the previous state stays in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSIONS_SCHEMA = "version long, name string"


def append_rows(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the append-only table at ``path``."""
    df.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The append-only table at ``path``, or None when nothing was written yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def _last_version(spark: SparkSession, path: str):
    """Number and name of the version in force, or None. Of two writers that took one number, the later name counts."""
    listed = read_appended(spark, f"{path.rstrip('/')}/versions", VERSIONS_SCHEMA)
    return None if listed is None else listed.orderBy(F.desc("version"), F.desc("name")).first()


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df``, which may be empty, as the new complete version of the table at ``path``; return its number."""
    spark, path, name = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}/data/{name}")
    last = _last_version(spark, path)
    number = last["version"] + 1 if last else 1
    append_rows(spark.createDataFrame([(number, name)], VERSIONS_SCHEMA).coalesce(1), f"{path}/versions")
    return number


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the table at ``path``, or None when it has none."""
    last = _last_version(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/data/{last['name']}") if last else None


def merge_latest(spark: SparkSession, new_rows: DataFrame, path: str, keys, order_cols) -> DataFrame:
    """Upsert ``new_rows`` into the versioned table at ``path``: one row per key, the largest
    ``order_cols`` winning. Re-running with the same input gives the same table."""
    current = read_current(spark, path)
    rows = new_rows if current is None else current.unionByName(new_rows.select(*current.columns))
    payload = [c for c in rows.columns if c not in keys and c not in order_cols]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order_cols, *payload)).alias("_b"))
    merged = best.select(*keys, *[F.col("_b")[c].alias(c) for c in list(order_cols) + payload])
    merged = merged.select(*new_rows.columns)
    write_version(merged, path)
    return read_current(spark, path)
