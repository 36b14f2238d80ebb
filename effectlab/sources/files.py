"""CSV and JSON-lines files: the formats submissions, samples and training records travel in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.sources.json_maps import cached_entries, unreadable_files
from effectlab.sources.tables import require_columns


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header; multi-line and quoted cells are escaped by doubling quotes, spaces kept.

    For a single file only the finished rows go to one task; they are computed in as many as without it.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str | None = None, required=()) -> DataFrame:
    """Read CSV written by ``write_csv`` (or by pandas): header, quoted multi-line cells."""
    reader = (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
              .option("escape", '"'))
    if schema:
        reader = reader.schema(schema)
    return require_columns(reader.csv(path), required, path)


def read_pairs(spark: SparkSession, path: str, labelled: bool = True) -> DataFrame:
    """Labelled (id, pert, gene, label) or unlabelled (id, pert, gene) pairs from CSV, all text."""
    cols = ("id", "pert", "gene", "label") if labelled else ("id", "pert", "gene")
    df = read_csv(spark, path, required=cols)
    return df.select(*[F.col(c).cast("string") for c in cols])


def read_prompt_overrides(spark: SparkSession, path: str) -> DataFrame:
    """Per-question prompts from CSV, JSON lines or NDJSON (by suffix); the last row of an id wins.

    File order is kept through the file name and the row's position in the file.
    """
    lower = path.lower()
    if lower.endswith((".jsonl", ".ndjson", ".json")):
        df = spark.read.json(path)
    else:
        df = read_csv(spark, path)
    require_columns(df, ("id", "prompt"), path)
    ordered = df.select(F.col("id").cast("string").alias("id"), F.col("prompt").cast("string").alias("prompt"),
                        F.col("_metadata.file_path").alias("_f"), F.monotonically_increasing_id().alias("_r"))
    return ordered.groupBy("id").agg(F.max_by("prompt", F.struct("_f", "_r")).alias("prompt"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, e.g. ``{"messages": [...]}`` chat records."""
    df.write.mode("errorifexists").json(path)


def read_response_logs(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Saved result caches: JSON files that map a request key to its stored result.

    Returns (file, key, result) rows, the result as JSON text (strings bare), and the files that hold no JSON object
    as (file, text), so a run can inspect or re-request them. A file is read entry by entry, so a task's memory doesn't grow with it.
    Files may lie wherever Arrow's file systems reach; empty ones are passed over.
    """
    # Spark lists the files without reading them
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"))
    files = files.repartition(F.col("file"))
    entries = files.mapInArrow(cached_entries, "file string, key string, result string")
    return entries, files.mapInArrow(unreadable_files, "file string, text string")
