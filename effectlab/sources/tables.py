"""Reading the benchmark's raw tables with a column check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each raw table must carry; extra columns are allowed.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "screen_effects": ("effect_id", "screen_id", "pert", "gene", "log2fc", "fdr", "base_mean",
                       "measured_at", "loaded_at"),
    "gene_pairs": ("id", "pert", "gene", "label", "usage"),
    "prompt_overrides": ("override_id", "id", "prompt", "written_at"),
    "prompt_templates": ("template_id", "dialect", "body", "updated_at"),
    "model_responses": ("response_id", "run_id", "id", "seed", "attempt", "requested_at", "call_ok",
                        "http_status", "completion", "error"),
    "agent_traces": ("trace_id", "run_id", "id", "agent", "parent_trace_id", "trajectory", "final_text",
                     "tokens", "tool_calls", "error", "finished_at"),
    "submission_rows": ("row_id", "run_id", "track", "id", "prediction_up", "prediction_down",
                        "seed_predictions", "reasoning_trace", "tokens_used", "prompt_tokens",
                        "num_tool_calls", "num_distinct_tools", "model_name"),
    "tool_requests": ("request_id", "run_id", "id", "tool", "pert", "gene", "max_partners", "requested_at"),
    "gene_annotations": ("symbol", "name", "summary", "go_bp", "kegg"),
    "gene_interactions": ("symbol", "partner", "partner_id", "score"),
}


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def require_columns(df: DataFrame, columns, name: str = "table") -> DataFrame:
    """Fail when ``df`` lacks any of ``columns``; return ``df`` unchanged otherwise."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` and check its required columns."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return require_columns(df, TABLE_COLUMNS.get(name, ()), name)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, base_dir, n) for n in names)
