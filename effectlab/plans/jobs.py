"""Whole jobs: chains of operators that read raw tables, write their outputs and report.

Outputs go to folders the caller names; nothing existing is deleted. Re-running a job adds a new
snapshot of a merged table or fails on an existing file output, so a repeated run is never silently
mixed with an old one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators import datasets, experiments, inference, metrics, pairs, prompts, responses, submissions
from effectlab.session import materialize
from effectlab.sources.files import write_csv, write_json_lines
from effectlab.sources.store import append_rows, merge_latest, read_appended, read_current, write_version
from effectlab.sources.tables import TABLE_COLUMNS, require_columns


EFFECT_KEYS = ["screen_id", "pert", "gene"]


def ingest_screen_effects_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean effect rows into ``out_dir/effects`` (merged by key over all loads) and ``out_dir/quarantine`` (of this load).

    Returns a one-row report: rows read, repeated, quarantined and kept.
    """
    require_columns(raw, TABLE_COLUMNS["screen_effects"], "screen_effects")
    kept, bad = datasets.ingest_screen_effects(raw)
    # a key's versions may come in different loads, so their ids are kept
    append_rows(datasets.good_effects(raw).select(*EFFECT_KEYS, "effect_id").distinct(), f"{out_dir}/effect_ids")
    versions = read_appended(spark, f"{out_dir}/effect_ids").groupBy(*EFFECT_KEYS).agg(F.count_distinct("effect_id").alias("n_versions"))
    merge_latest(spark, kept.drop("n_versions"), f"{out_dir}/latest_effects", EFFECT_KEYS, ["measured_at", "loaded_at", "effect_id"])
    write_version(read_current(spark, f"{out_dir}/latest_effects").join(versions, EFFECT_KEYS).select(*kept.columns), f"{out_dir}/effects")
    merged = read_current(spark, f"{out_dir}/effects")
    write_version(bad, f"{out_dir}/quarantine")
    counts = raw.agg(F.count("*").alias("rows_read"), F.count_distinct("effect_id").alias("_distinct"))
    n_bad = read_current(spark, f"{out_dir}/quarantine").agg(F.count("*")).scalar()
    n_kept = merged.agg(F.count("*")).scalar()
    return counts.select("rows_read", (F.col("rows_read") - F.col("_distinct")).alias("repeated"),
                         n_bad.alias("quarantined"), n_kept.alias("kept"))


def ingest_gene_pairs_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Clean labelled pairs and write the training, question, solution and quarantine tables."""
    require_columns(raw, TABLE_COLUMNS["gene_pairs"], "gene_pairs")
    clean, quarantined = pairs.ingest_gene_pairs(raw)
    parts = pairs.benchmark_parts(clean)
    parts["quarantine"] = quarantined
    for name, df in parts.items():
        write_version(df, f"{out_dir}/{name}")
    return {name: read_current(spark, f"{out_dir}/{name}") for name in parts}


def build_benchmark_job(spark: SparkSession, raw: DataFrame, out_dir: str, seed=42) -> dict[str, DataFrame]:
    """Build the benchmark from effect statistics and write ``train`` and ``test`` tables.

    Train rows come from the train pools; validation rows become the Public part and test rows the
    Private part of the test table.
    """
    built = datasets.build_benchmark_pairs(raw, seed=seed)
    write_version(built, f"{out_dir}/_all")
    allrows = read_current(spark, f"{out_dir}/_all")
    train = allrows.filter(F.col("split") == "train").select("id", "pert", "gene", "label")
    test = (allrows.filter(F.col("split").isin("val", "test"))
            .select("id", "pert", "gene", "label",
                    F.when(F.col("split") == "val", "Public").otherwise("Private").alias("usage")))
    write_version(train, f"{out_dir}/train")
    write_version(test, f"{out_dir}/test")
    return {"train": read_current(spark, f"{out_dir}/train"), "test": read_current(spark, f"{out_dir}/test")}


def write_chat_records(records: DataFrame, path: str) -> None:
    """Chat training records as JSON lines, one ``{"messages": [...]}`` object per line."""
    write_json_lines(records.select("messages"), path)


def track_a_inference_run(spark: SparkSession, questions: DataFrame, overrides: DataFrame, templates: DataFrame,
                          store_path: str, model_factory: Callable, run_id: str, seeds=inference.DEFAULT_SEEDS,
                          template_id: int = 1, max_retries: int = 2, backoff=(1.0, 2.0),
                          partitions: int = 16, every: int = 4) -> DataFrame:
    """Resolve prompts, expand seeds, skip finished requests, call the model and append responses.

    Each task saves its answers after ``every`` calls, so a run that breaks off loses no more than those.
    Stopping and calling again resumes: requests with a stored successful response are skipped, and
    failed ones are retried with their attempt numbers continued. Returns the run's stored log.
    """
    resolved = prompts.resolve_prompts(questions, overrides, templates, template_id)
    requests = inference.expand_seeds(questions, seeds).join(resolved.select("id", "prompt"), "id")
    stored = read_appended(spark, store_path, inference.RESPONSE_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], inference.RESPONSE_SCHEMA)
    pending = inference.pending_requests(requests, stored, run_id)
    todo = pending.join(requests.select("id", "seed", "prompt"), ["id", "seed"])
    todo = materialize(todo)
    inference.infer_into(todo, store_path, model_factory, max_retries, backoff, partitions, every)
    log = read_appended(spark, store_path, inference.RESPONSE_SCHEMA)
    log = spark.createDataFrame([], inference.RESPONSE_SCHEMA) if log is None else log
    return log.filter(F.col("run_id") == run_id).dropDuplicates(["response_id"])


def track_a_submission_job(questions: DataFrame, model_responses: DataFrame, solution: DataFrame, run_id: str,
                           model_name: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the prompt-only track's CSV from stored responses and validate it against the solution."""
    sub = submissions.track_a_submission(questions, model_responses, run_id, model_name)
    write_csv(sub, out_path, single_file=True)
    as_rows = _as_submission_rows(sub, run_id, "A", with_seeds=True)
    return sub, metrics.validate_submission(solution, as_rows)


def track_a_logprob_submission_job(questions: DataFrame, model_responses: DataFrame, solution: DataFrame, run_id: str,
                                   model_name: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the prompt-only track's CSV from responses with token log-probabilities and validate it against the solution."""
    sub = submissions.track_a_logprob_submission(questions, model_responses, run_id, model_name)
    write_csv(sub, out_path, single_file=True)
    return sub, metrics.validate_submission(solution, _as_submission_rows(sub, run_id, "A", with_seeds=True))


def final_standings_job(spark: SparkSession, solution: DataFrame, rows: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``out_dir/standings``, best Private rank first, and ``out_dir/rejected``: every failed check of each run that is not accepted."""
    write_version(experiments.final_standings(solution, rows).orderBy(F.asc_nulls_last("private_rank"), "run_id"), f"{out_dir}/standings")
    standings = read_current(spark, f"{out_dir}/standings")
    limits = {"prompt_tokens_over_limit": "prompt_ok", "tool_calls_over_limit": "calls_ok", "distinct_tools_over_limit": "tools_ok"}
    budgets = metrics.check_budgets(solution, rows).select("run_id", F.inline(F.array(
        *(F.struct(F.lit(check).alias("check"), (~F.col(ok)).cast("bigint").alias("n")) for check, ok in limits.items()))))
    checks = metrics.validate_submission(solution, rows).select("run_id", "check", "n").unionByName(budgets)
    rejected = checks.filter("n > 0").join(standings.filter("not accepted").select("run_id"), "run_id", "left_semi")
    write_version(rejected, f"{out_dir}/rejected")
    return standings, read_current(spark, f"{out_dir}/rejected")


def write_prompt_file(prompt_rows: DataFrame, path: str) -> None:
    """A prompt file (id, prompt) as CSV, which ``read_prompt_overrides`` and the prompt-only run read."""
    write_csv(prompt_rows.select("id", "prompt"), path)


def track_b_submission_job(questions: DataFrame, traces: DataFrame, overrides: DataFrame, templates: DataFrame,
                           solution: DataFrame, run_id: str, model_name: str, out_path: str,
                           n_tools: int = 7) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the agent track's CSV; return it with its validation and budget reports."""
    tokens = submissions.prompt_tokens_for(questions, overrides, templates, budget=16384)
    sub = submissions.track_b_submission(questions, traces, tokens, run_id, model_name, n_tools)
    write_csv(sub, out_path, single_file=True)
    as_rows = _as_submission_rows(sub, run_id, "B")
    return sub, metrics.validate_submission(solution, as_rows), metrics.check_budgets(solution, as_rows)


def track_c_submission_job(questions: DataFrame, model_responses: DataFrame, run_id: str, model_name: str,
                           out_path: str, seed: int = 42) -> DataFrame:
    sub = submissions.track_c_submission(questions, model_responses, run_id, model_name, seed)
    write_csv(sub, out_path, single_file=True)
    return sub


SEED_PREDICTIONS_TYPE = "array<struct<seed:int,prediction_up:double,prediction_down:double,reasoning_trace:string>>"


def _as_submission_rows(sub: DataFrame, run_id: str, track: str, with_seeds: bool = False) -> DataFrame:
    """A track file in the layout of the submitted-rows table, for validation and budgets."""
    cols = set(sub.columns)
    seeds = F.array(*[F.struct(F.lit(s).alias("seed"), F.col(f"prediction_up_seed{s}").alias("prediction_up"),
                               F.col(f"prediction_down_seed{s}").alias("prediction_down"),
                               F.col(f"reasoning_trace_seed{s}").alias("reasoning_trace"))
                      for s in inference.DEFAULT_SEEDS]) if with_seeds else F.lit(None).cast(SEED_PREDICTIONS_TYPE)

    def text(c: str):
        return F.col(c).cast("string") if c in cols else F.lit(None).cast("string")

    return sub.select(F.xxhash64(F.lit(run_id), "id").alias("row_id"), F.lit(run_id).alias("run_id"),
                      F.lit(track).alias("track"), "id", "prediction_up", "prediction_down",
                      seeds.alias("seed_predictions"), text("reasoning_trace").alias("reasoning_trace"),
                      text("tokens_used").alias("tokens_used"), text("prompt_tokens").alias("prompt_tokens"),
                      text("num_tool_calls").alias("num_tool_calls"),
                      text("num_distinct_tools").alias("num_distinct_tools"), "model_name")


def append_experiment(spark: SparkSession, history_path: str, scores: DataFrame, version: str, notes: str,
                      run_id: str | None = None) -> DataFrame:
    """Add a run's scores to the experiment history table (a new version) and return the history."""
    from effectlab.operators.experiments import experiment_log

    history = read_current(spark, history_path)
    updated = experiment_log(history, scores, version, notes, run_id)
    write_version(updated, history_path)
    return read_current(spark, history_path)


def flatten_completions_job(spark: SparkSession, model_responses: DataFrame, unreadable_path: str) -> DataFrame:
    """Flatten completions and write the unreadable responses to a side table."""
    flat, unreadable = responses.flatten_completions(model_responses)
    write_version(unreadable, unreadable_path)
    return flat
