"""Named queries: each reads the raw tables under ``base_dir`` and returns one DataFrame.

Queries about one run take its id; left unset, they use the first run id of the table in byte order.

These are the entry points a scheduler or notebook calls; each is a thin composition of the
operators, with the defaults of the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators import (comparison, datasets, evidence, experiments, metrics, prompts, responses,
                                 sampling)
from effectlab.operators import pairs as pairs_ops
from effectlab.session import materialize
from effectlab.sources.tables import read_table


def _solution_and_submissions(spark: SparkSession, base_dir: str):
    pairs = read_table(spark, base_dir, "gene_pairs")
    subs = read_table(spark, base_dir, "submission_rows")
    return metrics.solution_rows(pairs), subs


# ---- scoring ---------------------------------------------------------------------------------

def build_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.build_predictions(read_table(spark, base_dir, "submission_rows"))


def align_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.align_predictions(*_solution_and_submissions(spark, base_dir))


def binary_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.binary_tasks(align_predictions(spark, base_dir))


def auroc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.auroc(binary_tasks(spark, base_dir))


def score_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.score_submission(*_solution_and_submissions(spark, base_dir))


def validate_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.validate_submission(*_solution_and_submissions(spark, base_dir))


def check_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.check_budgets(*_solution_and_submissions(spark, base_dir))


def decide_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.decide_labels(align_predictions(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(decide_labels(spark, base_dir))


def mean_score_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.mean_score_by_label(align_predictions(spark, base_dir))


def direction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.direction_accuracy(align_predictions(spark, base_dir))


# ---- dataset build from effect statistics ----------------------------------------------------

def ingest_screen_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    kept, _ = datasets.ingest_screen_effects(read_table(spark, base_dir, "screen_effects"))
    return kept


def screen_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.screen_agreement(read_table(spark, base_dir, "screen_effects"))


def label_screen_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.label_screen_effects(read_table(spark, base_dir, "screen_effects"))


def build_labelled_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.build_labelled_pairs(read_table(spark, base_dir, "screen_effects"))


def eligible_perts(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.eligible_perts(build_labelled_pairs(spark, base_dir))


def top_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = build_labelled_pairs(spark, base_dir)
    return datasets.top_effects(pairs, datasets.eligible_perts(pairs))


def disjoint_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.disjoint_split(build_labelled_pairs(spark, base_dir), seed=42)


def sample_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = materialize(build_labelled_pairs(spark, base_dir))
    positives = datasets.top_effects(pairs, datasets.eligible_perts(pairs))
    return datasets.sample_negatives(pairs, positives, seed=42)


def build_benchmark_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.build_benchmark_pairs(read_table(spark, base_dir, "screen_effects"), seed=42)


# ---- labelled pairs ---------------------------------------------------------------------------

def ingest_gene_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    clean, _ = pairs_ops.ingest_gene_pairs(read_table(spark, base_dir, "gene_pairs"))
    return clean


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.label_distribution(read_table(spark, base_dir, "gene_pairs"))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.dataset_profile(read_table(spark, base_dir, "gene_pairs"))


def split_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.split_overlap(read_table(spark, base_dir, "gene_pairs"))


def summarize_by_pert(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.summarize_by_pert(read_table(spark, base_dir, "gene_pairs"))


def summarize_by_gene(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.summarize_by_gene(read_table(spark, base_dir, "gene_pairs"))


# ---- samples and splits -----------------------------------------------------------------------

def blocked_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.blocked_split_of_training(read_table(spark, base_dir, "gene_pairs"), seed=0)


def allocate_quotas(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.allocate_quotas(sampling.train_strata(read_table(spark, base_dir, "gene_pairs")), n=150)


def stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.stratified_sample(sampling.train_strata(read_table(spark, base_dir, "gene_pairs")),
                                      n=150, seed=42)


def seeded_shuffle(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.seeded_shuffle(read_table(spark, base_dir, "gene_pairs"), seed=42)


def cap_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.cap_rows(read_table(spark, base_dir, "gene_pairs"), n=500)


def sample_fewshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.sample_fewshot(read_table(spark, base_dir, "gene_pairs"))


# ---- response logs ----------------------------------------------------------------------------

def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_responses")


def latest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.latest_responses(_responses(spark, base_dir))


def flatten_completions(spark: SparkSession, base_dir: str) -> DataFrame:
    flat, _ = responses.flatten_completions(_responses(spark, base_dir))
    return flat


def _flat(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.parsed_successful(_responses(spark, base_dir))


def split_reasoning(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.split_reasoning(_flat(spark, base_dir))


def classify_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.classify_responses(_flat(spark, base_dir))


def extract_tagged_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.extract_tagged_answers(_flat(spark, base_dir))


def logprob_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.logprob_predictions(_flat(spark, base_dir), mode="strict")


def logprob_predictions_loose(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.logprob_predictions(_flat(spark, base_dir), mode="loose")


def sanitize_logprobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.sanitize_logprobs(_responses(spark, base_dir))


def first_token_logprobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.first_token_logprobs(_flat(spark, base_dir))


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.run_health(_responses(spark, base_dir))


def json_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.json_predictions(_flat(spark, base_dir))


def fenced_json_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.fenced_json_predictions(_flat(spark, base_dir))


def normalize_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.normalize_predictions(fenced_json_predictions(spark, base_dir))


# ---- prompts ----------------------------------------------------------------------------------

def _questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.test_questions(read_table(spark, base_dir, "gene_pairs"))


def latest_prompt_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompts.latest_prompt_overrides(read_table(spark, base_dir, "prompt_overrides"))


def render_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompts.render_prompts(_questions(spark, base_dir), read_table(spark, base_dir, "prompt_templates"))


def render_fewshot_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = read_table(spark, base_dir, "gene_pairs")
    seeds = sampling.DEFAULT_SEEDS
    return prompts.render_fewshot_prompts(pairs_ops.test_questions(pairs), sampling.sample_fewshot(pairs, seeds, 2),
                                          seeds)


def resolve_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompts.resolve_prompts(_questions(spark, base_dir), read_table(spark, base_dir, "prompt_overrides"),
                                   read_table(spark, base_dir, "prompt_templates"), template_id=1)


def prompt_token_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompts.prompt_token_audit(resolve_prompts(spark, base_dir), budget=4096)


def build_chat_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompts.build_chat_records(read_table(spark, base_dir, "gene_pairs"))


# ---- requests ---------------------------------------------------------------------------------


def _first_run(df: DataFrame):
    """The first run id of a table in byte order, as a scalar subquery (the default run of a query)."""
    return df.agg(F.min("run_id")).scalar()


# ---- agents and evidence ----------------------------------------------------------------------

def _traces(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "agent_traces")


def _annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    ann = read_table(spark, base_dir, "gene_annotations")
    return ann.withColumn("_stored_order", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def lookup_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return evidence.lookup_examples(read_table(spark, base_dir, "gene_pairs"))


def annotate_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return evidence.annotate_entities(read_table(spark, base_dir, "gene_pairs"), _annotations(spark, base_dir),
                                      order_col="_stored_order")


def top_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    return evidence.top_partners(read_table(spark, base_dir, "gene_pairs"),
                                 read_table(spark, base_dir, "gene_interactions"), k=10)


def _lookup_tables(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "gene_pairs"), _annotations(spark, base_dir), read_table(spark, base_dir, "gene_interactions")


def answer_tool_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return evidence.answer_tool_requests(read_table(spark, base_dir, "tool_requests"), *_lookup_tables(spark, base_dir))


def evidence_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return evidence.evidence_prompts(*_lookup_tables(spark, base_dir), read_table(spark, base_dir, "prompt_templates"))


# ---- submissions ------------------------------------------------------------------------------


# ---- experiments ------------------------------------------------------------------------------

def multi_split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.multi_split_summary(read_table(spark, base_dir, "gene_pairs"),
                                           read_table(spark, base_dir, "submission_rows"))


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.leaderboard(*_solution_and_submissions(spark, base_dir), usage="Private")


def final_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.final_standings(metrics.solution_rows(read_table(spark, base_dir, "gene_pairs")),
                                       read_table(spark, base_dir, "final_submissions"))


def compare_final_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs, rows = read_table(spark, base_dir, "gene_pairs"), read_table(spark, base_dir, "final_submissions")
    solution = metrics.solution_rows(pairs)
    accepted = materialize(experiments.final_standings(solution, rows).filter("accepted").select("run_id"))
    return comparison.compare_runs(solution, rows, accepted, pairs)


def score_stored_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    clean, _ = pairs_ops.ingest_gene_pairs(read_table(spark, base_dir, "gene_pairs"))
    return experiments.score_stored_runs(pairs_ops.benchmark_parts(clean)["solution"], _responses(spark, base_dir))


def experiment_log(spark: SparkSession, base_dir: str, version: str = "v1", notes: str = "stored submissions", run_id=None) -> DataFrame:
    scores = score_submission(spark, base_dir)
    run_id = _first_run(read_table(spark, base_dir, "submission_rows")) if run_id is None else run_id
    return experiments.experiment_log(None, scores.filter(F.col("run_id") == run_id), version, notes)


# ---- further reports ----------------------------------------------------------------------------

def rejected_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompts.rejected_templates(read_table(spark, base_dir, "prompt_templates"))


def quarantined_screen_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    _, bad = datasets.ingest_screen_effects(read_table(spark, base_dir, "screen_effects"))
    return bad


def quarantined_gene_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    _, bad = pairs_ops.ingest_gene_pairs(read_table(spark, base_dir, "gene_pairs"))
    return bad


def seed_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.seed_scores(*_solution_and_submissions(spark, base_dir))


def pert_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.pert_balance(read_table(spark, base_dir, "gene_pairs"))


def token_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.token_summary(_responses(spark, base_dir))
