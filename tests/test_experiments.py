"""Leaderboard ranks, split summaries and prompt-variant evaluation on small made-up inputs."""

import json
import zlib

import pytest
from pyspark.sql import functions as F

from effectlab.operators import experiments, metrics
from tests.test_metrics import SUB_SCHEMA, _pairs


def _run(spark, run, rows, calls="3", tokens="100"):
    return spark.createDataFrame(
        [(zlib.crc32(f"{run}:{i}".encode()), run, "B", rid, u, d, None, "t", tokens, "10", calls, "5", "m")
         for i, (rid, u, d) in enumerate(rows)], SUB_SCHEMA)


def test_leaderboard_ties_share_a_rank(spark):
    labels = ["up", "down", "none", "none", "up", "down"]
    ids = [f"P{i}_G{i}" for i in range(6)]
    pairs = _pairs(spark, [(i, lab, "Private") for i, lab in zip(ids, labels)])
    perfect = [(0.9, 0.0), (0.1, 0.8), (0.0, 0.1), (0.1, 0.0), (0.8, 0.1), (0.1, 0.9)]
    worse = [(0.1, 0.1), (0.5, 0.4), (0.4, 0.4), (0.1, 0.0), (0.8, 0.1), (0.1, 0.9)]
    subs = (_run(spark, "a", [(i, *p) for i, p in zip(ids, perfect)])
            .unionByName(_run(spark, "b", [(i, *p) for i, p in zip(ids, perfect)], calls="7", tokens="1,000"))
            .unionByName(_run(spark, "c", [(i, *p) for i, p in zip(ids, worse)])))
    board = {r["run_id"]: r for r in experiments.leaderboard(metrics.solution_rows(pairs), subs).collect()}
    assert board["a"]["rank"] == board["b"]["rank"] == 1 and board["c"]["rank"] == 3
    assert board["a"]["tokens_used"] == 600 and board["b"]["tokens_used"] == 0 and board["b"]["tool_calls"] == 42


def test_split_summary_counts_scored_splits(spark):
    rows = [(f"P{p}_G{g}", ["up", "down", "none"][(p + g) % 3], "Public") for p in range(8) for g in range(12)]
    pairs = _pairs(spark, rows)
    subs = _run(spark, "r", [(i, 0.1 * (zlib.crc32(i.encode()) % 7), 0.05 * (zlib.crc32(i.encode()) % 5))
                              for i, _, _ in rows])
    got = {r["metric"]: r for r in experiments.multi_split_summary(pairs, subs, split_seeds=(0, 1, 2, 3)).collect()}
    assert set(got) == {"de_auroc", "dir_auroc", "score"}
    assert all(0 <= r["splits"] <= 4 for r in got.values())
    if got["score"]["splits"] >= 2:
        assert got["score"]["stddev"] is not None


def test_experiment_log_replaces_same_version(spark):
    scores = spark.createDataFrame([("r", "Public", 0.7, 0.6, 0.8, True, None)],
                                   "run_id string, usage string, score double, de_auroc double, dir_auroc double, "
                                   "valid boolean, error string")
    first = experiments.experiment_log(None, scores, "v1", "a")
    again = experiments.experiment_log(first, scores, "v1", "b")
    more = experiments.experiment_log(again, scores, "v2", "c")
    assert [(r["version"], r["notes"]) for r in sorted(more.collect())] == [("v1", "b"), ("v2", "c")]


def oracle_model_factory():
    """A made-up model for the test that reads the pair from the prompt and answers from a fixed rule."""
    def call(prompt, seed):
        letter = "A" if "G1" in prompt else "C"
        return json.dumps({"choices": [{"message": {"content": f"<answer>{letter}</answer>"}}]})
    return call


def test_prompt_variants_are_scored_per_template(spark):
    rows = [(f"P{p}_G{g}", f"P{p}", f"G{g}", "up" if g == 1 else ["down", "none"][g % 2], "Train")
            for p in range(8) for g in range(10)]
    pairs = spark.createDataFrame(rows, "id string, pert string, gene string, label string, usage string")
    import datetime as dt
    templates = spark.createDataFrame([(1, "format", "{pert} knocked down; {gene}?", dt.datetime(2024, 1, 1)),
                                       (2, "fixed", "Which way?", dt.datetime(2024, 1, 1))],
                                      "template_id bigint, dialect string, body string, updated_at timestamp")
    got = experiments.evaluate_prompts(pairs, templates, oracle_model_factory, split_seeds=(0, 1), part="dev",
                                       backoff=(0.0,)).collect()
    assert {(r["template_id"], r["split_seed"]) for r in got} == {(1, 0), (1, 1), (2, 0), (2, 1)}
    assert all(r["rows"] == r["parsed"] for r in got)


def test_answers_are_parsed_once(spark):
    rows = [(f"P{p}_G{g}", f"P{p}", f"G{g}", ["up", "down", "none"][g % 3], "Train") for p in range(4) for g in range(4)]
    pairs = spark.createDataFrame(rows, "id string, pert string, gene string, label string, usage string")
    templates = spark.createDataFrame([(1, "fixed", "Which way?", None)], "template_id bigint, dialect string, body string, updated_at timestamp")
    got = experiments.evaluate_prompts(pairs, templates, oracle_model_factory, part="dev", backoff=(0.0,))
    # scores and counts both start from predictions that are already read
    assert "from_json" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert [r["template_id"] for r in got.collect()] == [1]
