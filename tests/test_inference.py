"""Batch inference with retries and a resumable run, driven by a made-up deterministic model."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from effectlab.plans import jobs


def healthy_model_factory():
    """A made-up model for the test that always answers B."""
    def call(prompt, seed):
        return json.dumps({"choices": [{"message": {"content": "<answer>B</answer>"}}]})
    return call


def always_failing_factory():
    def call(prompt, seed):
        raise RuntimeError("model down")
    return call


def dying_model_factory():
    """A made-up model for the test whose process ends at one question."""
    def call(prompt, seed):
        if prompt == "P and G7":
            raise SystemExit
        return json.dumps({"choices": [{"message": {"content": "<answer>A</answer>"}}]})
    return call


def test_a_broken_run_keeps_what_was_finished(spark, scratch):
    questions = spark.createDataFrame([(f"P_G{i}", "P", f"G{i}") for i in range(12)], "id string, pert string, gene string")
    overrides = spark.createDataFrame([], "override_id bigint, id string, prompt string, written_at timestamp")
    templates = spark.createDataFrame([(1, "format", "{pert} and {gene}", dt.datetime(2024, 1, 1))],
                                      "template_id bigint, dialect string, body string, updated_at timestamp")
    run = lambda factory: jobs.track_a_inference_run(spark, questions, overrides, templates, f"{scratch}/responses", factory, "run-1",
                                                     seeds=(42,), max_retries=0, backoff=(0.0,), partitions=3, every=1)
    with pytest.raises(Exception):
        run(dying_model_factory)
    kept = {r["response_id"] for r in spark.read.parquet(f"{scratch}/responses").collect()}
    assert 0 < len(kept) < 12
    whole = run(healthy_model_factory).collect()
    assert len(whole) == 12 and sum("A</answer>" in r["completion"] for r in whole) == len(kept)
