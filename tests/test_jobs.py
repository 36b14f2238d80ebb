"""Whole jobs that write: ingest tables, track files with their checks, chat records, the experiment
history, file readers."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from effectlab.operators import metrics, pairs
from effectlab.plans import jobs, queries
from effectlab.sources import files
from effectlab.sources.store import read_current
from effectlab.sources.tables import MissingColumnsError, read_table


def test_gene_pair_ingest_writes_parts(spark, data_root, scratch):
    raw = read_table(spark, str(data_root / "odd"), "gene_pairs")
    parts = jobs.ingest_gene_pairs_job(spark, raw, scratch)
    assert set(parts) == {"train", "questions", "solution", "quarantine"}
    clean_ids = {r["id"] for name in ("train", "questions") for r in parts[name].select("id").collect()}
    bad_ids = {r["id"] for r in parts["quarantine"].select("id").collect()}
    assert not clean_ids & bad_ids
    assert clean_ids | bad_ids == {r["id"] for r in raw.select("id").collect()}
    with pytest.raises(MissingColumnsError):
        jobs.ingest_gene_pairs_job(spark, raw.drop("usage"), scratch + "/other")


def test_track_files_are_written_and_checked(spark, data_root, scratch):
    base = str(data_root / "sf0.01")
    gp = read_table(spark, base, "gene_pairs")
    questions, solution = pairs.test_questions(gp), metrics.solution_rows(gp)
    sub, report = jobs.track_a_submission_job(questions, read_table(spark, base, "model_responses"), solution,
                                              "r000-tag", "m", f"{scratch}/a")
    assert {r["check"]: r["n"] for r in report.collect()}["missing_id"] == 0
    written = files.read_csv(spark, f"{scratch}/a")
    assert written.count() == questions.count() and written.columns == sub.columns
    sub_b, report_b, budgets = jobs.track_b_submission_job(
        questions, read_table(spark, base, "agent_traces"), read_table(spark, base, "prompt_overrides"),
        read_table(spark, base, "prompt_templates"), solution, "r000-agent", "m", f"{scratch}/b")
    assert budgets.collect()[0]["track"] == "B"
    assert {r["check"]: r["n"] for r in report_b.collect()}["null_prediction"] == 0
    back = {r["id"]: r for r in files.read_csv(spark, f"{scratch}/b").collect()}
    some = next(r for r in sub_b.collect() if r["reasoning_trace"] != "none")
    assert json.loads(back[some["id"]]["reasoning_trace"]) == json.loads(some["reasoning_trace"])


def test_chat_records_as_json_lines(spark, data_root, scratch):
    records = queries.build_chat_records(spark, str(data_root / "sf0.001"))
    jobs.write_chat_records(records, f"{scratch}/chat")
    lines = [json.loads(line) for p in Path(f"{scratch}/chat").glob("part-*") for line in p.read_text().splitlines()]
    assert len(lines) == records.count()
    assert all([m["role"] for m in rec["messages"]] == ["system", "user", "assistant"] for rec in lines)


def test_experiment_history_appends_and_replaces(spark, data_root, scratch):
    scores = queries.score_submission(spark, str(data_root / "sf0.001"))
    runs = sorted({r["run_id"] for r in scores.select("run_id").collect()})
    path = f"{scratch}/history"
    jobs.append_experiment(spark, path, scores, "v1", "first", runs[0])
    jobs.append_experiment(spark, path, scores, "v2", "second", runs[1])
    history = jobs.append_experiment(spark, path, scores, "v1", "again", runs[0])
    rows = history.collect()
    assert len(rows) == 4
    assert {r["notes"] for r in rows if r["version"] == "v1"} == {"again"}


def test_benchmark_build_writes_train_and_test(spark, data_root, scratch):
    raw = read_table(spark, str(data_root / "sf0.001"), "screen_effects")
    out = jobs.build_benchmark_job(spark, raw, scratch, seed=1)
    train, test = out["train"], out["test"]
    assert train.join(test, "pert").count() == 0 and train.join(test, "gene").count() == 0
    assert {r["usage"] for r in test.select("usage").distinct().collect()} <= {"Public", "Private"}


def test_unreadable_completions_go_to_a_side_table(spark, data_root, scratch):
    log = read_table(spark, str(data_root / "sf0.01"), "model_responses")
    flat = jobs.flatten_completions_job(spark, log, f"{scratch}/unreadable")
    side = read_current(spark, f"{scratch}/unreadable")
    assert side.count() == flat.filter(~F.col("parse_ok")).count()


def test_csv_and_jsonl_readers(spark, scratch):
    Path(f"{scratch}/pairs.csv").write_text('id,pert,gene,label\nP_G,P,G,up\n"P_H",P,H,"no\nchange"\n')
    got = files.read_pairs(spark, f"{scratch}/pairs.csv").collect()
    assert [r["label"] for r in sorted(got)] == ["up", "no\nchange"]
    with pytest.raises(MissingColumnsError):
        files.read_csv(spark, f"{scratch}/pairs.csv", required=("id", "usage"))
    Path(f"{scratch}/over.jsonl").write_text('{"id": "Q", "prompt": "first"}\n{"id": "Q", "prompt": "second"}\n'
                                             '{"id": 7, "prompt": "x"}\n')
    over = {r["id"]: r["prompt"] for r in files.read_prompt_overrides(spark, f"{scratch}/over.jsonl").collect()}
    assert over == {"Q": "second", "7": "x"}


def test_response_caches_and_unreadable_files(spark, scratch):
    Path(f"{scratch}/cache").mkdir()
    Path(f"{scratch}/cache/a.json").write_text(json.dumps({"Q1": {"up": 0.2, "down": 0.1}, "Q2": {"up": 1}}))
    Path(f"{scratch}/cache/b.json").write_text('{"Q3": {"up": 0.5')
    entries, bad = files.read_response_logs(spark, f"{scratch}/cache")
    got = {r["key"]: json.loads(r["result"]) for r in entries.collect()}
    assert got == {"Q1": {"up": 0.2, "down": 0.1}, "Q2": {"up": 1}}
    assert [Path(r["file"]).name for r in bad.collect()] == ["b.json"]
