"""Final standings, the log-probability submission, the partner baseline and tool effectiveness against plain Python."""

import json
import math
from collections import Counter, defaultdict

import pytest

from effectlab.operators import metrics, pairs, responses
from effectlab.plans import queries
from effectlab.sources.tables import read_table


def _auroc(rows):
    up, down = [s for t, s in rows if t], [s for t, s in rows if not t]
    return sum((a > b) + (a == b) / 2 for a in up for b in down) / (len(up) * len(down))


def _score(truth, rows):
    de = _auroc([(label != "none", rows[i][0] + rows[i][1]) for i, label in truth])
    return (de + _auroc([(label == "up", rows[i][0] / (rows[i][0] + rows[i][1])) for i, label in truth if label != "none"])) / 2


def test_final_standings(spark, data_root):
    base = str(data_root / "sf0.001")
    got = {r["run_id"]: r for r in queries.final_standings(spark, base).collect()}
    solution = metrics.solution_rows(read_table(spark, base, "gene_pairs")).collect()
    stored = read_table(spark, base, "final_submissions")
    parts = metrics.score_submission(metrics.solution_rows(read_table(spark, base, "gene_pairs")), stored).collect()
    valid = {(r["run_id"], r["usage"]): r["error"] for r in parts}
    rows, spent = defaultdict(dict), Counter()
    ids = {r["id"] for r in solution}
    for r in stored.dropDuplicates(["row_id"]).collect():
        rows[r["run_id"]][r["id"]] = r["prediction_up"], r["prediction_down"]
        spent[r["run_id"]] += int(r["tokens_used"].replace(",", "")) * (r["id"] in ids)
    assert set(got) == set(rows) and any(r["accepted"] for r in got.values()) and not all(r["accepted"] for r in got.values())
    for run, r in got.items():
        assert r["tokens_used"] == spent[run]
        assert r["error"] == (valid[run, "Public"] or valid[run, "Private"]) and r["accepted"] == (r["error"] is None)
        for usage in ("Public", "Private"):
            score, rank = r[f"{usage.lower()}_score"], r[f"{usage.lower()}_rank"]
            if not r["accepted"]:
                assert score is None and rank is None
                continue
            truth = [(s["id"], s["label"]) for s in solution if s["usage"] == usage and s["label"] in ("up", "down", "none")]
            assert math.isclose(score, _score(truth, rows[run]), abs_tol=1e-9)
            assert rank == 1 + sum((o[f"{usage.lower()}_score"] or 0) > score for o in got.values())


def test_sanitising_reads_strictly(spark):
    rows = ["{'a': 1}", '{"a": 1} tail', '{"a": 1}{"b": 2}', "[1]", '{"x": [{"logprob": "+Infinity"}, {"logprob": "-Infinity"}, {"logprob": NaN}, {"logprob": "NaN "}]}']
    log = spark.createDataFrame([(i, True, t) for i, t in enumerate(rows)], "response_id long, call_ok boolean, completion string")
    got, = responses.sanitize_logprobs(log).collect()
    assert got["response_id"] == 4 and got["n_replaced"] == 2
    assert [x["logprob"] for x in json.loads(got["completion"])["x"]] == ["+Infinity", -9999, -9999, "NaN "]
