"""Comparison of final runs, stored runs in any format, screens against each other and prompts with evidence, all against plain Python."""

import itertools
import json
import math
from collections import Counter, defaultdict

import pytest

from effectlab.operators import comparison, datasets, evidence, experiments, metrics, pairs, responses
from effectlab.plans import jobs, queries
from effectlab.sources.files import read_prompt_overrides
from effectlab.sources.tables import read_table
from tests.test_final_jobs import _auroc


def _score(rows):
    """Mean of both AUROCs over (label, up, down); None if a task has one class."""
    de = [(label != "none", u + d) for label, u, d in rows]
    direction = [(label == "up", u / (u + d) if u + d else 0.0) for label, u, d in rows if label != "none"]
    return (_auroc(de) + _auroc(direction)) / 2 if all(len({t for t, _ in part}) == 2 for part in (de, direction)) else None


def _compared(truth, pert_of, runs):
    perts = sorted(set(pert_of.values()))
    score = lambda run, left=None: _score([(truth[i], *runs[run][i]) for i in truth if truth[i] in ("up", "down", "none") and pert_of[i] != left])
    whole, without = {r: score(r) for r in runs}, {r: [score(r, p) for p in perts] for r in runs}
    for a, b in itertools.combinations(sorted(runs), 2):
        diffs = None if None in without[a] + without[b] else [x - y for x, y in zip(without[a], without[b])]
        mean = diffs and sum(diffs) / len(perts)
        yield a, b, whole[a] - whole[b], diffs and math.sqrt((len(perts) - 1) / len(perts) * sum((d - mean) ** 2 for d in diffs))


def test_compare_final_runs(spark, data_root):
    base = str(data_root / "sf0.01")
    got = {(r["run_a"], r["run_b"]): r for r in queries.compare_final_runs(spark, base).collect()}
    stored, gene_pairs = read_table(spark, base, "final_submissions"), read_table(spark, base, "gene_pairs")
    accepted = {r["run_id"] for r in queries.final_standings(spark, base).collect() if r["accepted"]}
    truth = {r["id"]: r["label"] for r in metrics.solution_rows(gene_pairs).collect()}
    pert_of = {r["id"]: r["pert"] for r in gene_pairs.groupBy("id").agg({"pert": "min"}).toDF("id", "pert").collect() if r["id"] in truth}
    runs = defaultdict(dict)
    for r in stored.collect():
        if r["run_id"] in accepted:
            runs[r["run_id"]][r["id"]] = r["prediction_up"], r["prediction_down"]
    want = list(_compared(truth, pert_of, runs))
    assert want and len(want) == len(got)
    for a, b, diff, err in want:
        row = got[a, b]
        assert row["diff"] == pytest.approx(diff, abs=1e-12) and row["stderr"] == pytest.approx(err, abs=1e-9)
        assert row["better"] == (None if err is None or abs(diff) <= 2 * err else a if diff > 0 else b)


def test_leaving_out_perts_with_ties_and_a_large_pert(spark):
    labels = ["up", "down", "none"]
    rows = [(f"{p}_{g}", p, labels[(g * 7 + len(p)) % 3]) for p, n in (("BIG", 40), ("A", 5), ("BB", 6), ("N", 1)) for g in range(n)]
    runs = {r: {i: (((k * m) % 9) / 8, ((k * 5 + m) % 7) / 8) for k, (i, _, _) in enumerate(rows)} for r, m in (("x", 2), ("y", 5), ("z", 5))}
    solution = spark.createDataFrame([(i, label, "Public") for i, _, label in rows], "id string, label string, usage string")
    gene_pairs = spark.createDataFrame([(i, p) for i, p, _ in rows], "id string, pert string")
    subs = spark.createDataFrame([(f"{r}{i}", r, i, *v) for r, table in runs.items() for i, v in table.items()],
                                 "row_id string, run_id string, id string, prediction_up double, prediction_down double")
    got = {(r["run_a"], r["run_b"]): r for r in comparison.compare_runs(solution, subs, subs.select("run_id").distinct(), gene_pairs).collect()}
    for a, b, diff, err in _compared({i: label for i, _, label in rows}, {i: p for i, p, _ in rows}, runs):
        assert got[a, b]["diff"] == pytest.approx(diff, abs=1e-12) and got[a, b]["stderr"] == pytest.approx(err, abs=1e-9)
    assert got["y", "z"]["diff"] == got["y", "z"]["stderr"] == 0.0 and got["y", "z"]["better"] is None
    # without its one mover upwards a task has one class, so no error can be given
    few = spark.createDataFrame([("A_0", "up", "Public"), ("BB_0", "down", "Public"), ("BB_1", "none", "Public")], solution.schema)
    assert {r["stderr"] for r in comparison.compare_runs(few, subs, subs.select("run_id").distinct(), gene_pairs).collect()} == {None}


def test_score_stored_runs(spark, data_root):
    base = str(data_root / "sf0.01")
    log = read_table(spark, base, "model_responses")
    clean, _ = pairs.ingest_gene_pairs(read_table(spark, base, "gene_pairs"))
    truth = {r["id"]: r["label"] for r in pairs.benchmark_parts(clean)["solution"].collect()}
    flat = responses.parsed_successful(log).filter("parse_ok")
    told = {r["response_id"]: r for r in flat.drop("_lp").collect()}
    by_reader = [{r["response_id"]: r for r in table.collect()} for table in (
        responses.logprob_predictions(flat.filter("has_logprobs")), responses.json_predictions(flat).filter("parsed"), responses.extract_tagged_answers(flat))]
    chosen = {(r["run_id"], r["id"], r["seed"]): r["response_id"] for r in responses.latest_responses(log).collect() if r["ok"]}
    asked, tokens = defaultdict(set), Counter()
    for r in log.select("run_id", "id").distinct().collect():
        asked[r["run_id"]].add(r["id"])
    for r in told.values():
        tokens[r["run_id"]] += r["total_tokens"]
    got = {r["run_id"]: r for r in queries.score_stored_runs(spark, base).collect()}
    assert set(got) == set(asked)
    for run, row in got.items():
        rows, answered = [], 0
        for i in asked[run] & set(truth):
            found = [next((t[rid] for t in by_reader if rid in t), None) for rid in (chosen.get((run, i, s)) for s in (42, 43, 44))]
            answered += any(found)
            up, down = ([f[c] if f else 0.333 for f in found] for c in ("prediction_up", "prediction_down"))
            rows.append((truth[i], (up[0] + up[1] + up[2]) / 3, (down[0] + down[1] + down[2]) / 3))
        assert (row["questions"], row["answered"], row["total_tokens"]) == (len(rows), answered, tokens[run])
        assert row["score"] == pytest.approx(_score(rows))


def test_screen_agreement(spark, data_root):
    raw = read_table(spark, str(data_root / "sf0.001"), "screen_effects")
    kept, _ = datasets.ingest_screen_effects(raw)
    labels = defaultdict(dict)
    for r in kept.select("*", datasets.label_effect("fdr", "log2fc").alias("label")).collect():
        labels[r["pert"], r["gene"]][r["screen_id"]] = r["label"]
    want = defaultdict(Counter)
    for found in labels.values():
        for screen, label in found.items():
            others = Counter(v for s, v in found.items() if s != screen).most_common()
            verdict = others[0][0] if others and (len(others) == 1 or others[0][1] > others[1][1]) else None
            want[screen].update(rows=1, shared=bool(others), compared=verdict is not None, agreeing=label == verdict,
                                reversed={label, verdict} == {"up", "down"})
    got = {r["screen_id"]: r for r in datasets.screen_agreement(raw.union(raw)).collect()}
    assert set(got) == set(want) and sum(c["compared"] for c in want.values())
    for screen, counts in want.items():
        assert {k: got[screen][k] for k in ("rows", "shared", "compared", "agreeing", "reversed")} == {
            k: counts[k] for k in ("rows", "shared", "compared", "agreeing", "reversed")}
        assert got[screen]["agreement"] == (counts["agreeing"] / counts["compared"] if counts["compared"] else None)


PAIRS = "id string, pert string, gene string, label string, usage string"
ANNOTATIONS = "symbol string, name string, summary string, go_bp array<struct<term:string>>, kegg array<struct<id:string,name:string>>"
EDGES = "symbol string, partner string, partner_id string, score double"


def test_both_keys_of_a_request_must_match(spark):
    gene_pairs = spark.createDataFrame([("P_G", "P", "G", "up", "Train"), ("P_H", "P", "H", "none", "Train"), ("Q_G", "Q", "g ", "down", "Train")], PAIRS)
    ann, edges = spark.createDataFrame([("G", "name", None, None, None)], ANNOTATIONS), spark.createDataFrame(
        [("G", f"N{i:02}", None, i / 100) for i in range(60)], EDGES)
    asked = [("train_data_lookup", " p", "G", None), ("train_data_lookup", "P", None, None), ("train_data_lookup", "", "g", None), ("train_data_lookup", "Q", "H", None),
             ("train_data_lookup", None, " ", None), ("protein_interactions", None, "G", 2), ("protein_interactions", None, "G", 0), ("protein_interactions", None, "G", None),
             ("protein_interactions", None, "G", 80), ("gene_info", "G", None, None), ("gene_info", None, "G", None), ("gene_info", None, "G", None), ("no_tool", "P", "G", None)]
    requests = spark.createDataFrame([(i, *a) for i, a in enumerate(asked)], "n int, tool string, pert string, gene string, max_partners int")
    got = [r["evidence"] if r["matched"] else None for r in evidence.answer_tool_requests(requests, gene_pairs, ann, edges).orderBy("n").collect()]
    assert got[:5] == ["Training rows: P_G: up.", "Training rows: P_G: up; P_H: none.", "Training rows: P_G: up; Q_G: down.", None, None]
    assert [g.count("(") for g in got[5:9]] == [2, 1, 10, 50]
    assert got[9] is None and got[10] == got[11] and "name" in got[10] and got[12] is None
    calls = spark.createDataFrame([(1, 0, "train_data_lookup", "{'pert': 'P', 'gene': 'G'}"), (1, 1, "train_data_lookup", """{"query": "it's 'gene': 'G'", 'n': 3}"""),
                                   (1, 2, "train_data_lookup", "{'pert': None, 'gene': 'h'}"), (1, 3, "gene_info", None)], "trace_id long, step int, tool_name string, tool_args string")
    found = {r["step"]: r["evidence"] for r in evidence.resolve_tool_calls(calls, gene_pairs, ann, edges).collect()}
    assert found == {0: "Training rows: P_G: up.", 1: evidence.NO_MATCH, 2: "Training rows: P_H: none.", 3: evidence.NO_MATCH}


def test_evidence_prompts_keep_the_first_lines_that_fit(spark, scratch):
    train = [(f"P{i}_A", f"P{i}", "A", "up", "Train") for i in range(3)] + [(f"P{i}_HUB", f"P{i}", "HUB", "none", "Train") for i in range(200)] + [("P_B", "P", "B", "down", "Train")]
    gene_pairs = spark.createDataFrame(train + [("Q_G", "Q", "G", "up", "Public"), ("Q_G", "Q", "Z", "up", "Private"), ("X_Y", "X", "Y", None, "Private")], PAIRS)
    ann = spark.createDataFrame([("g", "gene name", "s", None, None), ("Q", "pert name", "s", None, None)], ANNOTATIONS)
    edges = spark.createDataFrame([("G", "a", None, 0.9), ("G", "none", None, 0.8), ("G", "HUB", None, 0.5), ("G", "B", None, 0.4)], EDGES)
    templates = spark.createDataFrame([(1, "fixed", "Which way?"), (2, "fixed", "other")], "template_id long, dialect string, body string")
    make = lambda budget: {r["id"]: r for r in evidence.evidence_prompts(gene_pairs, ann, edges, templates, budget=budget).collect()}
    full, cut = make(4096), make(60)
    lines = full["Q_G"]["prompt"].split("\n")
    assert [line.split()[0] for line in lines[:2]] == ["Q:", "G:"] and [line.split()[1] for line in lines[2:5]] == ["A:", "HUB:", "B:"]
    assert full["Q_G"]["prompt"].endswith("Which way?\n\npert: Q\ngene: G") and (full["Q_G"]["lines"], full["Q_G"]["dropped"]) == (5, 0)
    assert (cut["Q_G"]["lines"], cut["Q_G"]["dropped"]) == (3, 2) and cut["Q_G"]["prompt"] == "\n".join(lines[:3] + lines[5:])
    assert cut["Q_G"]["prompt_tokens"] == len(cut["Q_G"]["prompt"]) // 4 <= 60
    assert cut["X_Y"]["prompt"] == "Which way?\n\npert: X\ngene: Y" and make(1)["Q_G"]["dropped"] == 5
    jobs.write_prompt_file(evidence.evidence_prompts(gene_pairs, ann, edges, templates), f"{scratch}/prompts.csv")
    assert {r["id"]: r["prompt"] for r in read_prompt_overrides(spark, f"{scratch}/prompts.csv").collect()} == {i: r["prompt"] for i, r in full.items()}


def knowing_model_factory():
    """A made-up model for the test that knows the rule behind the labels and answers in the format that the prompt asks for."""
    def call(prompt, seed):
        label = "up" if "G1" in prompt else "down" if "G2" in prompt else "none"
        up, down = {"up": (0.9, 0.0), "down": (0.1, 0.8), "none": (0.05, 0.05)}[label]
        text = json.dumps({"prediction_up": up, "prediction_down": down}) if "prediction_up" in prompt else f"<answer>{'ABC'[['up', 'down', 'none'].index(label)]}</answer>"
        return json.dumps({"choices": [{"message": {"content": f"I say {text}"}}]})
    return call


def test_prompt_variants_with_different_answer_formats(spark):
    rows = [(f"P{p}_G{g}", f"P{p}", f"G{g}", {1: "up", 2: "down"}.get(g, "none"), "Train") for p in range(8) for g in range(1, 8)]
    templates = spark.createDataFrame([(1, "fixed", "Tag."), (2, "marker", '{{PERT}} {{GENE}} {"prediction_up": 0.1, "prediction_down": 0.2}')],
                                      "template_id bigint, dialect string, body string")
    got = experiments.evaluate_prompts(spark.createDataFrame(rows, PAIRS), templates, knowing_model_factory, split_seeds=(0, 1, 2), part="dev", backoff=(0.0,)).collect()
    assert {r["template_id"] for r in got} == {1, 2} and all(r["parsed"] == r["rows"] for r in got)
    scores = [r["score"] for r in got if r["score"] is not None]
    assert scores and set(scores) == {1.0}


def test_final_files(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    solution = metrics.solution_rows(read_table(spark, base, "gene_pairs"))
    standings, rejected = jobs.final_standings_job(spark, solution, read_table(spark, base, "final_submissions"), scratch)
    refused = {r["run_id"] for r in standings.collect() if not r["accepted"]}
    assert refused and {r["run_id"] for r in rejected.collect()} == refused
