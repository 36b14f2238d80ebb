"""Template dialects, override resolution, prompt sizes, few-shot blocks and chat records."""

import datetime as dt

from effectlab.operators import prompts

TPL = "template_id bigint, dialect string, body string, updated_at timestamp"
T = dt.datetime(2024, 1, 1)


def _questions(spark):
    return spark.createDataFrame([("P1_G1", "P1", "G1"), ("P2_G2", "P2", "G2")], "id string, pert string, gene string")


def test_three_dialects_and_rejection(spark):
    templates = spark.createDataFrame([
        (1, "format", "Cell {cell_desc}: knock {pert}, see {gene}, row {model_id}, {{\"up\": 1}} {examples}.", T),
        (2, "marker", "P={{PERT}} G={{GENE}} {{FEWSHOT}}{\"a\": 1} <<PERT>>", T),
        (3, "fixed", "Predict.", T),
        (4, "format", "Only {gene}.", T)], TPL)
    got = {(r["id"], r["template_id"]): r for r in prompts.render_prompts(_questions(spark), templates, "liver").collect()}
    assert got[("P1_G1", 1)]["prompt"] == 'Cell liver: knock P1, see G1, row P1_G1, {"up": 1} .'
    assert not got[("P1_G1", 1)]["leftover"]
    assert got[("P1_G1", 2)]["prompt"] == 'P=P1 G=G1 {"a": 1} <<PERT>>' and got[("P1_G1", 2)]["leftover"]
    assert got[("P2_G2", 3)]["prompt"] == "Predict.\n\npert: P2\ngene: G2"
    assert ("P1_G1", 4) not in got and len(got) == 6
    rejected = prompts.rejected_templates(templates).collect()
    assert [(r["template_id"], r["missing_field"]) for r in rejected] == [(4, "pert")]


def test_override_wins_only_when_current_and_not_blank(spark):
    overrides = spark.createDataFrame([
        (1, "P1_G1", "old usable", T), (2, "P1_G1", "   ", T + dt.timedelta(days=1)),
        (3, "P2_G2", "first", T), (4, "P2_G2", "tie wins by id", T)],
        "override_id bigint, id string, prompt string, written_at timestamp")
    templates = spark.createDataFrame([(1, "format", "{pert} -> {gene}", T)], TPL)
    got = {r["id"]: r for r in prompts.resolve_prompts(_questions(spark), overrides, templates).collect()}
    assert (got["P1_G1"]["prompt"], got["P1_G1"]["source"]) == ("P1 -> G1", "template")
    assert (got["P2_G2"]["prompt"], got["P2_G2"]["source"]) == ("tie wins by id", "override")
    latest = {r["id"]: r for r in prompts.latest_prompt_overrides(overrides).collect()}
    assert latest["P1_G1"]["prompt"] == "   " and latest["P1_G1"]["n_versions"] == 2


def test_token_budget_boundary(spark):
    budget = 10
    df = spark.createDataFrame([("a", "x" * (4 * budget + 3)), ("b", "x" * (4 * budget + 4)), ("c", "é" * 8)],
                               "id string, prompt string")
    got = {r["id"]: r for r in prompts.prompt_token_audit(df, budget).collect()}
    assert not got["a"]["over_budget"] and got["b"]["over_budget"] and got["c"]["prompt_tokens"] == 2
    report = prompts.prompt_token_report(prompts.prompt_token_audit(df, budget)).collect()[0]
    assert report["over_budget"] == 1 and report["max_prompt_tokens"] == 11


def test_fewshot_block_is_shared_within_a_seed(spark):
    fewshot = spark.createDataFrame([(42, 2, "X_A", "X", "A", "down"), (42, 1, "Y_B", "Y", "B", "up")],
                                    "seed int, position int, id string, pert string, gene string, label string")
    got = prompts.render_fewshot_prompts(_questions(spark), fewshot, seeds=(42, 43)).collect()
    by_seed = {}
    for r in got:
        prefix = r["prompt"][: r["prompt"].index("Question:")]
        by_seed.setdefault(r["seed"], set()).add(prefix)
        assert r["prompt"].rstrip().endswith("<answer>C</answer>.")
    assert all(len(v) == 1 for v in by_seed.values())
    block = next(iter(by_seed[42]))
    assert block.index("Y, target B") < block.index("X, target A") and "\n\n" in block
    assert {r["n_examples"] for r in got if r["seed"] == 43} == {0}


def test_chat_records_start_with_the_tag(spark):
    pairs = spark.createDataFrame([("P_G", "P", "G", " Up", "Train"), ("P_H", "P", "H", None, "Train"),
                                   ("P_H", "P", "H", None, "Train"), ("Q_G", "Q", "G", "down", "Public")],
                                  "id string, pert string, gene string, label string, usage string")
    got = {r["id"]: r for r in prompts.build_chat_records(pairs).collect()}
    assert set(got) == {"P_G", "P_H"}
    assert got["P_G"]["letter"] == "A" and got["P_H"]["letter"] == "C"
    roles = [m["role"] for m in got["P_G"]["messages"]]
    assert roles == ["system", "user", "assistant"]
    assert got["P_G"]["messages"][2]["content"].startswith("<answer>A</answer>\n")
    assert "P" in got["P_G"]["messages"][1]["content"] and "G" in got["P_G"]["messages"][1]["content"]


def test_fields_beside_doubled_braces_are_filled(spark):
    df = spark.createDataFrame([('{{"p": {pert}}} {{gene}}', "A{{1}}", "B")], "body string, pert string, gene string")
    c = {n: df[n] for n in df.columns}
    assert df.select(prompts._render_format(c["body"], {"pert": c["pert"], "gene": c["gene"]})).first()[0] == '{"p": A{{1}}} {B}'
