"""Agent traces: the last submit call decides, numeric step order, token and tool counts, nesting."""

from effectlab.operators import evidence

SCHEMA = ("trace_id bigint, run_id string, id string, agent string, parent_trace_id bigint, "
          "trajectory map<string,string>, final_text string, tokens bigint, tool_calls bigint, error string, "
          "finished_at timestamp")


def _traces(spark, rows):
    import datetime as dt
    return spark.createDataFrame([r + (dt.datetime(2024, 1, 1),) for r in rows], SCHEMA)


def _steps(*calls):
    out = {}
    for n, name, args in calls:
        out[f"tool_name_{n}"] = name
        out[f"tool_args_{n}"] = args
        out[f"thought_{n}"] = "thinking"
    return out


def test_lookups_keep_probes_without_match(spark):
    pairs = spark.createDataFrame([("P_G", "P", "G", "up", "Train"), ("p_x", "p", "x", "DOWN ", "Train"),
                                   ("P_G", "P", "G", "up", "Public"), ("Z_Z", "Z", "Z", "none", "Private"),
                                   ("E_", "E", "", "none", "Private")],
                                  "id string, pert string, gene string, label string, usage string")
    got = sorted((r["probe_id"], r["match_kind"], r["example_id"]) for r in evidence.lookup_examples(pairs).collect())
    assert got == [("E_", "none", None), ("P_G", "both", "P_G"), ("P_G", "pert", "p_x"), ("Z_Z", "none", None)]
    ann = spark.createDataFrame([("G", "first", None, [("b",), ("a",), ("a",)] + [(f"t{i}",) for i in range(9)],
                                  [(None, "n1"), ("i2", None), (None, None)] + [(f"k{i}", None) for i in range(4)]),
                                 ("g", "second", "s", None, None)],
                                "symbol string, name string, summary string, go_bp array<struct<term:string>>, "
                                "kegg array<struct<id:string,name:string>>")
    ents = {r["gene"]: r for r in evidence.annotate_entities(pairs, ann).collect()}
    assert ents["G"]["name"] == "first" and ents["G"]["terms"] == ["a", "b", "t0", "t1", "t2", "t3", "t4", "t5"]
    assert ents["G"]["pathways"] == ["n1", "i2", "?", "k0", "k1"]
    assert not ents["Z"]["found"] and ents["Z"]["terms"] == []
    inter = spark.createDataFrame([("g", "B", "b", None), ("G", "A", "a", 0.5), ("G", "A", "a", 0.7), ("G", "C", "c", 0.7)],
                                  "symbol string, partner string, partner_id string, score double")
    top = sorted((r["gene"], r["rank"], r["partner"], r["score"]) for r in evidence.top_partners(pairs, inter, 2).collect()
                 if r["gene"] in ("G", "Z"))
    assert top == [("G", 1, "A", 0.7), ("G", 2, "C", 0.7), ("Z", None, None, None)]
