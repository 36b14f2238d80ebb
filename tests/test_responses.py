"""Response extraction on small made-up completions, including malformed and odd ones."""

import json
import math

import pytest
from pyspark.sql import functions as F

from effectlab.operators import responses

LOG_SCHEMA = ("response_id bigint, run_id string, id string, seed int, attempt int, requested_at timestamp, "
              "call_ok boolean, http_status int, completion string, error string")


def completion(content=None, reasoning=None, logprobs=None, usage=None, key="reasoning"):
    msg = {"role": "assistant", "content": content}
    if reasoning is not None:
        msg[key] = reasoning
    choice = {"index": 0, "message": msg}
    if logprobs is not None:
        choice["logprobs"] = {"content": logprobs}
    body = {"choices": [choice]}
    if usage is not None:
        body["usage"] = usage
    return json.dumps(body)


def log(spark, completions, ok=True):
    import datetime as dt
    rows = [(i + 1, "r", f"Q{i}", 42, 1, dt.datetime(2024, 1, 1), ok, 200, c, None) for i, c in enumerate(completions)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def flat_of(spark, texts):
    return responses.parsed_successful(log(spark, [completion(t) for t in texts]))


@pytest.mark.parametrize("text,expected", [
    ("Silencing P leaves more of Q: A)", (1.0, 0.0)),
    ("expression is downregulated twofold", (0.0, 1.0)),
    ("The loss of P does not impact Q.", (0.0, 0.0)),
    ("This is not known to result in differential expression", (0.0, 0.0)),
    ("Hard to say from these data", (0.333, 0.333)),
    ("It may increase. Final answer: b", (0.0, 1.0)),
    ("no significant increase", (0.333, 0.333)),
    ("Reasoning first.\nNo.", (0.0, 0.0)),
    ("Thinking about it\n\n  A  \n", (1.0, 0.0)),
    ("   ", (0.333, 0.333)),
])
def test_free_text_cues(spark, text, expected):
    row = responses.classify_responses(flat_of(spark, [text])).collect()[0]
    assert (row["prediction_up"], row["prediction_down"]) == expected


@pytest.mark.parametrize("text,ok", [
    ("{'choices': []}", False), ('{"choices": []} and more', False), ('{"choices": []}{"choices": []}', False), ('{"choices": []}, {}', False),
    ('{"choices": []}', True), (' {"a": NaN, "b": -Infinity}\n', True), ("[]", False), ("null", False), ("{}", True), (None, False),
])
def test_only_one_whole_object_is_readable(spark, text, ok):
    assert responses.parse_completions(log(spark, [text])).first()["parse_ok"] is ok


def test_first_tag_wins_and_reasoning_comes_first(spark):
    lg = log(spark, [completion("<answer> a </answer> then <answer>B</answer>"),
                     completion("<answer>C</answer>", reasoning="format is <answer>A</answer>"),
                     completion("<ANSWER>B</ANSWER> decrease")])
    rows = {r["response_id"]: r for r in responses.extract_tagged_answers(responses.parsed_successful(lg)).collect()}
    assert (rows[1]["letter"], rows[1]["prediction_up"]) == ("A", 1.0)
    assert rows[2]["letter"] == "A" and rows[2]["source"] == "tag"
    assert rows[3]["letter"] is None and rows[3]["source"] == "text" and rows[3]["label"] == "down"


def _lp(token, value):
    return {"token": token, "logprob": value}


def test_logprob_strict_and_loose(spark):
    alts = [_lp(">A", math.log(0.5)), _lp(">B", math.log(0.25)), _lp(">C", math.log(0.25))]
    tokens = [{"token": "<answer", "logprob": -0.1, "top_logprobs": []},
              {"token": ">A", "logprob": math.log(0.5), "top_logprobs": alts},
              {"token": "</answer>", "logprob": -0.1, "top_logprobs": []}]
    tokens2 = [dict(t) for t in tokens]
    tokens2[1] = dict(tokens[1], top_logprobs=alts + [_lp("A", math.log(0.125))])
    lg = log(spark, [completion("<answer>A</answer>", logprobs=tokens), completion("<answer>A</answer>", logprobs=tokens2),
                     completion("no tag here, up-regulation", logprobs=tokens[:1])])
    flat = responses.parsed_successful(lg)
    strict = {r["response_id"]: r for r in responses.logprob_predictions(flat, "strict").collect()}
    loose = {r["response_id"]: r for r in responses.logprob_predictions(flat, "loose").collect()}
    assert strict[1]["prediction_up"] == pytest.approx(0.5) and strict[1]["prediction_down"] == pytest.approx(0.25)
    assert strict[2]["prediction_up"] == pytest.approx(0.5) and strict[2]["prediction_down"] == pytest.approx(0.25)
    assert loose[2]["prediction_up"] == pytest.approx(0.2) and loose[2]["prediction_down"] == pytest.approx(0.4)
    assert strict[3]["source"] == "fallback" and strict[3]["prediction_up"] == 1.0 and strict[3]["prediction_none"] == 0.0


def test_logprob_missing_letter_and_infinite_value(spark):
    alts = [_lp("A", -1.0), _lp(" b", float("-inf")), _lp("C", None)]
    tokens = [{"token": "<answer>", "logprob": -0.1, "top_logprobs": []},
              {"token": "A", "logprob": -1.0, "top_logprobs": alts},
              {"token": "</answer>", "logprob": -0.1, "top_logprobs": []}]
    text = completion("<answer>A</answer>", logprobs=tokens).replace("-Infinity", '"-Infinity"')
    flat = responses.parsed_successful(log(spark, [text]))
    row = responses.logprob_predictions(flat).collect()[0]
    a, b, c = -1.0, -9999.0, -9999.0 - 20.0
    total = math.exp(0) + math.exp(b - a) + math.exp(c - a)
    assert row["prediction_up"] == pytest.approx(1 / total) and row["source"] == "logprobs"


@pytest.mark.parametrize("text,expected,parsed", [
    ('{"prediction_up":0.6,"prediction_down":0.2}', (0.6, 0.2), True),
    ('We think so.\n{"p_up":0.5,"p_down":0.5}', (0.5, 0.5), True),
    ("garbage", (1 / 3, 1 / 3), False),
    ('{"p_up":3,"p_down":0.25}', (0.8, 0.2), True),
    ('{"p_up":0.1,"p_down":0.2} then {"prediction_up": "high", "prediction_down": 0.1}', (0.1, 0.2), True),
])
def test_last_usable_json_object(spark, text, expected, parsed):
    row = responses.json_predictions(flat_of(spark, [text])).collect()[0]
    assert (row["prediction_up"], row["prediction_down"]) == pytest.approx(expected) and row["parsed"] == parsed


def test_fenced_json_and_repair(spark):
    texts = ['```json\n{"prediction_up": 0.7, "prediction_down": 0.1, "reasoning": "r"}\n```',
             "no json at all",
             'Note {"prediction_up": -0.5, "prediction_down": 0.5} end',
             '{"prediction_up": "0.5", "prediction_down": 0.2}']
    fenced = responses.fenced_json_predictions(flat_of(spark, texts))
    rows = {r["response_id"]: r for r in fenced.collect()}
    assert rows[1]["parsed"] and rows[1]["raw_up"] == 0.7 and rows[1]["reasoning"] == "r"
    assert not rows[2]["parsed"] and (rows[2]["raw_up"], rows[2]["raw_down"], rows[2]["raw_none"]) == (0.5, 0.5, 0.0)
    assert rows[3]["parsed"] and rows[3]["raw_none"] is None
    assert not rows[4]["parsed"]
    fixed = {r["response_id"]: r for r in responses.normalize_predictions(fenced).collect()}
    assert (fixed[3]["prediction_up"], fixed[3]["prediction_down"], fixed[3]["prediction_none"]) == \
        pytest.approx((0.0, 1 / 3, 2 / 3))
    assert fixed[2]["rationale"] == "none"
    for r in fixed.values():
        assert r["prediction_up"] + r["prediction_down"] + r["prediction_none"] == pytest.approx(1.0)


def test_flatten_parts_reasoning_and_usage(spark):
    parts = json.dumps({"choices": [{"message": {"content": [{"type": "text", "text": "one"}, {"content": "two"},
                                                             {"type": "image"}], "reasoning_content": "why"}}],
                        "usage": {"total_tokens": 9, "completion_tokens_details": {"reasoning_tokens": 4}}})
    lg = log(spark, [parts, '{"choices": [{"message": {"content": "x"', "[1, 2]", None,
                     completion("plain", usage={"reasoning_tokens": 3})])
    flat, unreadable = responses.flatten_completions(lg)
    rows = {r["response_id"]: r for r in flat.collect()}
    assert rows[1]["content"] == "one\ntwo" and rows[1]["reasoning"] == "why"
    assert (rows[1]["total_tokens"], rows[1]["reasoning_tokens"], rows[1]["prompt_tokens"]) == (9, 4, 0)
    assert [rows[i]["parse_ok"] for i in (2, 3, 4)] == [False, False, False]
    assert rows[5]["reasoning_tokens"] == 3
    assert sorted(r["response_id"] for r in unreadable.collect()) == [2, 3, 4]


def test_split_reasoning(spark):
    texts = ["pre <think> because X </think>  <answer>A</answer> ", "no block", "<think>open only", None]
    flat = flat_of(spark, texts)
    rows = {r["response_id"]: r for r in responses.split_reasoning(flat).collect()}
    assert rows[1]["has_think"] and rows[1]["answer"] == "<answer>A</answer>" and rows[1]["trace"] == "because X"
    assert not rows[2]["has_think"] and rows[2]["answer"] == "no block" and rows[2]["trace"] == "(no reasoning trace)"
    assert rows[3]["answer"] == "<think>open only"
    assert rows[4]["answer"] == ""


def test_sanitize_is_idempotent(spark):
    raw = ('{"choices": [{"message": {"content": "say \\"logprob\\": NaN"}, "logprobs": {"content": '
           '[{"token": "a", "logprob": -Infinity, "top_logprobs": [{"token": "b", "logprob": NaN}, '
           '{"token": "c", "logprob": "-Infinity"}, {"token": "d", "logprob": -1.5}]}]}}]}')
    lg = log(spark, [raw])
    once = responses.sanitize_logprobs(lg).collect()[0]
    assert once["n_replaced"] == 3
    parsed = json.loads(once["completion"])
    lps = parsed["choices"][0]["logprobs"]["content"][0]
    assert lps["logprob"] == -9999 and [t["logprob"] for t in lps["top_logprobs"]] == [-9999, -9999, -1.5]
    assert parsed["choices"][0]["message"]["content"] == 'say "logprob": NaN'
    twice = responses.sanitize_logprobs(lg.withColumn("completion", F.lit(once["completion"]))).collect()[0]
    assert twice["n_replaced"] == 0 and twice["completion"] == once["completion"]


def test_latest_prefers_success_then_time(spark):
    import datetime as dt
    rows = [(1, "r", "Q", 42, 1, dt.datetime(2024, 1, 1), False, 500, None, "boom"),
            (2, "r", "Q", 42, 2, dt.datetime(2024, 1, 2), True, 200, "{}", None),
            (3, "r", "Q", 42, 3, dt.datetime(2024, 1, 3), False, 500, None, "boom"),
            (3, "r", "Q", 42, 3, dt.datetime(2024, 1, 3), False, 500, None, "boom"),
            (4, "r", "Q", 43, 1, dt.datetime(2024, 1, 1), False, 500, None, "boom")]
    got = {r["seed"]: r for r in responses.latest_responses(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert (got[42]["response_id"], got[42]["attempts"], got[42]["ok"]) == (2, 3, True)
    assert (got[43]["response_id"], got[43]["ok"]) == (4, False)
