"""Model response logs: latest attempts, completion flattening and answer extraction.

Everything here is built-in expressions over the raw completion text: ``from_json`` with an explicit
schema for the chat-completion layout and VARIANT for free-form JSON answers. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.functions.answers import TAG_PATTERN, with_tagged_answer, with_text_label
from effectlab.functions.columns import is_blank, label_probs, strip_ws
from effectlab.functions.json import as_double, as_text, field, is_number, is_object, parse_variant, parse_whole_object

# Chat-completion layout; content is read as text because it is either a string or a list of parts.
COMPLETION_SCHEMA = (
    "choices array<struct<"
    "message: struct<content: string, reasoning: string, reasoning_content: string>, "
    "logprobs: struct<content: array<struct<token: string, logprob: double, "
    "top_logprobs: array<struct<token: string, logprob: double>>>>>>>, "
    "usage struct<prompt_tokens: bigint, completion_tokens: bigint, total_tokens: bigint, "
    "reasoning_tokens: bigint, completion_tokens_details: struct<reasoning_tokens: bigint>>")
# The same message read with content as a list of parts.
CONTENT_PARTS_SCHEMA = "choices array<struct<message: struct<content: array<struct<text: string, content: string>>>>>"

NO_TRACE = "(no reasoning trace)"
SANITIZED_LOGPROB = -9999.0


def responses_once(model_responses: DataFrame) -> DataFrame:
    """The call log with re-delivered copies (same response_id) once."""
    return model_responses.dropDuplicates(["response_id"])


def latest_responses(model_responses: DataFrame) -> DataFrame:
    """One row per (run_id, id, seed): the latest successful attempt, else the latest attempt.

    A partial aggregate (max over a struct that starts with the success flag) instead of a window, so
    the choice is combined map-side and a run with many attempts never gathers in one task. Re-delivered
    copies are identical, so they cannot change the maximum; attempts counts distinct response ids
    within the request, and the completions are shuffled once.
    """
    ok = F.col("call_ok") & F.col("completion").isNotNull()
    best = F.max(F.struct(ok.alias("ok"), F.col("requested_at"), F.col("response_id"), F.col("completion")))
    agg = model_responses.groupBy("run_id", "id", "seed").agg(
        best.alias("_b"), F.size(F.collect_set("response_id")).cast("bigint").alias("attempts"))
    return agg.select("run_id", "id", "seed", F.col("_b.response_id").alias("response_id"), "attempts",
                      F.col("_b.ok").alias("ok"), F.col("_b.completion").alias("completion"),
                      F.col("_b.requested_at").alias("requested_at"))


def _content_from_parts(parts: Column) -> Column:
    texts = F.transform(parts, lambda p: F.coalesce(p["text"], p["content"]))
    return F.array_join(F.filter(texts, lambda t: t.isNotNull()), "\n")


STRICT_JSON = {"allowSingleQuotes": "false"}


def holds_one_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; the numbers NaN, Infinity and -Infinity are allowed."""
    # inside brackets, text after the object makes the whole unreadable instead of being passed over
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    return F.coalesce((F.size(one) == 1) & F.get(one, 0).isNotNull() & text.rlike(r"\}\s*$"), F.lit(False))


def parse_completions(responses: DataFrame, text_col: str = "completion") -> DataFrame:
    """Add the flattened completion fields and ``_lp`` (the first choice's token log-probabilities).

    parse_ok is false when the text is null or not a JSON object; the derived fields are then null.
    """
    staged = responses.withColumn("_one", holds_one_object(F.col(text_col)))
    text = F.when(F.col("_one"), F.col(text_col))
    staged = staged.withColumns({"_doc": F.from_json(text, COMPLETION_SCHEMA, STRICT_JSON),
                                 "_parts": F.from_json(F.when(F.rlike(text, F.lit(r'"content"\s*:\s*\[')), text), CONTENT_PARTS_SCHEMA, STRICT_JSON)})
    is_obj, doc, parts = F.col("_one"), F.col("_doc"), F.col("_parts")
    choice = F.get(doc["choices"], 0)
    parts_list = F.get(parts["choices"], 0)["message"]["content"]
    content = F.when(parts_list.isNotNull(), _content_from_parts(parts_list)).otherwise(choice["message"]["content"])
    usage = doc["usage"]
    zero = F.lit(0).cast("bigint")
    lp = choice["logprobs"]["content"]
    cols = {
        "parse_ok": is_obj,
        "content": content,
        "reasoning": F.coalesce(choice["message"]["reasoning"], choice["message"]["reasoning_content"]),
        "prompt_tokens": F.coalesce(usage["prompt_tokens"], zero),
        "completion_tokens": F.coalesce(usage["completion_tokens"], zero),
        "total_tokens": F.coalesce(usage["total_tokens"], zero),
        "reasoning_tokens": F.coalesce(usage["completion_tokens_details"]["reasoning_tokens"],
                                       usage["reasoning_tokens"], zero),
        "has_logprobs": F.coalesce(F.size(lp) > 0, F.lit(False)),
        "_lp": lp,
    }
    return staged.withColumns({name: F.when(is_obj, expr) if name != "parse_ok" else expr
                               for name, expr in cols.items()}).drop("_one", "_doc", "_parts")


FLAT_COLUMNS = ("response_id", "run_id", "id", "seed", "parse_ok", "content", "reasoning", "prompt_tokens",
                "completion_tokens", "total_tokens", "reasoning_tokens", "has_logprobs")


def parsed_successful(model_responses: DataFrame) -> DataFrame:
    """Successful calls, once each, with the parsed completion fields (``_lp`` kept)."""
    ok = responses_once(model_responses).filter(F.col("call_ok"))
    return parse_completions(ok).select(*FLAT_COLUMNS, "_lp")


def flatten_completions(model_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flat, unreadable): content, reasoning and token counts of successful calls.

    unreadable holds the raw rows whose completion is not a JSON object.
    """
    parsed = parse_completions(responses_once(model_responses).filter(F.col("call_ok")))
    flat = parsed.select(*FLAT_COLUMNS)
    unreadable = parsed.filter(~F.col("parse_ok")).select(*model_responses.columns)
    return flat, unreadable


def split_reasoning(flat: DataFrame) -> DataFrame:
    """answer: content after the first complete think block (else all of it); trace: the reasoning."""
    content = F.col("content")
    block = r"(?s)<think>(.*?)</think>"
    has_think = F.coalesce(content.rlike(block), F.lit(False))
    think = strip_ws(F.regexp_extract(content, block, 1))
    after = strip_ws(F.regexp_extract(content, r"(?s)<think>.*?</think>(.*)$", 1))
    answer = F.when(has_think, after).otherwise(F.coalesce(strip_ws(content), F.lit("")))
    trace = F.coalesce(
        F.when(~is_blank("reasoning"), F.col("reasoning")),
        F.when(has_think, F.nullif(think, F.lit(""))),
        F.lit(NO_TRACE))
    return flat.filter(F.col("parse_ok")).select("response_id", has_think.alias("has_think"),
                                                 answer.alias("answer"), trace.alias("trace"))


def classify_responses(flat: DataFrame, text_col: str = "content") -> DataFrame:
    """Label free text by answer cues; probabilities up (1, 0), down (0, 1), none (0, 0), else 0.333."""
    labelled = with_text_label(flat, text_col, "label")
    up, down = label_probs(F.col("label"))
    return labelled.select("response_id", "label", up.alias("prediction_up"), down.alias("prediction_down"))


TAGGED_COLUMNS = ("letter", "label", "source", "prediction_up", "prediction_down")


def extract_tagged_answers(flat: DataFrame) -> DataFrame:
    """Label by the first answer tag in reasoning then content; untagged rows by the content's cues."""
    return with_tagged_answer(flat, "reasoning", "content").select("response_id", *TAGGED_COLUMNS)


# ---- JSON answers ------------------------------------------------------------------------------

NEUTRAL_JSON_PAIR = (1.0 / 3.0, 1.0 / 3.0)


def _prob_field(obj: Column, long_name: str, short_name: str) -> Column:
    """The long key, or the short key when the long key is absent, as VARIANT."""
    long_v = field(obj, long_name)
    return F.when(long_v.isNotNull(), long_v).otherwise(field(obj, short_name))


def json_predictions(flat: DataFrame, text_col: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """Probabilities from the last usable brace-to-brace JSON object of each response.

    Candidates run from a '{' to the nearest '}'; a candidate is usable when it is an object whose
    prediction_up (or p_up) and prediction_down (or p_down) are numbers. Values are clamped to [0, 1]
    and rescaled when their sum exceeds 1. Otherwise (1/3, 1/3) with parsed false. Columns named in
    ``keep`` come along.
    """
    cands = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"(?s)(\{.*?\})"), 1)

    def read(c):
        obj = parse_variant(c)
        up_v, down_v = _prob_field(obj, "prediction_up", "p_up"), _prob_field(obj, "prediction_down", "p_down")
        ok = is_object(obj) & is_number(up_v) & is_number(down_v)
        return F.struct(ok.alias("ok"), as_double(up_v).alias("up"), as_double(down_v).alias("down"))

    usable = F.filter(F.transform(cands, read), lambda x: x["ok"])
    last = F.try_element_at(usable, F.lit(-1))
    up = F.least(F.greatest(last["up"], F.lit(0.0)), F.lit(1.0))
    down = F.least(F.greatest(last["down"], F.lit(0.0)), F.lit(1.0))
    total = up + down
    parsed = F.size(usable) > 0
    out = flat.select("response_id", parsed.alias("parsed"), up.alias("_u"), down.alias("_d"), total.alias("_t"),
                      *(F.col(c).alias(f"_keep_{c}") for c in keep))
    return out.select(
        "response_id",
        F.when(~F.col("parsed"), F.lit(NEUTRAL_JSON_PAIR[0]))
        .when(F.col("_t") > 1, F.col("_u") / F.col("_t")).otherwise(F.col("_u")).alias("prediction_up"),
        F.when(~F.col("parsed"), F.lit(NEUTRAL_JSON_PAIR[1]))
        .when(F.col("_t") > 1, F.col("_d") / F.col("_t")).otherwise(F.col("_d")).alias("prediction_down"),
        "parsed", *(F.col(f"_keep_{c}").alias(c) for c in keep))


FENCE_OPEN = r"^```(?i:json)?\s*"
FENCE_CLOSE = r"\s*```$"


def fenced_json_predictions(flat: DataFrame, text_col: str = "content") -> DataFrame:
    """The probability object and rationale of whole or code-fenced JSON answers."""
    text = strip_ws(F.regexp_replace(F.regexp_replace(strip_ws(F.col(text_col)), FENCE_OPEN, ""), FENCE_CLOSE, ""))
    span = F.regexp_extract(text, r"(?s)(\{.*\})", 1)
    whole = parse_whole_object(text)
    obj = F.coalesce(whole, parse_whole_object(F.nullif(span, F.lit(""))))
    names = ("prediction_up", "prediction_down", "prediction_none")
    vals = {n: field(obj, n) for n in names}
    numeric_ok = None
    for v in vals.values():
        cond = v.isNull() | is_number(v)
        numeric_ok = cond if numeric_ok is None else numeric_ok & cond
    parsed = F.coalesce(obj.isNotNull() & numeric_ok, F.lit(False))
    reasoning = as_text(field(obj, "reasoning"))
    return flat.select(
        "response_id", parsed.alias("parsed"),
        F.when(parsed, as_double(vals["prediction_up"])).otherwise(F.lit(0.5)).alias("raw_up"),
        F.when(parsed, as_double(vals["prediction_down"])).otherwise(F.lit(0.5)).alias("raw_down"),
        F.when(parsed, as_double(vals["prediction_none"])).otherwise(F.lit(0.0)).alias("raw_none"),
        F.when(parsed, reasoning).otherwise(F.lit("none")).alias("reasoning"))


def normalize_predictions(fenced: DataFrame) -> DataFrame:
    """Make up, down and none non-negative and sum to one (0.5, 0.5, 0 when nothing is left)."""
    up = F.coalesce(F.col("raw_up"), F.lit(0.5))
    down = F.coalesce(F.col("raw_down"), F.lit(0.5))
    none = F.coalesce(F.col("raw_none"), F.greatest(F.lit(0.0), F.lit(1.0) - up - down))
    staged = fenced.select("response_id", F.greatest(up, F.lit(0.0)).alias("_u"),
                           F.greatest(down, F.lit(0.0)).alias("_d"), F.greatest(none, F.lit(0.0)).alias("_n"),
                           F.when(F.col("reasoning") != "", F.col("reasoning")).otherwise(F.lit("none")).alias("rationale"))
    s = F.col("_u") + F.col("_d") + F.col("_n")
    return staged.select(
        "response_id",
        F.when(s > 0, F.col("_u") / s).otherwise(F.lit(0.5)).alias("prediction_up"),
        F.when(s > 0, F.col("_d") / s).otherwise(F.lit(0.5)).alias("prediction_down"),
        F.when(s > 0, F.col("_n") / s).otherwise(F.lit(0.0)).alias("prediction_none"),
        "rationale")


# ---- log-probabilities ---------------------------------------------------------------------------

# A NaN or infinite "logprob" value, bare or written as a string of exactly that text.
_NONFINITE_LOGPROB = r'("logprob"\s*:\s*)("?)(?:-?Infinity|NaN)\2(?![A-Za-z0-9_"])'


def sanitize_logprobs(model_responses: DataFrame) -> DataFrame:
    """Completions with every NaN or infinite ``logprob`` value replaced by -9999.

    The replacement edits the JSON text at ``"logprob":`` values only, so every other byte is kept; a
    key inside a JSON string has escaped quotes and never matches. Values written as the strings
    "NaN", "Infinity" or "-Infinity" are read as those numbers by JSON readers and are replaced too.
    """
    rows = responses_once(model_responses).filter(F.col("call_ok"))
    rows = rows.filter(holds_one_object(F.col("completion")))
    n = F.size(F.regexp_extract_all("completion", F.lit(_NONFINITE_LOGPROB), 0))
    return rows.select("response_id", n.cast("bigint").alias("n_replaced"),
                       F.regexp_replace("completion", _NONFINITE_LOGPROB, r"$1-9999").alias("completion"))


def first_token_logprobs(parsed: DataFrame) -> DataFrame:
    """The first generated token of each response with its log-probability and alternatives."""
    tok = F.get(F.col("_lp"), 0)
    alts = tok["top_logprobs"]
    return parsed.filter(F.col("has_logprobs")).select(
        "response_id", "run_id", "id", "seed", tok["token"].alias("token"), tok["logprob"].alias("logprob"),
        F.coalesce(F.size(alts), F.lit(0)).cast("int").alias("n_alternatives"),
        F.coalesce(alts, F.array().cast("array<struct<token:string,logprob:double>>")).alias("top_alternatives"))


def _answer_token_index(tokens: Column) -> Column:
    """0-based index of the token covering the letter of the first answer tag, or null."""
    texts = F.transform(tokens, lambda t: F.coalesce(t["token"], F.lit("")))
    joined = F.array_join(texts, "")
    prefix = F.regexp_extract(joined, r"(?s)^(.*?<answer>\s*)[ABCabc]\s*</answer>", 1)
    pos = F.when(joined.rlike(TAG_PATTERN), F.length(prefix))
    init = F.struct(F.lit(0).alias("off"), F.lit(0).alias("i"), F.lit(-1).alias("hit"))

    def step(acc, t):
        end = acc["off"] + t
        hit = F.when((acc["hit"] < 0) & (acc["off"] <= pos) & (pos < end), acc["i"]).otherwise(acc["hit"])
        return F.struct(end.alias("off"), (acc["i"] + 1).alias("i"), hit.alias("hit"))

    found = F.aggregate(F.transform(texts, lambda s: F.length(s)), init, step)["hit"]
    return F.when(pos.isNotNull() & (found >= 0), found)


def _letter_value(alts: Column, letter: str, mode: str) -> Column:
    def tok(a):
        return F.upper(strip_ws(F.coalesce(a["token"], F.lit(""))))

    if mode == "strict":
        matches = F.filter(alts, lambda a: a["logprob"].isNotNull() & tok(a).isin(letter, ">" + letter))
        pick = F.try_element_at(matches, F.lit(1))
    else:
        matches = F.filter(alts, lambda a: a["logprob"].isNotNull() & tok(a).endswith(letter))
        pick = F.try_element_at(matches, F.lit(-1))
    v = pick["logprob"]
    finite = ~(F.isnan(v) | (v == float("inf")) | (v == float("-inf")))
    return F.when(v.isNull(), F.lit(None).cast("double")).when(finite, v).otherwise(F.lit(SANITIZED_LOGPROB))


def logprob_predictions(parsed: DataFrame, mode: str = "strict", keep: tuple[str, ...] = ()) -> DataFrame:
    """Class probabilities from the alternatives of the answer-letter token.

    ``strict``: an alternative counts for a letter when it is the letter or '>' plus the letter; the
    first wins. ``loose``: any alternative ending in the letter counts; the last wins. A letter not
    found gets the lowest found value minus 20, then a softmax. Without a tag or any letter the
    answer-tag prediction is used (source 'fallback'). Columns named in ``keep`` come along.
    """
    if mode not in ("strict", "loose"):
        raise ValueError("mode must be 'strict' or 'loose'")
    idx = _answer_token_index(F.col("_lp"))
    staged = parsed.withColumn("_idx", idx).select(
        "response_id", "reasoning", "content", *(F.col(c).alias(f"_keep_{c}") for c in keep),
        *[_letter_value(F.when(F.col("_idx").isNotNull(), F.coalesce(F.get(F.col("_lp"), F.col("_idx"))["top_logprobs"],
                                                                        F.array().cast("array<struct<token:string,logprob:double>>"))),
                        L, mode).alias(f"_{L}") for L in "ABC"])
    staged = with_tagged_answer(staged, "reasoning", "content", prefix="_fb_")
    a, b, c = F.col("_A"), F.col("_B"), F.col("_C")
    found = a.isNotNull() | b.isNotNull() | c.isNotNull()
    floor = F.least(a, b, c) - 20.0
    fa, fb, fc = F.coalesce(a, floor), F.coalesce(b, floor), F.coalesce(c, floor)
    top = F.greatest(fa, fb, fc)
    ea, eb, ec = F.exp(fa - top), F.exp(fb - top), F.exp(fc - top)
    total = ea + eb + ec
    fb_up, fb_down = F.col("_fb_prediction_up"), F.col("_fb_prediction_down")
    return staged.select(
        "response_id",
        F.when(found, ea / total).otherwise(fb_up).alias("prediction_up"),
        F.when(found, eb / total).otherwise(fb_down).alias("prediction_down"),
        F.when(found, ec / total).otherwise(F.lit(1.0) - fb_up - fb_down).alias("prediction_none"),
        F.when(found, F.lit("logprobs")).otherwise(F.lit("fallback")).alias("source"), *(F.col(f"_keep_{c}").alias(c) for c in keep))


def run_health(model_responses: DataFrame) -> DataFrame:
    """Per run: failed and successful calls, unreadable, untagged and unlabelled responses, coverage."""
    rows = responses_once(model_responses)
    parsed = parse_completions(rows.withColumn("_text", F.when(F.col("call_ok"), F.col("completion"))), "_text")
    parsed = with_tagged_answer(parsed.drop("_lp"), "reasoning", "content", prefix="_t_")
    ok = F.col("call_ok")
    readable = ok & F.col("parse_ok")
    per_row = parsed.select("run_id", "id", "seed", ok.alias("_ok"), readable.alias("_rd"),
                            F.col("_t_source").alias("_src"), F.col("_t_label").alias("_lab"), "has_logprobs")
    per_req = per_row.groupBy("run_id", "id", "seed").agg(F.max("_ok").alias("_any_ok"))
    req_stats = per_req.groupBy("run_id").agg(F.count("*").alias("requests"),
                                              F.count_if(~F.col("_any_ok")).alias("requests_without_success"))
    stats = per_row.groupBy("run_id").agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col("_ok")).alias("failed"),
        F.count_if(F.col("_ok")).alias("ok"),
        F.count_if(F.col("_ok") & ~F.col("_rd")).alias("unreadable"),
        F.count_if(F.col("_rd") & (F.col("_src") == "text")).alias("untagged"),
        F.count_if(F.col("_rd") & F.col("_lab").isNull()).alias("unlabelled"),
        F.count_if(F.col("_rd") & F.col("has_logprobs")).alias("with_logprobs"))
    return stats.join(req_stats, "run_id").select(
        "run_id", "rows", "requests", "failed", "ok", "unreadable", "untagged", "unlabelled", "with_logprobs",
        "requests_without_success")


def token_summary(model_responses: DataFrame) -> DataFrame:
    """Per run: readable responses and the total, mean and largest token counts of each kind."""
    flat, _ = flatten_completions(model_responses)
    readable = flat.filter(F.col("parse_ok"))
    kinds = ("prompt_tokens", "completion_tokens", "reasoning_tokens", "total_tokens")
    aggs = [F.count("*").alias("responses")]
    for k in kinds:
        aggs += [F.sum(k).alias(f"sum_{k}"), F.avg(k).alias(f"mean_{k}"), F.max(k).alias(f"max_{k}")]
    return readable.groupBy("run_id").agg(*aggs)
