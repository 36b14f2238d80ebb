"""Property checks with generated inputs: quotas, AUROC and answer repair."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from effectlab.operators import metrics, responses, sampling

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(counts=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=5), n=st.integers(-2, 400))
def test_quotas_sum_to_m(spark, counts, n):
    rows = [(f"i{k}_{j}", "p", "g", f"l{k}") for k, c in enumerate(counts) for j in range(c)]
    strata = spark.createDataFrame(rows, "id string, pert string, gene string, label string")
    quotas = sampling.allocate_quotas(strata, n).collect()
    if n <= 0:
        assert quotas == []
        return
    assert sum(q["quota"] for q in quotas) == min(n, sum(counts))
    for q in quotas:
        assert q["quota"] <= q["count"] and abs(q["quota"] - q["ideal"]) < 1


@SLOW
@given(pairs=st.lists(st.tuples(st.booleans(), st.integers(0, 12)), min_size=2, max_size=80))
def test_auroc_matches_pair_counting(spark, pairs):
    df = spark.createDataFrame([("g", t, s / 4.0) for t, s in pairs], "g string, target boolean, score double")
    row = metrics.auroc(df, ("g",)).collect()[0]
    pos = [s for t, s in pairs if t]
    neg = [s for t, s in pairs if not t]
    if not pos or not neg:
        assert row["auroc"] is None
        return
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert row["auroc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


@SLOW
@given(vals=st.lists(st.one_of(st.none(), st.floats(-3, 3, allow_nan=False)), min_size=3, max_size=3))
def test_repair_sums_to_one_and_is_idempotent(spark, vals):
    df = spark.createDataFrame([(1, True, vals[0], vals[1], vals[2], "r")],
                               "response_id bigint, parsed boolean, raw_up double, raw_down double, raw_none double, "
                               "reasoning string")
    once = responses.normalize_predictions(df)
    r = once.collect()[0]
    assert math.isclose(r["prediction_up"] + r["prediction_down"] + r["prediction_none"], 1.0, abs_tol=1e-9)
    again = responses.normalize_predictions(once.selectExpr(
        "response_id", "true as parsed", "prediction_up as raw_up", "prediction_down as raw_down",
        "prediction_none as raw_none", "rationale as reasoning")).collect()[0]
    assert again["prediction_up"] == pytest.approx(r["prediction_up"])
    assert again["prediction_none"] == pytest.approx(r["prediction_none"])
