"""Physical plans of the named queries stay in the JVM and never pair rows in a nested loop."""

import inspect

import pytest

from effectlab.plans import queries

NAMED = sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
               if not name.startswith("_") and fn.__module__ == queries.__name__)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("name", NAMED)
def test_plan_has_no_python_or_nested_loop(spark, data_root, name):
    plan = getattr(queries, name)(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = queries.score_submission(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "FileScan parquet" in line and "submission_rows" in line:
            assert "reasoning_trace" not in line and "seed_predictions" not in line


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = queries.top_effects(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
