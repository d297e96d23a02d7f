"""Physical plans of the pipeline: JVM-only work and no shuffle of the counts for joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from countflow.plans import datasets as D
from countflow.plans import features as FE
from countflow.plans import preprocess as P

PYTHON_OPERATORS = ["EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow"]


def physical_plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "name,build",
    [
        ("counter_data", P.counter_data_frame),
        ("combined_weather", D.weather_combined_frame),
        ("hourly", D.hourly_frame),
        ("daily", D.daily_frame),
        ("daily_model_frame", FE.daily_model_frame),
    ],
)
def test_pipeline_runs_without_python(spark, sf_small, name, build):
    plan = physical_plan(build(spark, sf_small))
    assert not [op for op in PYTHON_OPERATORS if op in plan], plan


def test_daily_dataset_broadcasts_weather_and_holidays(spark, sf_small):
    plan = physical_plan(D.daily_frame(spark, sf_small))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    # The counts are shuffled only by the per-file reconciliation and the daily aggregation.
    assert plan.count("Exchange hashpartitioning") == 2
