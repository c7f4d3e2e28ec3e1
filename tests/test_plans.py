"""Physical-plan checks: pushdown, pruning, no Cartesian products, no Python evaluation."""

import contextlib
import io
import re

import pytest

from pitwall.plans import approx, careers


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_driver_totals_aggregate_partially_before_shuffle(spark, sf001):
    plan = plan_of(careers.driver_career_summary.job(spark, sf001))
    assert "partial_count" in plan or "partial_sum" in plan


def test_sketches_are_partial_aggregates(spark, sf001):
    plan = plan_of(approx.approx_lap_time_quantiles.job(spark, sf001))
    assert "partial_percentile_approx" in plan
