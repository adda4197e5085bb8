"""Usage aggregations, gauges and period rolling against plain-Python rules."""

import math
import os

import pytest

from meterline.plans import lifecycle, usage

from . import bruteforce as BF

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_period_aggregations(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = BF.period_usage(root)
    got_count = {(r.subscription_id, r.metric): r.value for r in usage.usage_count(spark, root).collect()}
    assert got_count == {k: v["count"] for k, v in want.items()}
    got_max = {(r.subscription_id, r.metric): r.value for r in usage.usage_max(spark, root).collect()}
    assert got_max == {k: v["max"] for k, v in want.items()}
    got_unique = {(r.subscription_id, r.metric): r.value for r in usage.usage_unique_count(spark, root).collect()}
    assert got_unique == {k: len(v["keys"]) for k, v in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_gauge(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = BF.usage_gauge(root)
    got = {r.subscription_id: (r.readings, r.value) for r in usage.usage_gauge(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, v) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], v, rel_tol=1e-9, abs_tol=1e-9), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_roll_periods(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.subscription_id, r.period_index): (r.period_start, r.period_end, r.plan_id, r.closed, r.billed)
           for r in lifecycle.roll_periods(spark, root).collect()}
    assert got == BF.roll_periods(root)
