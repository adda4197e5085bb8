"""All-channel intake, typed queue parsing, plan summaries and current usage against
plain-Python rules."""

import json
import os

import pytest

from meterline.plans import reports, usage

from . import bruteforce as BF

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_plan_overview(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.plan_id: (r.name, r.status, r.currency, r.charges, r.summary)
           for r in reports.plan_overview(spark, root).collect()}
    assert got == BF.plan_summaries(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_usage(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    agg = {r["id"]: r for r in BF.latest(BF.load(root, "meters")).values()}
    active_metrics = {k for k, v in agg.items() if v["status"] == "active"}
    customers = {r["id"] for r in BF.load(root, "customer_rows")}
    pu = BF.period_usage(root)
    want = {}
    for s in BF.active_periods(root):
        if s["customer_id"] not in customers:
            continue
        for m in active_metrics:
            d = pu.get((s["id"], m))
            kind = agg[m]["aggregation"]
            if d is None:
                value, last = 0.0, None
            else:
                value = {"sum": float(d["sum"]), "count": float(d["count"]), "max": d["max"],
                         "unique_count": float(len(d["keys"]))}.get(kind)
                last = d["last"]
            want[(s["id"], m)] = (kind, round(value, 6) if value is not None else None, last)
    got = {(r.subscription_id, r.metric): (r.aggregation, None if r.value is None else round(r.value, 6),
                                           r.updated_at) for r in usage.current_usage(spark, root).collect()}
    assert got == want
