"""Spend caps against an event-by-event count in plain Python, also across restarts."""

import os

import pytest
from meterline.sources.tables import Store
from meterline.streaming import intake as S
from meterline.streaming.spend_caps import spend_caps

from . import bruteforce as BF
from .test_streaming import split_source

COLUMNS = ["subscription_id", "customer_id", "plan_id", "event_id", "capped_at", "capped_cents", "later_events", "final_cents"]


def expected(root, cap=1000):
    plan_ids = {r["id"] for r in BF.load(root, "plans")}
    tiers, charges, events = {}, {}, {}
    for t in {r["id"]: r for r in BF.load(root, "tiers")}.values():
        tiers.setdefault(t["charge_id"], []).append(t)
    for c in {r["id"]: r for r in BF.load(root, "charges")}.values():
        charges.setdefault((c["plan_id"], c["metric"]), []).append(c)
    for e in sorted(BF.admitted(root), key=lambda e: (e["received_at"], e["seq"])):
        events.setdefault(e["customer_id"], []).append(e)

    def cost(plan, metric, micro_units):
        amount = lambda c, u: BF.price(c["model"], u, c["unit_price"], c["flat_amount"], c["package_size"], tiers.get(c["id"], []))
        return sum(amount(c, micro_units / 1e6) - amount(c, 0.0) for c in charges.get((plan, metric), []))

    out = []
    for s in BF.active_periods(root):
        if s["plan_id"] not in plan_ids:
            continue
        usage, costs, hit, later = {}, {}, None, 0
        for e in events.get(s["customer_id"], []):
            if not s["current_period_start"] <= e["timestamp"] < s["current_period_end"]:
                continue
            m = e["metric"]
            usage[m] = usage.get(m, 0) + round(e["quantity"] * 1e6)
            costs[m] = cost(s["plan_id"], m, usage[m])
            later += hit is not None
            if hit is None and sum(costs.values()) > cap:
                hit = (e["event_id"], e["received_at"].replace(tzinfo=None), sum(costs.values()))
        if hit:
            out.append((s["id"], s["customer_id"], s["plan_id"], *hit, later, sum(costs.values())))
    return sorted(out)


def found(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


def test_restarts_and_small_batches_change_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    s = Store(spark, root)
    staging, source, out = str(tmp_path / "staging"), str(tmp_path / "src"), str(tmp_path / "out")
    files = split_source(root, "meter_events", [("received_at", "ascending"), ("seq", "ascending")], staging, parts=3)
    os.makedirs(source)
    for i, file in enumerate(files):
        os.link(file, os.path.join(source, f"part-{i}.parquet"))
        paths = S.http_intake(spark, source, s.customer_rows, s.meters, out)
        if i != 1:  # the second run of the watch finds two intake batches and takes them one by one
            got = spend_caps(spark, paths, s.subscription_rows, s.plans, s.charges, s.tiers, out, cap=50, batches_per_trigger=1)
    assert found(got) == expected(root, cap=50) != []
    notices = S.read_sink(spark, f"{out}/cap_notices")
    assert notices.count() == notices.select("subscription_id").distinct().count()
