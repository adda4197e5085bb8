"""Invoice audits, plan comparisons and revenue compared with plain-Python rules (sf0.01)."""

import json
from collections import defaultdict
from decimal import Decimal

from meterline.plans import jobs, receivables
from meterline.plans.billing import build_invoices

from .bruteforce import admitted, latest, load, micros, price


def catalog(root):
    tiers = defaultdict(list)
    for t in {r["id"]: r for r in load(root, "tiers")}.values():
        tiers[t["charge_id"]].append(t)
    charges = defaultdict(list)
    for c in {r["id"]: r for r in load(root, "charges")}.values():
        charges[c["plan_id"]].append(c)
    return latest(load(root, "plans")), charges, tiers


def cost(plan, charges, tiers, events, customer, start, end, known_by=float("inf")):
    used = defaultdict(Decimal)
    for e in events[customer]:
        if start <= e["timestamp"] < end and micros(e["received_at"]) <= known_by:
            used[e["metric"]] += Decimal(repr(e["quantity"]))
    return sum(price(c["model"], float(used[c["metric"]]), c["unit_price"], c["flat_amount"], c["package_size"],
                     tiers[c["id"]]) for c in charges[plan])


def by_customer(root):
    events = defaultdict(list)
    for e in admitted(root):
        events[e["customer_id"]].append(e)
    return events


def test_audit_prices_every_invoice_again(spark, sf001):
    plans, charges, tiers = catalog(sf001)
    events, runs, want = by_customer(sf001), {r["id"]: r["plan_id"] for r in load(sf001, "billing_runs")}, {}
    for i in latest(load(sf001, "invoices")).values():
        plan = runs.get(i["billing_run_id"])
        total = cost(plan, charges, tiers, events, i["customer_id"], i["period_start"], i["period_end"],
                     i["created_at"]) if plan in plans else None
        want[i["id"]] = (plan, total, None if total is None else i["amount_cents"] - total)
    got = receivables.audit_invoices(spark, sf001).collect()
    assert {r.invoice_id: (r.plan_id, r.expected_cents, r.difference_cents) for r in got} == want
    assert len(got) == len(want)
    assert all(r.result == ("unknown_plan" if r.difference_cents is None else "differs" if r.difference_cents else "match")
               for r in got)


def test_plan_costs_of_each_active_subscription(spark, sf001):
    plans, charges, tiers = catalog(sf001)
    events, want = by_customer(sf001), {}
    for s in latest(load(sf001, "subscription_rows")).values():
        own = plans.get(s["plan_id"])
        if s["status"] != "active" or own is None:
            continue
        price_under = lambda p: cost(p, charges, tiers, events, s["customer_id"], s["current_period_start"], s["current_period_end"])
        for p in plans.values():
            if p is own or (p["status"], p["currency"], p["interval"]) == ("active", own["currency"], own["interval"]):
                want[s["id"], p["id"]] = (p is own, price_under(p["id"]), price_under(p["id"]) - price_under(own["id"]))
    got = receivables.compare_plan_costs(spark, sf001).collect()
    assert {(r.subscription_id, r.plan_id): (r.is_own, r.cost_cents, r.difference_cents) for r in got} == want
    assert len(got) == len(want)


def test_revenue_adds_up_to_the_invoices(spark, sf001):
    earned, invoiced = defaultdict(int), defaultdict(int)
    for r in receivables.revenue_by_metric(spark, sf001).collect():
        earned[r.currency] += r.amount_cents
    for r in build_invoices(spark, sf001).where("lines > 0").collect():
        invoiced[r.currency] += r.amount_cents
    assert earned == invoiced


def test_notifications_are_written_once(spark, sf001, tmp_path):
    first = jobs.payment_notifications_job(spark, sf001, str(tmp_path)).first()[0]
    again = jobs.payment_notifications_job(spark, sf001, str(tmp_path)).first()[0]
    written = spark.read.parquet(f"{tmp_path}/notifications").collect()
    assert first == len(written) == len({r.id for r in written}) > 0 and again == 0
    assert all(json.loads(r.data)["id"] == r.invoice_id for r in written)
