"""Closing a month from two request logs and three intake channels, on rows built here."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from meterline.plans.jobs import close_month_job
from meterline.plans.monthclose import close_billing_month
from meterline.sources.tables import (BILLING_RUNS, CATALOG_REQUESTS, CHARGES, CUSTOMER_ROWS, INBOUND_PAYLOADS, METER_EVENTS,
                                      METERS, PLANS, SUBSCRIPTION_ROWS, TIERS)

T0 = datetime(2026, 4, 1, tzinfo=timezone.utc)
MONTH = 2_592_000_000_000
AS_OF = int((T0 + timedelta(days=40)).timestamp()) * 1_000_000


def micros(at):
    return int(at.timestamp()) * 1_000_000


@pytest.fixture
def root(spark, tmp_path):
    """One stored subscription without a plan, one complete, and sign-ups that depend on both logs."""
    root = str(tmp_path / "tables")

    def w(name, schema, *rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    w("customer_rows", CUSTOMER_ROWS, ("c1", "default", "C", "c@x.example", "prov_1", "{}", 0, 1))
    w("meters", METERS, ("m", "default", "M", "sum", "active", 0, 1))
    w("plans", PLANS, ("p1", "default", "P", "active", "usd", "monthly", 0, 1))
    w("charges", CHARGES, ("a", "default", "p1", "m", "per_unit", 10, 0, 0, "", 1), ("b", "default", "p1", "", "flat", 0, 0, 0, "", 2))
    w("tiers", TIERS)
    start = micros(T0)
    w("subscription_rows", SUBSCRIPTION_ROWS, ("s1", "default", "c1", "p1", "active", start, start + MONTH, "", 0, 0, 1),
      ("lost", "default", "c1", "gone", "active", start, start + MONTH, "", 0, 0, 2))
    w("billing_runs", BILLING_RUNS)
    at = lambda minute: T0 + timedelta(minutes=minute)
    plan = '{"id": "p2", "name": "New", "currency": "EUR", "charges": [{"model": "flat", "amount": 500}, {"model": "per_unit", "metric": "m", "unit_price": 3}]}'
    w("catalog_requests", CATALOG_REQUESTS, (1, at(5), "create_plan", None, plan))
    w("signup_requests", CATALOG_REQUESTS,
      (1001, at(1), "create_customer", None, '{"id": "c2", "name": "Two", "email": "2@x.example"}'),
      (1002, at(2), "create_subscription", None, '{"id": "early", "customer_id": "c2", "plan_id": "p2"}'),  # before its plan exists
      (1003, at(6), "create_subscription", None, '{"id": "s2", "customer_id": "c2", "plan_id": "p2"}'),
      (1004, at(7), "create_subscription", None, '{"id": "s3", "customer_id": "c2", "plan_id": "p2"}'),
      (1005, at(7), "change_plan", "s3", '{"plan_id": "p1"}'),  # at the same instant
      (1006, at(8), "create_subscription", None, '{"id": "s4", "customer_id": "c2", "plan_id": "p2"}'),
      (1007, at(8), "cancel_subscription", "s4", None))
    day = T0 + timedelta(days=2)
    event = lambda i, customer, n: f'{{"event_id": "{i}", "customer_id": "{customer}", "metric": "m", "quantity": {n}, "timestamp": {micros(day)}}}'
    w("meter_events", METER_EVENTS, (1, day, "e1", "c1", "m", 2.0, micros(day), None), (2, day, "e2", "nobody", "m", 2.0, micros(day), None))
    w("inbound_payloads", INBOUND_PAYLOADS,
      ("b1", "batch", day, 1, f'{{"events": [{event("e3", "c1", 5)}, {event("e1", "c1", 50)}]}}'),
      ("b2", "batch", day, 1, '{"events": []}'), ("q1", "queue", day, 1, event("e4", "c2", 7)))
    return root


WANT = {"s1": ("c1", "p1", "usd", 70, 2, 1, "prov_1"), "s2": ("c2", "p2", "eur", 521, 2, 2, ""), "s3": ("c2", "p1", "usd", 70, 2, 1, "")}


def by_subscription(df):
    return {r.subscription_id: (r.customer_id, r.plan_id, r.currency, r.amount_cents, r["lines"], r["items"], r.stripe_customer_id)
            for r in df.collect()}


def test_invoices(spark, root):
    assert by_subscription(close_billing_month(spark, root, AS_OF)) == WANT


def test_job_writes_every_step_once(spark, root, tmp_path):
    out = str(tmp_path / "out")
    names = ["customer_rows.parquet", "plans.parquet", "charges.parquet", "subscription_rows.parquet", "events", "quarantine",
             "invoices.parquet", "invoice_line_items.parquet", "billing_runs.parquet", "invoice_outbox"]
    assert by_subscription(close_month_job(spark, root, out, AS_OF)) == WANT
    stored = {n: Counter(map(str, spark.read.parquet(f"{out}/{n}").collect())) for n in names}
    assert len(stored["events"]) == 3 and len(stored["quarantine"]) == 2
    assert len(stored["invoice_outbox"]) == 4 + 3 and len(stored["billing_runs.parquet"]) == 2 * 3 + 1
    assert close_month_job(spark, root, out, AS_OF).count() == 0
    assert {n: Counter(map(str, spark.read.parquet(f"{out}/{n}").collect())) for n in names} == stored
