"""Recurring billing over several closed periods with a deferred plan change, on rows
built here."""

from datetime import datetime, timezone

from meterline.operators.periods import roll_periods
from meterline.plans import jobs
from meterline.plans.base import admitted_events, store
from meterline.plans.lifecycle import bill_recurring_periods
from meterline.sources.tables import (BILLING_RUNS, CATALOG_REQUESTS, CHARGES, CUSTOMER_ROWS, METER_EVENTS, METERS,
                                      PLANS, SUBSCRIPTION_ROWS, TIERS)

DAY = 86_400_000_000
MONTH = 30 * DAY


def tables(spark, root):
    """A subscription to the plan ``old`` with four events in three periods."""

    def w(rows, schema, name):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    w([("c1", "default", "C", "c@x.example", "", "{}", 0, 1)], CUSTOMER_ROWS, "customer_rows")
    w([("m", "default", "M", "sum", "active", 0, 1)], METERS, "meters")
    w([("old", "default", "Old", "active", "usd", "monthly", 0, 1),
       ("new", "default", "New", "active", "usd", "monthly", 0, 2)], PLANS, "plans")
    w([("a", "default", "old", "m", "per_unit", 10, 0, 0, "", 1),
       ("b", "default", "new", "m", "per_unit", 20, 0, 0, "", 2)], CHARGES, "charges")
    w([], TIERS, "tiers")
    w([("s1", "default", "c1", "old", "active", 0, MONTH, "", 0, 0, 1)], SUBSCRIPTION_ROWS, "subscription_rows")
    w([], BILLING_RUNS, "billing_runs")
    w([], CATALOG_REQUESTS, "catalog_requests")
    events = []
    for i, ts in enumerate([DAY, 2 * DAY, MONTH + DAY, 2 * MONTH + DAY]):
        arrival = datetime.fromtimestamp(ts / 1_000_000, tz=timezone.utc)
        events.append((i, arrival, f"e{i}", "c1", "m", 1.0, ts, None))
    w(events, METER_EVENTS, "meter_events")


def test_each_closed_period_billed_under_plan_in_force(spark, tmp_path):
    root = str(tmp_path / "t")
    tables(spark, root)
    out = bill_recurring_periods(spark, root, as_of=2 * MONTH + 5 * DAY, from_plan="old", to_plan="new")
    got = sorted((r.period_start, r.amount_cents, r.next_period_start) for r in out.collect())
    assert got == [(0, 20, 2 * MONTH), (MONTH, 20, 2 * MONTH)]
    out = bill_recurring_periods(spark, root, as_of=2 * MONTH, from_plan="old", to_plan="new")
    assert {r.next_period_start for r in out.collect()} == {2 * MONTH}


def test_job_applies_stored_changes_and_advances_once(spark, tmp_path):
    root, out = str(tmp_path / "t"), str(tmp_path / "out")
    tables(spark, root)
    events = admitted_events(store(spark, root))
    jobs.migrate_plan_job(spark, root, out, "old", "new")
    spark.createDataFrame([("s1", "c1", "new", "old", 2 * MONTH)],
                          "subscription_id string, customer_id string, from_plan string, plan_id string, effective_at bigint"
                          ).write.mode("append").parquet(f"{out}/plan_changes")

    def stored():
        read = lambda name: spark.read.parquet(f"{out}/{name}.parquet").collect()
        return (sorted((r.period_start, r.amount_cents) for r in read("invoices")), len(read("invoice_line_items")),
                len(read("billing_runs")), sorted((r.current_period_start, r.plan_id) for r in read("subscription_rows")))

    first = jobs.run_recurring_billing_job(spark, events, root, out, 2 * MONTH).first()
    assert first.processed == 2
    want = ([(0, 20), (MONTH, 20)], 2, 4, [(2 * MONTH, "old")])
    assert stored() == want
    assert jobs.run_recurring_billing_job(spark, events, root, out, 2 * MONTH).first().processed == 0
    assert stored() == want
    jobs.run_recurring_billing_job(spark, events, root, out, 3 * MONTH)
    assert stored()[0] == [(0, 20), (MONTH, 20), (2 * MONTH, 10)]


def test_a_change_of_interval_sets_the_length_of_later_periods(spark):
    subs = spark.createDataFrame([("s1", "default", "c1", "m1", "active", 0, MONTH, "", 0, 0, 1),
                                  ("s2", "default", "c1", "gone", "active", 0, MONTH, "", 0, 0, 1)], SUBSCRIPTION_ROWS)
    plans = spark.createDataFrame([("m1", "default", "M", "active", "usd", "monthly", 0, 1), ("m2", "default", "M", "active", "usd", "monthly", 0, 2),
                                   ("y", "default", "Y", "archived", "usd", "annual", 0, 3)], PLANS)
    changes = spark.createDataFrame([("s1", "y", 2 * MONTH), ("s1", "m2", 2 * MONTH + 100 * DAY)],
                                    "subscription_id string, plan_id string, effective_at bigint")
    rows = roll_periods(subs, plans, changes, spark.createDataFrame([], BILLING_RUNS), 2 * MONTH + 400 * DAY).collect()
    got = sorted((r.subscription_id, r.period_index, r.period_start // DAY, r.period_end // DAY, r.plan_id) for r in rows)
    assert got[:4] == [("s1", 0, 0, 30, "m1"), ("s1", 1, 30, 60, "m1"), ("s1", 2, 60, 425, "y"), ("s1", 3, 425, 455, "m2")]
    assert [r[2] for r in got if r[0] == "s2"] == list(range(0, 460, 30))
