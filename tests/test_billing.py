"""Billing on a small scenario built here: three customers, two plans, one pass and a
rerun that must add nothing."""

from pyspark.sql import functions as F

from meterline.operators import billing as B
from meterline.plans.jobs import run_billing_job
from meterline.sources.tables import (BILLING_RUNS, CHARGES, CUSTOMER_ROWS, EVENTS, METERS, PLANS,
                                      SUBSCRIPTION_ROWS, TIERS, Store)

START = 1_700_000_000_000_000
END = START + 2_592_000_000_000


def scenario(spark, root):
    spark.createDataFrame([(c, "default", c, f"{c}@x.example", "", "{}", 0, i)
                           for i, c in enumerate(["cust_acme", "cust_globex", "cust_initech"])],
                          CUSTOMER_ROWS).write.parquet(f"{root}/customer_rows.parquet")
    spark.createDataFrame([(m, "default", m, a, "active", 0, i) for i, (m, a) in enumerate(
        [("api_calls", "sum"), ("llm_tokens", "sum"), ("active_users", "unique_count")])],
        METERS).write.parquet(f"{root}/meters.parquet")
    spark.createDataFrame([("starter-v1", "default", "Starter", "active", "usd", "monthly", 0, 1),
                           ("pro-v1", "default", "Pro", "active", "usd", "monthly", 0, 2)],
                          PLANS).write.parquet(f"{root}/plans.parquet")
    spark.createDataFrame([
        ("c1", "default", "starter-v1", "", "flat", 0, 900, 0, "", 1),
        ("c2", "default", "starter-v1", "api_calls", "package", 10, 0, 1000, "", 2),
        ("c3", "default", "starter-v1", "llm_tokens", "package", 200, 0, 1000000, "", 3),
        ("c4", "default", "pro-v1", "", "flat", 0, 4900, 0, "", 4),
        ("c5", "default", "pro-v1", "api_calls", "package", 5, 0, 1000, "", 5),
        ("c6", "default", "pro-v1", "llm_tokens", "package", 150, 0, 1000000, "", 6),
        ("c7", "default", "pro-v1", "active_users", "per_unit", 25, 0, 0, "", 7)],
        CHARGES).write.parquet(f"{root}/charges.parquet")
    spark.createDataFrame([], TIERS).write.parquet(f"{root}/tiers.parquet")
    spark.createDataFrame([
        ("sub_acme_starter", "default", "cust_acme", "starter-v1", "active", START, END, "", 0, 0, 1),
        ("sub_globex_pro", "default", "cust_globex", "pro-v1", "active", START, END, "", 0, 0, 2),
        ("sub_initech_starter", "default", "cust_initech", "starter-v1", "active", START, END, "", 0, 0, 3)],
        SUBSCRIPTION_ROWS).write.parquet(f"{root}/subscription_rows.parquet")
    spark.createDataFrame([], BILLING_RUNS).write.parquet(f"{root}/billing_runs.parquet")
    t = START + 1_000
    events = [("e1", "cust_acme", "api_calls", 1.0), ("e2", "cust_acme", "api_calls", 1.0),
              ("e3", "cust_acme", "llm_tokens", 4096.0), ("e4", "cust_acme", "active_users", 1.0),
              ("e5", "cust_globex", "llm_tokens", 8192.0), ("e6", "cust_globex", "api_calls", 1.0),
              ("e7", "cust_initech", "api_calls", 1.0),
              # odd rows: exactly at the period end (not counted) and at its start (counted)
              ("e8", "cust_initech", "api_calls", 5000.0, END), ("e9", "cust_globex", "active_users", 0.0, START)]
    rows = [(e[0], "default", e[1], e[2], e[3], e[4] if len(e) > 4 else t, '{"key": "u1"}', None, i)
            for i, e in enumerate(events)]
    return spark.createDataFrame(rows, EVENTS)


def test_seed_invoices_and_idempotent_rerun(spark, tmp_path):
    root = str(tmp_path / "tables")
    out = str(tmp_path / "out")
    events = scenario(spark, root)
    s = Store(spark, root)
    bp = B.plan_pass(events, s.subscription_rows, s.billing_runs, s.customer_rows, s.plans, s.charges, s.tiers,
                     END)
    amounts = {r.subscription_id: r.amount_cents for r in bp.invoices.collect()}
    assert amounts == {"sub_acme_starter": 1110, "sub_globex_pro": 5055, "sub_initech_starter": 910}
    assert bp.line_items.count() == 10
    lines = bp.line_items.groupBy("subscription_id").agg(F.sum("amount_cents").alias("t")).collect()
    assert {r.subscription_id: r.t for r in lines} == amounts

    first = run_billing_job(spark, events, root, out, END).collect()[0]
    assert (first.processed, first.skipped, first.errors) == (3, 0, [])
    assert spark.read.parquet(f"{out}/billing_runs.parquet").count() == 6
    second = run_billing_job(spark, events, root, out, END).collect()[0]
    assert (second.processed, second.skipped) == (0, 3)
    assert spark.read.parquet(f"{out}/invoices.parquet").count() == 3


def test_missing_plan_fails_alone(spark, tmp_path):
    root = str(tmp_path / "tables")
    events = scenario(spark, root)
    s = Store(spark, root)
    subs = s.subscription_rows.unionByName(spark.createDataFrame(
        [("sub_ghost", "default", "cust_acme", "nope", "active", START, END, "", 0, 0, 9)], SUBSCRIPTION_ROWS))
    bp = B.plan_pass(events, subs, s.billing_runs, s.customer_rows, s.plans, s.charges, s.tiers, END)
    summary = bp.summary.collect()[0]
    assert summary.processed == 3
    assert summary.errors == ["sub sub_ghost: plan 'nope' not found"]
    runs = {(r.subscription_id, r.status) for r in bp.run_log.collect()}
    assert ("sub_ghost", "pending") in runs and ("sub_ghost", "completed") not in runs


def test_declared_aggregation_and_cancelled_option(spark, tmp_path):
    root = str(tmp_path / "tables")
    events = scenario(spark, root)
    s = Store(spark, root)
    declared = B.plan_pass(events, s.subscription_rows, s.billing_runs, s.customer_rows, s.plans, s.charges,
                           s.tiers, END, aggregation="declared", meters=s.meters)
    # active_users counts distinct property values: cust_globex sent one (0 units, key u1) -> 1 user at 25.
    amounts = {r.subscription_id: r.amount_cents for r in declared.invoices.collect()}
    assert amounts == {"sub_acme_starter": 1110, "sub_globex_pro": 5080, "sub_initech_starter": 910}
    subs = s.subscription_rows.unionByName(spark.createDataFrame(
        [("sub_gone", "default", "cust_acme", "starter-v1", "cancelled", START, END, "", 0, END, 9)],
        SUBSCRIPTION_ROWS))
    with_cancelled = B.plan_pass(events, subs, s.billing_runs, s.customer_rows, s.plans, s.charges, s.tiers, END,
                                 bill_cancelled=True)
    assert with_cancelled.invoices.where("subscription_id = 'sub_gone'").count() == 1
    assert with_cancelled.summary.collect()[0].skipped == 0
