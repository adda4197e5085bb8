"""Failed billing runs billed again, on rows built here."""

from collections import Counter

from meterline.plans.billing import retry_failed_runs
from meterline.plans.jobs import retry_failed_runs_job
from meterline.sources.tables import INVOICES

from tests.test_recurring import BILLING_RUNS, DAY, MONTH, tables


def run(key, start, status="pending", plan="old", customer="c1"):
    return (f"r_{key}_{status}", "default", customer, key, plan, start, start + MONTH, status, "", start, 0, start + (status != "pending"))


def test_failed_runs_are_billed_once(spark, tmp_path):
    root, out = str(tmp_path / "t"), str(tmp_path / "out")
    tables(spark, root)
    runs = [run("s1", 0), run("s1", 0), run("s2", MONTH, plan="new"), run("s3", 0), run("s4", 0),
            run("s4", 0, "completed"), run("s5", 0, customer="nobody")]
    spark.createDataFrame(runs, BILLING_RUNS).write.mode("append").parquet(f"{root}/billing_runs.parquet")
    spark.createDataFrame([("i3", "default", "c1", "s3", "r_s3_pending", "", "open", "usd", 5, 0, MONTH, 1, 1)] * 2, INVOICES).write.parquet(
        f"{root}/invoices.parquet")
    found = lambda df: {(r.subscription_id, r.period_start // DAY): (r.status, r.currency, r.amount_cents, r["lines"]) for r in df.collect()}
    want = {("s1", 0): ("invoiced", "usd", 20, 1), ("s2", 30): ("invoiced", "usd", 20, 1),
            ("s3", 0): ("invoiced_before", None, None, None), ("s5", 0): ("error", None, None, None)}
    assert found(retry_failed_runs(spark, root, 2 * MONTH)) == want
    assert found(retry_failed_runs_job(spark, root, out, 2 * MONTH)) == want
    read = lambda name: spark.read.parquet(f"{out}/{name}.parquet")
    assert {(r.subscription_id, r.billing_run_id) for r in read("invoices").collect()} == {("s1", "r_s1_pending"), ("s2", "r_s2_pending")}
    assert {(r.subscription_id, r.status) for r in read("billing_runs").collect()} == {(k, "completed") for k in ("s1", "s2", "s3")}
    assert "i3" in {r.invoice_id for r in read("billing_runs").collect()}
    stored = Counter(map(str, read("invoice_line_items").collect()))
    assert found(retry_failed_runs_job(spark, root, out, 2 * MONTH)) == {("s5", 0): want["s5", 0]}
    assert Counter(map(str, read("invoice_line_items").collect())) == stored
