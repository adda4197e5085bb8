"""The catalog service batch: cross-kind ordering on requests built here, and an
idempotent write of the new versions."""

from datetime import datetime, timedelta, timezone

from meterline.operators.catalog_service import apply_all
from meterline.plans.jobs import apply_catalog_job
from meterline.sources.tables import (CATALOG_REQUESTS, CHARGES, CUSTOMER_ROWS, METERS, PLANS, SUBSCRIPTION_ROWS,
                                      TIERS)

T0 = datetime(2026, 5, 1, tzinfo=timezone.utc)


def tables(spark, root):
    spark.createDataFrame([("c_old", "default", "Old", "o@x.example", "", "{}", 0, 1)],
                          CUSTOMER_ROWS).write.parquet(f"{root}/customer_rows.parquet")
    spark.createDataFrame([("m1", "default", "M1", "sum", "active", 0, 1)], METERS).write.parquet(
        f"{root}/meters.parquet")
    spark.createDataFrame([("p_old", "default", "Old", "active", "usd", "monthly", 0, 1)], PLANS).write.parquet(
        f"{root}/plans.parquet")
    spark.createDataFrame([], CHARGES).write.parquet(f"{root}/charges.parquet")
    spark.createDataFrame([], TIERS).write.parquet(f"{root}/tiers.parquet")
    spark.createDataFrame([], SUBSCRIPTION_ROWS).write.parquet(f"{root}/subscription_rows.parquet")
    reqs = [
        ("create_subscription", None, '{"id": "s0", "customer_id": "c_new", "plan_id": "p_old"}'),
        ("create_customer", None, '{"id": "c_new", "name": "New", "email": "n@x.example"}'),
        ("create_plan", None, '{"id": "p_new", "name": "P", "charges": [{"model": "flat", "amount": 500}], '
                              '"interval": "annual"}'),
        ("create_subscription", None, '{"id": "s1", "customer_id": "c_new", "plan_id": "p_new"}'),
        ("archive_plan", "p_old", None),
        ("create_subscription", None, '{"id": "s2", "customer_id": "c_old", "plan_id": "p_old"}'),
        ("cancel_subscription", "s1", '{"effective": "immediately"}'),
        ("change_plan", "s1", '{"plan_id": "p_new"}'),
        ("patch_customer", "c_new", '{"name": "Renamed"}'),
        ("get_customer", "c_new", None),
        ("archive_metric", "m1", None),
        ("get_metric", "m1", None),
    ]
    rows = [(i + 1, T0 + timedelta(minutes=i), k, t, b) for i, (k, t, b) in enumerate(reqs)]
    spark.createDataFrame(rows, CATALOG_REQUESTS).write.parquet(f"{root}/catalog_requests.parquet")


def test_cross_kind_order_and_idempotent_versions(spark, tmp_path):
    from meterline.sources.tables import Store

    root, out = str(tmp_path / "t"), str(tmp_path / "out")
    tables(spark, root)
    s = Store(spark, root)
    batch = apply_all(s.catalog_requests, s.customer_rows, s.meters, s.plans, s.charges, s.subscription_rows)
    got = {r.request_id: (r.status, r.code) for r in batch.outcomes.collect()}
    assert got == {1: ("rejected", "not_found"), 2: ("created", None), 3: ("created", None), 4: ("created", None),
                   5: ("archived", None), 6: ("rejected", "plan_archived"), 7: ("cancelled", None),
                   8: ("rejected", "subscription_cancelled"), 9: ("applied", None), 10: ("found", None),
                   11: ("archived", None), 12: ("rejected", "not_found")}
    subs = {r.id: r for r in batch.versions["subscription_rows"].collect()}
    assert subs["s1"].status == "cancelled"
    s1_new = [r for r in batch.versions["subscription_rows"].collect() if r.id == "s1" and r.status == "active"][0]
    assert s1_new.current_period_end - s1_new.current_period_start == 31_536_000_000_000
    apply_catalog_job(spark, root, out)
    apply_catalog_job(spark, root, out)
    stored = spark.read.parquet(f"{out}/subscription_rows.parquet")
    assert stored.count() == 2
    names = {r.name for r in spark.read.parquet(f"{out}/customer_rows.parquet").collect()}
    assert names == {"New", "Renamed"}
    assert spark.read.parquet(f"{out}/charges.parquet").count() == 1


def test_strict_options(spark, tmp_path):
    from pyspark.sql import functions as F

    from meterline.operators import catalog as C
    from meterline.sources.tables import Store

    root = str(tmp_path / "t")
    tables(spark, root)
    s = Store(spark, root)
    extra = spark.createDataFrame([
        (20, T0, "create_plan", None, '{"id": "p_x", "name": "X", "charges": [{"model": "per_unit", '
                                      '"metric": "ghost", "unit_price": 1}]}'),
        (22, T0, "archive_plan", "p_old", None)], CATALOG_REQUESTS)
    reqs = s.catalog_requests.unionByName(extra)
    lenient = {r.request_id: r.code for r in C.create_plans(reqs, s.plans).collect()}
    strict = {r.request_id: r.code for r in C.create_plans(reqs, s.plans, s.meters).collect()}
    assert lenient[20] is None and strict[20] == "metric_not_found"
    charges = spark.createDataFrame([("ch", "default", "p_old", "m1", "per_unit", 1, 0, 0, "", 1)], CHARGES)
    got = {r.request_id: (r.status, r.code) for r in
           C.archive_metrics(reqs, s.meters, C.metrics_in_use(charges, s.plans)).collect()}
    assert got[11] == ("rejected", "active_subscriptions")
    subs = spark.createDataFrame([("s9", "default", "c_old", "p_old", "active", 0, 1, "", 0, 0, 1)],
                                 SUBSCRIPTION_ROWS)
    got = {r.request_id: (r.status, r.code) for r in C.archive_plans(reqs, s.plans, C.plans_in_use(subs)).collect()}
    assert got[5] == ("rejected", "active_subscriptions")
    assert C.archive_plans(reqs, s.plans).where(F.col("request_id") == 5).collect()[0].status == "archived"
