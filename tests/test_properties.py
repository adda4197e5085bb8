"""Laws the jobs must keep whatever the data: admission partitions the submissions,
repartitioning changes no cent, flattening then nesting keeps a plan's terms, and the
read-only SQL endpoint covers the relational families."""

import json
import os

from pyspark.sql import functions as F

from meterline.operators import admission as A
from meterline.operators import billing as B
from meterline.operators import catalog as C
from meterline.sources.tables import Store


def test_rejected_admitted_and_duplicates_split_all_seqs(spark, data_dir):
    s = Store(spark, os.path.join(data_dir, "odd"))
    admitted, rejected = A.admit_http(s.meter_events, s.customer_rows, s.meters)
    seqs = {r.seq for r in s.meter_events.select("seq").distinct().collect()}
    rej = {r.seq for r in rejected.select("seq").collect()}
    adm = {r.seq for r in admitted.select("seq").collect()}
    judged = A.judge(s.meter_events, s.customer_rows, s.meters)
    passing = {r.seq for r in judged.where(F.col("code").isNull()).select("seq").distinct().collect()}
    dup = passing - adm
    assert not (rej & adm) and not (rej & dup) and rej | adm | dup == seqs


def test_repartitioning_changes_no_cent(spark, data_dir):
    s = Store(spark, os.path.join(data_dir, "sf0.01"))
    admitted, _ = A.admit_http(s.meter_events, s.customer_rows, s.meters)

    def totals(events):
        bp = B.plan_pass(events, s.subscription_rows, s.billing_runs, s.customer_rows, s.plans, s.charges,
                         s.tiers, 1_780_272_000_000_000)
        return sorted((r.subscription_id, r.amount_cents) for r in bp.invoices.collect())

    shuffled = admitted.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert totals(admitted) == totals(shuffled) == totals(admitted.coalesce(1))


def test_flatten_then_nest_keeps_plan_terms(spark, data_dir):
    s = Store(spark, os.path.join(data_dir, "sf0.01"))
    created = C.create_plans(s.catalog_requests, s.plans).where(F.col("status") == "created")
    charges = C.flatten_charges(s.catalog_requests).join(created.select("request_id", "plan_id"), "request_id")
    charges = charges.select(F.concat_ws("-", "plan_id", F.lpad(F.col("position").cast("string"), 4, "0")).alias("id"),
                             "plan_id", "metric", "model", "unit_price", "flat_amount", "package_size", "display")
    tiers = C.flatten_tiers(s.catalog_requests).join(created.select("request_id", "plan_id"), "request_id").select(
        F.concat_ws("-", "plan_id", F.lpad(F.col("charge_position").cast("string"), 4, "0"),
                    F.col("position").cast("string")).alias("id"),
        F.concat_ws("-", "plan_id", F.lpad(F.col("charge_position").cast("string"), 4, "0")).alias("charge_id"),
        "up_to", "unit_price", "flat_fee", "position")
    plans = created.select(F.col("plan_id").alias("id"), "name", F.lit("active").alias("status"), "currency",
                           "interval", F.col("request_id").alias("seq"))
    nested = {r.plan_id: json.loads(r.document) for r in C.nest_plans(plans, charges, tiers).collect()}
    bodies = {json.loads(r.body)["id"]: json.loads(r.body) for r in
              s.catalog_requests.join(created.select("request_id"), "request_id").collect()}
    assert nested.keys() == bodies.keys()

    def terms(c):
        keep = {k: v for k, v in c.items() if v is not None and k in ("model", "metric", "unit_price", "amount",
                                                                     "package_size", "package_price")}
        if c.get("model") == "hybrid" and "amount" not in keep and c.get("flat_amount") is not None:
            keep["amount"] = c["flat_amount"]
        if c.get("model") == "flat":
            keep.pop("metric", None)
        if c.get("model") == "tiered":
            keep["tiers"] = [{k: v for k, v in t.items() if v is not None and not (k == "flat_fee" and v == 0)}
                             for t in c["tiers"]]
        return keep

    for pid, doc in nested.items():
        assert [terms(c) for c in doc["charges"]] == [terms(c) for c in bodies[pid]["charges"]]


def test_sql_endpoint_covers_relational_families(spark, data_dir):
    from meterline.plans.reports import sql_query

    root = os.path.join(data_dir, "sf0.001")
    texts = [
        "SELECT c.id, COUNT(e.id) n FROM customers c LEFT JOIN events e ON e.customer_id = c.id GROUP BY c.id",
        "SELECT id FROM customers WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.customer_id = customers.id)",
        "SELECT metric, rank() OVER (PARTITION BY metric ORDER BY quantity DESC) r FROM events",
        "SELECT currency, plan_id, SUM(amount_cents) FROM invoices i JOIN subscriptions s "
        "ON s.id = i.subscription_id GROUP BY ROLLUP (currency, plan_id)",
        "SELECT customer_id FROM events INTERSECT SELECT id FROM customers",
        "WITH t AS (SELECT metric, percentile_approx(quantity, 0.5) p FROM events GROUP BY metric) SELECT * FROM t",
        "SELECT lower(trim(email)), date_trunc('day', timestamp_micros(created_at)) FROM customers",
    ]
    for text in texts:
        assert sql_query(spark, root, text).count() >= 0
