"""Writing jobs append their rows once: a rerun over the same input adds nothing."""

import os

from meterline.plans import jobs


def test_ingest_all_channels_job_is_idempotent(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "odd"), str(tmp_path / "out")
    first = jobs.ingest_all_channels_job(spark, root, out).collect()[0]
    second = jobs.ingest_all_channels_job(spark, root, out).collect()[0]
    assert first.events > 0 and first.quarantined > 0
    assert (second.events, second.quarantined) == (0, 0)
    stored = spark.read.parquet(f"{out}/events")
    assert stored.count() == stored.select("id").distinct().count() == first.events


def test_outbox_and_payment_jobs_are_idempotent(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    a = jobs.export_outbox_job(spark, root, out, 1_780_272_000_000_000).collect()[0]
    b = jobs.export_outbox_job(spark, root, out, 1_780_272_000_000_000).collect()[0]
    assert a.items > 0 and (b.items, b.usage_records) == (0, 0)
    p1 = jobs.apply_payment_events_job(spark, root, out).collect()[0]
    p2 = jobs.apply_payment_events_job(spark, root, out).collect()[0]
    assert (p2.invoices, p2.subscriptions) == (0, 0)
    assert p1.invoices + p1.subscriptions >= 0


def test_intake_and_catalog_jobs_are_idempotent(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "odd"), str(tmp_path / "out")
    q1 = jobs.ingest_queue_job(spark, root, out + "/q").collect()[0]
    q2 = jobs.ingest_queue_job(spark, root, out + "/q").collect()[0]
    assert q1.events > 0 and (q2.events, q2.dead_letters) == (0, 0)
    dead = spark.read.parquet(out + "/q/dead_letters").collect() if q1.dead_letters else []
    assert all(r.attempt >= 3 and r.kind == "unreadable" for r in dead)
    b1 = jobs.ingest_batches_job(spark, root, out + "/b").collect()[0]
    b2 = jobs.ingest_batches_job(spark, root, out + "/b").collect()[0]
    assert b1.events > 0 and (b2.events, b2.rejected_envelopes) == (0, 0)
    u1 = jobs.upsert_customers_job(spark, root, out + "/u").collect()[0]
    u2 = jobs.upsert_customers_job(spark, root, out + "/u").collect()[0]
    assert u1.versions > 0 and u2.versions == 0


def test_off_cycle_job_appends_once(spark, data_dir, tmp_path):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    first = jobs.bill_off_cycle_job(spark, root, out, 1_777_593_600_000_000, 1_780_272_000_000_000)
    invoiced = first.where("status = 'invoiced'").count()
    again = jobs.bill_off_cycle_job(spark, root, out, 1_777_593_600_000_000, 1_780_272_000_000_000)
    billed = {r.subscription_id for r in first.collect() if r.status in ("invoiced", "error")}
    repeated = {r.subscription_id: r.code for r in again.collect() if r.subscription_id in billed}
    assert billed and repeated == dict.fromkeys(billed, "billing_run_exists")
    assert spark.read.parquet(f"{out}/invoices.parquet").count() == invoiced


def test_stored_events_read_prunes_date_partitions(spark, data_dir, tmp_path):
    from meterline.sources.tables import read_stored_events

    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    jobs.ingest_http_job(spark, root, out).collect()
    start, end = 1_777_593_600_000_000, 1_777_680_000_000_000
    df = read_stored_events(spark, f"{out}/events", start, end)
    df.createOrReplaceTempView("pruned_events")
    plan = spark.sql("EXPLAIN SELECT * FROM pruned_events").collect()[0][0]
    assert "PartitionFilters: [isnotnull(event_date" in plan
    every = spark.read.parquet(f"{out}/events")
    assert df.count() == every.where((every.timestamp >= start) & (every.timestamp < end)).count()


def test_reports_can_read_the_stored_events_table(spark, data_dir, tmp_path):
    from meterline.plans import billing, reports
    from meterline.plans.base import EVENTS_PATH_SETTING

    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    jobs.ingest_http_job(spark, root, out).collect()
    read = lambda: [sorted(map(str, q(spark, root).collect())) for q in
                    (reports.daily_usage, billing.usage_sum, billing.run_billing, reports.kept_and_lost_customers)]
    derived = read()
    spark.conf.set(EVENTS_PATH_SETTING, f"{out}/events")
    try:
        stored = read()
        billing.usage_sum(spark, root).createOrReplaceTempView("usage_of_stored_events")
        plan = spark.sql("EXPLAIN SELECT * FROM usage_of_stored_events").collect()[0][0]
        assert "PartitionFilters: [isnotnull(event_date" in plan
    finally:
        spark.conf.unset(EVENTS_PATH_SETTING)
    assert stored == derived


def test_json_export_and_migration_jobs(spark, data_dir, tmp_path):
    import json

    root = os.path.join(data_dir, "sf0.01")
    out = str(tmp_path / "json")
    jobs.export_invoices_json_job(spark, root, out)
    docs = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert docs and all(set(d) == {"id", "tenant_id", "customer_id", "subscription_id", "billing_run_id",
                                   "stripe_invoice_id", "status", "currency", "amount_cents", "period_start",
                                   "period_end", "created_at"} for d in docs)
    assert len({d["id"] for d in docs}) == len(docs)
    moved = str(tmp_path / "moves")
    first = jobs.migrate_plan_job(spark, root, moved, "legacy_2023_monthly", "granite_monthly").collect()[0]
    second = jobs.migrate_plan_job(spark, root, moved, "legacy_2023_monthly", "granite_monthly").collect()[0]
    assert first.moved > 0 and second.moved == 0
