"""Jobs that write: the scheduled billing pass and HTTP admission, appending to
Parquet tables under an output folder.

Both are safe to rerun. Billing ids are hashes of business keys and the pass only
takes periods without run rows (including rows this job appended before), so a
second pass at the same instant adds nothing. Admission appends only event ids not
already stored. Inputs are materialized with ``checkpoint()`` into the session's
shared checkpoint folder before writing, so rows appended during the pass cannot
change what it bills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..config import DEFAULT_TENANT, work_dir
from ..functions.timefns import utc_date
from ..operators import admission as A
from ..operators import billing as B
from ..sources.tables import BILLING_RUNS, EVENTS, INVOICES, SUBSCRIPTION_ROWS, Store, table_path


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_billing_job(spark: SparkSession, events: DataFrame, root: str, out: str, as_of: int) -> DataFrame:
    """Bill the due, unbilled periods at ``as_of``; append invoices, line items and run
    rows under ``out``. Returns the pass summary (processed, skipped, errors)."""
    work_dir(spark)
    s = Store(spark, root)
    written_runs = _read_or_empty(spark, table_path(out, "billing_runs"), BILLING_RUNS)
    runs = s.billing_runs.unionByName(written_runs)
    bp = B.plan_pass(events, s.subscription_rows, runs, s.customer_rows, s.plans, s.charges, s.tiers, as_of,
                     store_lines=True)
    rows = B.stored_rows(bp, as_of)
    frozen = {name: df.checkpoint() for name, df in rows.items()}
    summary = bp.summary.checkpoint()
    # Lines first, then invoices, then both run rows: a crash leaves no run row, so the
    # rerun bills the period again under the same ids and readers collapse the copies.
    for name in ("invoice_line_items", "invoices", "billing_runs"):
        if frozen[name].count():
            frozen[name].write.mode("append").parquet(table_path(out, name))
    return summary


def run_recurring_billing_job(spark: SparkSession, events: DataFrame, root: str, out: str, as_of: int) -> DataFrame:
    """Bill every closed period since each subscription's current one and advance the
    subscription to its open period; plan changes scheduled under ``out`` take effect.

    Appends invoices, line items, run rows and new subscription versions under ``out``; a
    rerun adds nothing. Returns the pass summary."""
    from ..operators.changelog import latest_by_key
    from .lifecycle import recurring_pass

    work_dir(spark)
    s = Store(spark, root)
    runs = s.billing_runs.unionByName(_read_or_empty(spark, table_path(out, "billing_runs"), BILLING_RUNS))
    subs = latest_by_key(s.subscription_rows.unionByName(
        _read_or_empty(spark, table_path(out, "subscription_rows"), SUBSCRIPTION_ROWS)))
    # A change in force when the current period began is part of the subscription already.
    changes = (_read_or_empty(spark, f"{out}/plan_changes", "subscription_id string, plan_id string, effective_at bigint")
               .join(subs.select(F.col("id").alias("subscription_id"), "current_period_start"), "subscription_id")
               .where(F.col("effective_at") > F.col("current_period_start")).drop("current_period_start"))
    bp, advanced = recurring_pass(s, events, subs, changes, runs, as_of, store_lines=True)
    moved = (subs.join(advanced, F.col("id") == F.col("subscription_id"))
             .where(F.col("next_period_start") != F.col("current_period_start"))
             .withColumns({"current_period_start": F.col("next_period_start"), "current_period_end": F.col("next_period_end"),
                           "plan_id": F.col("next_plan_id"), "seq": F.greatest(F.col("seq") + 1, F.lit(as_of))})
             .select(*subs.columns))
    frozen = {name: df.checkpoint() for name, df in (B.stored_rows(bp, as_of) | {"subscription_rows": moved}).items()}
    summary = bp.summary.checkpoint()
    # Subscriptions advance last: after a crash the rerun finds the periods' runs and only advances.
    for name in ("invoice_line_items", "invoices", "billing_runs", "subscription_rows"):
        if not frozen[name].isEmpty():
            frozen[name].write.mode("append").parquet(table_path(out, name))
    return summary


def payment_notifications_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Append the notifications of payments to ``out/notifications``; redelivered notices
    add none. Returns the number appended."""
    from .receivables import payment_notifications

    work_dir(spark)
    n = _append_keyed(spark, payment_notifications(spark, root), f"{out}/notifications", ["id"])
    return spark.createDataFrame([(n,)], "notifications bigint")


def ingest_http_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Admit the submissions of ``root``; append new events (partitioned by UTC event date)
    and rejections (quarantine) under ``out``. Returns the number of rows appended."""
    work_dir(spark)
    s = Store(spark, root)
    admitted, rejected = A.admit_http(s.meter_events, s.customer_rows, s.meters)
    stored = _read_or_empty(spark, f"{out}/events", "id string")
    new = admitted.join(stored.select(F.col("id").alias("_sid")), F.col("id") == F.col("_sid"), "left_anti")
    new = new.withColumn("event_date", utc_date(F.col("timestamp"))).checkpoint()
    quarantined = _read_or_empty(spark, f"{out}/quarantine", "seq bigint")
    rej = rejected.join(quarantined.select(F.col("seq").alias("_q")), F.col("seq") == F.col("_q"),
                        "left_anti").checkpoint()
    new.write.mode("append").partitionBy("event_date").parquet(f"{out}/events")
    rej.write.mode("append").parquet(f"{out}/quarantine")
    return new.agg(F.count(F.lit(1)).alias("events")).crossJoin(rej.agg(F.count(F.lit(1)).alias("rejected")))


def append_new_versions(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> int:
    """Append rows whose ``keys`` are not stored at ``path`` yet; returns how many.

    Rerunning the same batch appends nothing, because every version carries a
    deterministic key (id and the request's arrival instant as seq)."""
    return _append_keyed(spark, rows, path, keys)


def apply_catalog_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Apply every catalog request of ``root`` in order and append the new versions of
    customers, metrics, plans, charges, tiers and subscriptions under ``out``.
    Returns the per-request outcomes."""
    from ..operators.catalog_service import apply_all

    work_dir(spark)
    s = Store(spark, root)
    batch = apply_all(s.catalog_requests, s.customer_rows, s.meters, s.plans, s.charges, s.subscription_rows)
    outcomes = batch.outcomes.checkpoint()
    for name, rows in batch.versions.items():
        append_new_versions(spark, rows, table_path(out, name), ["id", "seq"])
    return outcomes


def ingest_all_channels_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """One events table from HTTP, batch and queue intake under ``out/events`` (partitioned
    by UTC event date, each id once, never twice across reruns), and every rejected
    submission, envelope, element and queue message under ``out/quarantine`` with its
    channel, reference and reason. Returns the counts appended."""
    from ..operators import intake as I

    work_dir(spark)
    s = Store(spark, root)
    events = I.all_channels(s.meter_events, s.inbound_payloads, s.customer_rows, s.meters)
    events = events.withColumn("event_date", utc_date(F.col("timestamp")))
    _, http_rej = A.admit_http(s.meter_events, s.customer_rows, s.meters)
    q = [http_rej.select(F.lit("http").alias("channel"), F.col("seq").cast("string").alias("ref"), "code",
                         "message")]
    env = I.ingest_event_batches(s.inbound_payloads, s.customer_rows, s.meters)
    q.append(env.where(F.col("status") == "rejected").select(
        F.lit("batch").alias("channel"), F.col("payload_id").alias("ref"), "code",
        F.lit(None).cast("string").alias("message")))
    el = I.judge_batch_elements(s.inbound_payloads, s.customer_rows, s.meters).where(F.col("code").isNotNull())
    q.append(el.select(F.lit("batch").alias("channel"),
                       F.concat_ws(":", F.col("payload_id"), F.col("position").cast("string")).alias("ref"), "code",
                       "message"))
    dead = I.dead_letters(s.inbound_payloads)
    q.append(dead.select(F.lit("queue").alias("channel"),
                         F.concat_ws(":", F.col("payload_id"), F.col("attempt").cast("string")).alias("ref"),
                         F.col("kind").alias("code"), F.col("reason").alias("message")))
    quarantine = q[0].unionByName(q[1]).unionByName(q[2]).unionByName(q[3])
    n_events = _append_keyed(spark, events, f"{out}/events", ["id"], ("event_date",))
    n_quarantine = _append_keyed(spark, quarantine, f"{out}/quarantine", ["channel", "ref"])
    return spark.createDataFrame([(n_events, n_quarantine)], "events bigint, quarantined bigint")


def _append_keyed(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                  partition_by: tuple[str, ...] = ()) -> int:
    """Append rows whose ``keys`` are not stored at ``path`` yet; returns how many.
    Nothing new is a no-op: no files are written."""
    try:
        stored = spark.read.parquet(path).select(*keys).distinct()
        rows = rows.join(stored, keys, "left_anti")
    except AnalysisException:
        pass
    rows = rows.checkpoint()
    n = rows.count()
    if n:
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return n


def export_outbox_job(spark: SparkSession, root: str, out: str, as_of: int) -> DataFrame:
    """Write the provider outbox of the pass at ``as_of``: invoice items and finalize
    records keyed by idempotency key, and usage records per invoiced period and metric.
    Reruns over the same input add nothing. Returns the counts appended."""
    from ..operators.exports import invoice_items_outbox, meter_event_records
    from ..operators.usage import usage_sum
    from .base import admitted_events

    work_dir(spark)
    s = Store(spark, root)
    events = admitted_events(s)
    bp = B.plan_pass(events, s.subscription_rows, s.billing_runs, s.customer_rows, s.plans, s.charges, s.tiers,
                     as_of)
    items = invoice_items_outbox(bp.invoices, bp.line_items, s.customer_rows)
    usage = usage_sum(events, bp.invoices.select(*B.PERIOD_COLUMNS[:2], "period_start", "period_end"))
    meters_out = meter_event_records(bp.invoices, usage, s.customer_rows)
    n_items = _append_keyed(spark, items, f"{out}/invoice_outbox", ["idempotency_key"])
    n_usage = _append_keyed(spark, meters_out, f"{out}/meter_event_outbox", ["subscription_id", "metric", "timestamp"])
    return spark.createDataFrame([(n_items, n_usage)], "items bigint, usage_records bigint")


def export_invoices_json_job(spark: SparkSession, root: str, out: str) -> None:
    """Write the current invoices as JSON-lines files into the new folder ``out``."""
    from ..operators.exports import invoices_json

    invoices_json(Store(spark, root).invoices).select("json").write.text(out)


def apply_payment_events_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Append a new invoice or subscription version for every target whose state the
    payment notifications change; redelivered notifications change nothing."""
    from ..operators.changelog import latest_by_key
    from ..operators.payments import apply_payment_events

    work_dir(spark)
    s = Store(spark, root)
    invoices, subs = latest_by_key(s.invoices), latest_by_key(s.subscription_rows)
    state = apply_payment_events(s.payment_feed, invoices, subs, s.plans)
    seq = F.unix_micros(F.col("last_event_at"))
    inv_rows = (state.where(F.col("target_type") == "invoice").alias("n")
                .join(invoices.alias("o"), F.col("n.target_id") == F.col("o.id"))
                .where(F.col("n.status") != F.col("o.status"))
                .select("o.id", "o.tenant_id", "o.customer_id", "o.subscription_id", "o.billing_run_id",
                        "o.stripe_invoice_id", F.col("n.status").alias("status"), "o.currency", "o.amount_cents",
                        "o.period_start", "o.period_end", "o.created_at", seq.alias("seq")))
    sub_rows = (state.where(F.col("target_type") == "subscription").alias("n")
                .join(subs.alias("o"), F.col("n.target_id") == F.col("o.id"))
                .where((F.col("n.status") != F.col("o.status")) | (F.col("n.plan_id") != F.col("o.plan_id"))
                       | (F.col("n.cancelled_at") != F.col("o.cancelled_at")))
                .select("o.id", "o.tenant_id", "o.customer_id", F.col("n.plan_id").alias("plan_id"),
                        F.col("n.status").alias("status"), "o.current_period_start", "o.current_period_end",
                        "o.stripe_subscription_id", "o.created_at", F.col("n.cancelled_at").alias("cancelled_at"),
                        seq.alias("seq")))
    n_inv = _append_keyed(spark, inv_rows, table_path(out, "invoices"), ["id", "seq"])
    n_sub = _append_keyed(spark, sub_rows, table_path(out, "subscription_rows"), ["id", "seq"])
    return spark.createDataFrame([(n_inv, n_sub)], "invoices bigint, subscriptions bigint")


def migrate_plan_job(spark: SparkSession, root: str, out: str, from_plan: str, to_plan: str) -> DataFrame:
    """Append the scheduled plan changes (subscription, plan, effective_at) for period
    rolling to apply; returns the number of subscriptions scheduled to move."""
    from ..operators.changelog import latest_by_key
    from ..operators.periods import migrate_plan

    work_dir(spark)
    s = Store(spark, root)
    changes = migrate_plan(latest_by_key(s.subscription_rows), s.plans, from_plan, to_plan)
    n = _append_keyed(spark, changes, f"{out}/plan_changes", ["subscription_id", "effective_at"])
    return spark.createDataFrame([(n,)], "moved bigint")


def ingest_queue_job(spark: SparkSession, root: str, out: str, dead_letter_attempt: int = 3) -> DataFrame:
    """Queue intake: append accepted events under ``out/events`` (one per event id,
    earliest arrival first; redeliveries add nothing) and move messages still
    unreadable at ``dead_letter_attempt`` or later to ``out/dead_letters``."""
    from ..operators import intake as I

    work_dir(spark)
    s = Store(spark, root)
    events = I.queue_events(s.inbound_payloads).withColumn("event_date", utc_date(F.col("timestamp")))
    dead = I.dead_letters(s.inbound_payloads).where(
        (F.col("kind") == "unreadable") & (F.col("attempt") >= dead_letter_attempt))
    n_events = _append_keyed(spark, events, f"{out}/events", ["id"], ("event_date",))
    n_dead = _append_keyed(spark, dead, f"{out}/dead_letters", ["payload_id", "attempt"])
    return spark.createDataFrame([(n_events, n_dead)], "events bigint, dead_letters bigint")


def ingest_batches_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Batch intake: append accepted elements as events (first submission per event id)
    and keep rejected envelopes with their code under ``out/rejected_envelopes``."""
    from ..operators import intake as I

    work_dir(spark)
    s = Store(spark, root)
    events = I.batch_events(s.inbound_payloads, s.customer_rows, s.meters).withColumn(
        "event_date", utc_date(F.col("timestamp")))
    report = I.ingest_event_batches(s.inbound_payloads, s.customer_rows, s.meters)
    rejected = report.where(F.col("status") == "rejected").select("payload_id", "code")
    n_events = _append_keyed(spark, events, f"{out}/events", ["id"], ("event_date",))
    n_rej = _append_keyed(spark, rejected, f"{out}/rejected_envelopes", ["payload_id"])
    return spark.createDataFrame([(n_events, n_rej)], "events bigint, rejected_envelopes bigint")


def upsert_customers_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Append one new version per changed customer (its state after the batch, stamped
    with the arrival instant of its last applied request); a rerun changes nothing."""
    from ..operators.catalog import upsert_customers
    from ..operators.changelog import latest_by_key

    work_dir(spark)
    s = Store(spark, root)
    table = upsert_customers(s.catalog_requests, latest_by_key(s.customer_rows))
    arrivals = s.catalog_requests.select(F.col("request_id").alias("_r"),
                                         F.unix_micros("received_at").alias("seq"))
    changed = table.where(F.col("last_request_id").isNotNull()).join(
        arrivals, F.col("last_request_id") == F.col("_r")).select(
        "id", F.lit("default").alias("tenant_id"), "name", "email", "stripe_customer_id", "metadata", "created_at",
        "seq")
    n = _append_keyed(spark, changed, table_path(out, "customer_rows"), ["id", "seq"])
    return spark.createDataFrame([(n,)], "versions bigint")


def bill_off_cycle_job(spark: SparkSession, root: str, out: str, period_start: int, period_end: int) -> DataFrame:
    """Bill the requested period for every customer and append invoices, line items and
    run rows under ``out`` as the scheduled pass does. A period that was billed before, by
    this job too, is refused. Returns the per-request outcomes."""
    from .billing import off_cycle_pass

    work_dir(spark)
    written = _read_or_empty(spark, table_path(out, "billing_runs"), BILLING_RUNS)
    result, bp = off_cycle_pass(spark, root, period_start, period_end, written)
    # All rows are fixed before the first is written, as the pass reads the run rows it appends.
    frozen = {name: rows.checkpoint() for name, rows in B.stored_rows(bp, period_end).items()}
    result = result.checkpoint()
    for name in ("invoice_line_items", "invoices", "billing_runs"):
        _append_keyed(spark, frozen[name], table_path(out, name), ["id"])
    return result


def close_month_job(spark: SparkSession, root: str, out: str, as_of: int) -> DataFrame:
    """Close the month: apply the catalog requests of both logs, store the events of all channels,
    invoice every due period and hand the items to the payment provider.

    Appends under ``out`` new catalog versions, ``events``, ``quarantine``, invoices, line items, run
    rows and ``invoice_outbox``. A second run adds nothing; after a crash it adds what was missing.
    Returns the invoices of this run."""
    from ..operators.exports import invoice_items_outbox
    from . import monthclose

    work_dir(spark)
    s = Store(spark, root)
    versions = monthclose.catalog_versions(s)
    for name, rows in versions.items():
        append_new_versions(spark, rows, table_path(out, name), ["id", "seq"])
    ingest_all_channels_job(spark, root, out)
    events = _read_or_empty(spark, f"{out}/events", EVENTS + ", event_date date")
    state = monthclose.state_after(s, versions)
    runs = s.billing_runs.unionByName(_read_or_empty(spark, table_path(out, "billing_runs"), BILLING_RUNS))
    bp = monthclose.closing_pass(state, runs, events, as_of)
    frozen = {name: rows.checkpoint() for name, rows in B.stored_rows(bp, as_of).items()}
    outbox = invoice_items_outbox(bp.invoices, bp.line_items, state["customer_rows"]).checkpoint()
    invoices = monthclose.closed_invoices(bp, state["customer_rows"]).checkpoint()
    # Run rows come last: until they stand, a rerun bills the same periods under the same ids and keys.
    for name in ("invoice_line_items", "invoices"):
        _append_keyed(spark, frozen[name], table_path(out, name), ["id"])
    _append_keyed(spark, outbox, f"{out}/invoice_outbox", ["idempotency_key"])
    _append_keyed(spark, frozen["billing_runs"], table_path(out, "billing_runs"), ["id"])
    return invoices


def retry_failed_runs_job(spark: SparkSession, root: str, out: str, as_of: int) -> DataFrame:
    """Bill the periods that a failed run has blocked and complete their runs.

    Appends under ``out`` invoices that point at the failed run, their line items, and a completed run row
    for each period invoiced now or before; periods in error stay pending. A second run bills
    nothing. Returns the outcome of each failed period."""
    from .billing import retry_pass

    work_dir(spark)
    s = Store(spark, root)
    runs = s.billing_runs.unionByName(_read_or_empty(spark, table_path(out, "billing_runs"), BILLING_RUNS))
    invoices = s.invoices.unionByName(_read_or_empty(spark, table_path(out, "invoices"), INVOICES))
    outcomes, bp = retry_pass(s, runs, invoices, as_of, store_lines=True)
    outcomes = outcomes.checkpoint()
    period = ["subscription_id", "period_start"]
    rows = B.stored_rows(bp, as_of)
    rows["invoices"] = rows["invoices"].drop("billing_run_id").join(
        outcomes.select(*period, F.col("run_id").alias("billing_run_id")), period).select(*rows["invoices"].columns)
    now = F.lit(as_of).cast("bigint")
    completed = outcomes.where(F.col("status") != "error").select(
        B.run_id(DEFAULT_TENANT, "completed").alias("id"), F.lit(DEFAULT_TENANT).alias("tenant_id"), "customer_id", "subscription_id",
        "plan_id", "period_start", "period_end", F.lit("completed").alias("status"),
        F.coalesce("invoice_id", B.invoice_id(DEFAULT_TENANT)).alias("invoice_id"), now.alias("created_at"), now.alias("completed_at"),
        (now + 1).alias("seq"))
    frozen = {"invoice_line_items": rows["invoice_line_items"].checkpoint(), "invoices": rows["invoices"].checkpoint(),
              "billing_runs": completed.checkpoint()}
    for name, new in frozen.items():  # runs last, so a rerun after a crash finishes what was begun
        _append_keyed(spark, new, table_path(out, name), ["id"])
    return outcomes.drop("invoice_id")
