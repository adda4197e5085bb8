"""Payment-provider notifications and billing change notifications.

Notifications are deduplicated by feed id and applied in (created_at, feed_id)
order. Their effect on each target is a handful of "last event wins" aggregates
(``max_by`` over the event order), so no target's history is folded in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import stable_id
from .changelog import existing_ids


def apply_payment_events(feed: DataFrame, invoices: DataFrame, subscriptions: DataFrame,
                         plans: DataFrame) -> DataFrame:
    """New state of every invoice and subscription touched by matched notifications.

    invoice_paid marks the invoice paid; payment_failed sets its subscription past_due
    unless cancelled, and a later invoice_paid of the same invoice restores active;
    subscription_deleted cancels at the event time; subscription_updated sets a known plan.
    """
    ev = feed.dropDuplicates(["feed_id"]).withColumn("_order", F.struct("created_at", "feed_id"))
    inv = invoices.where(F.col("stripe_invoice_id") != "").select(
        F.col("id").alias("invoice_id"), F.col("stripe_invoice_id").alias("_sid"),
        F.col("subscription_id").alias("_inv_sub"), F.col("status").alias("_inv_status"))
    inv_ev = (ev.where(F.col("kind").isin("invoice_paid", "payment_failed"))
              .join(inv, F.col("object_id") == F.col("_sid")))
    subs = subscriptions.where(F.col("stripe_subscription_id") != "").select(
        F.col("id").alias("_sub"), F.col("stripe_subscription_id").alias("_ssid"))
    sub_ev = (ev.where(F.col("kind").isin("subscription_deleted", "subscription_updated"))
              .join(subs, F.col("object_id") == F.col("_ssid")))
    # Invoices.
    first_fail = inv_ev.groupBy(F.col("invoice_id").alias("_fi")).agg(
        F.min(F.when(F.col("kind") == "payment_failed", F.col("_order"))).alias("_first_fail"))
    inv_ev = inv_ev.join(first_fail, F.col("invoice_id") == F.col("_fi"), "left")
    invoice_rows = inv_ev.groupBy("invoice_id", "_inv_status").agg(
        F.max(F.col("kind") == "invoice_paid").alias("_paid"), F.max("created_at").alias("last_event_at"))
    invoice_out = invoice_rows.select(
        F.lit("invoice").alias("target_type"), F.col("invoice_id").alias("target_id"),
        F.when(F.col("_paid"), F.lit("paid")).otherwise(F.col("_inv_status")).alias("status"),
        F.lit(None).cast("string").alias("plan_id"), F.lit(None).cast("bigint").alias("cancelled_at"),
        "last_event_at")
    # Subscription effects, as (subscription, order, effect columns).
    restores = inv_ev.where((F.col("kind") == "invoice_paid") & F.col("_first_fail").isNotNull()
                            & (F.col("_order") > F.col("_first_fail")))
    status_ev = (inv_ev.where(F.col("kind") == "payment_failed")
                 .select(F.col("_inv_sub").alias("_s"), "_order", F.lit("past_due").alias("_st"))
                 .unionByName(restores.select(F.col("_inv_sub").alias("_s"), "_order", F.lit("active").alias("_st"))))
    touched = (inv_ev.select(F.col("_inv_sub").alias("_s"), "created_at")
               .unionByName(sub_ev.select(F.col("_sub").alias("_s"), "created_at")))
    known_plans = existing_ids(plans).select(F.col("id").alias("_kp"))
    updates = (sub_ev.where(F.col("kind") == "subscription_updated")
               .join(known_plans, F.col("plan_id") == F.col("_kp"), "left_semi"))
    deletes = sub_ev.where(F.col("kind") == "subscription_deleted")
    last_status = status_ev.groupBy("_s").agg(F.max_by("_st", "_order").alias("_last_status"))
    last_plan = updates.groupBy(F.col("_sub").alias("_s")).agg(F.max_by("plan_id", "_order").alias("_new_plan"))
    last_delete = deletes.groupBy(F.col("_sub").alias("_s")).agg(
        F.max_by(F.unix_micros("created_at"), "_order").alias("_deleted_at"))
    last_event = touched.groupBy("_s").agg(F.max("created_at").alias("last_event_at"))
    cur = subscriptions.select(F.col("id").alias("_s"), "status", "plan_id", "cancelled_at")
    s = (last_event.join(cur, "_s").join(last_status, "_s", "left").join(last_plan, "_s", "left")
         .join(last_delete, "_s", "left"))
    cancelled = (F.col("status") == "cancelled") | F.col("_deleted_at").isNotNull()
    status = F.when(cancelled, F.lit("cancelled")).otherwise(F.coalesce(F.col("_last_status"), F.col("status")))
    sub_out = s.select(
        F.lit("subscription").alias("target_type"), F.col("_s").alias("target_id"), status.alias("status"),
        F.coalesce("_new_plan", "plan_id").alias("plan_id"),
        F.coalesce("_deleted_at", "cancelled_at").alias("cancelled_at"), "last_event_at")
    return invoice_out.unionByName(sub_out)


def payment_notifications(feed: DataFrame, invoices: DataFrame) -> DataFrame:
    """One ``invoice.paid`` or ``invoice.payment_failed`` notification for each provider
    notice about one of ``invoices`` (current versions); redelivered notices add none.
    ``data`` is the invoice as JSON."""
    notices = feed.where(F.col("kind").isin("invoice_paid", "payment_failed")).dropDuplicates(["feed_id"]).select(
        "feed_id", "object_id", F.unix_micros("created_at").alias("created_at"),
        F.when(F.col("kind") == "invoice_paid", "invoice.paid").otherwise("invoice.payment_failed").alias("type"))
    known = invoices.where(F.col("stripe_invoice_id") != "").select(
        F.col("id").alias("invoice_id"), "stripe_invoice_id", F.to_json(F.struct(*invoices.columns)).alias("data"))
    return notices.join(known, F.col("object_id") == F.col("stripe_invoice_id")).select(
        "feed_id", "invoice_id", stable_id(F.col("type"), F.col("feed_id"), F.col("invoice_id")).alias("id"), "type",
        "created_at", "data")


def change_feed(before: dict[str, DataFrame], after: dict[str, DataFrame], created_at: int) -> DataFrame:
    """Notifications between two snapshots of current invoices, subscriptions and runs.

    Types: invoice.created, invoice.paid, invoice.updated, subscription.created,
    subscription.cancelled, subscription.updated, billing_run.failed (a period whose
    run log newly holds a pending row and no completed row). Columns: id, type,
    object_id, created_at (as given, Unix microseconds), data (JSON of the new row). Ids follow the
    changed row's version, so comparing the same snapshots again gives the same ids.
    """
    def diff(name: str, key: str = "id") -> DataFrame:
        b = before[name].select(F.col(key).alias("_k"), F.struct(*before[name].columns).alias("_old"))
        a = after[name].select(F.col(key).alias("_k2"), F.struct(*after[name].columns).alias("_new"))
        return a.join(b, F.col("_k2") == F.col("_k"), "left").where(
            F.col("_old").isNull() | ~F.col("_old").eqNullSafe(F.col("_new")))

    inv = diff("invoices")
    inv_type = (F.when(F.col("_old").isNull(), F.lit("invoice.created"))
                .when((F.col("_new.status") == "paid") & (F.col("_old.status") != "paid"), F.lit("invoice.paid"))
                .otherwise(F.lit("invoice.updated")))
    sub = diff("subscriptions")
    sub_type = (F.when(F.col("_old").isNull(), F.lit("subscription.created"))
                .when((F.col("_new.status") == "cancelled") & (F.col("_old.status") != "cancelled"),
                      F.lit("subscription.cancelled"))
                .otherwise(F.lit("subscription.updated")))

    def stuck(runs: DataFrame) -> DataFrame:
        return (runs.groupBy("subscription_id", "period_start")
                .agg(F.max(F.col("status") == "completed").alias("_done"),
                     F.max_by(F.struct(*runs.columns), "seq").alias("_new"))
                .where(~F.col("_done")))

    new_stuck = stuck(after["billing_runs"]).join(
        stuck(before["billing_runs"]).select("subscription_id", "period_start"),
        ["subscription_id", "period_start"], "left_anti")
    parts = [
        inv.select(inv_type.alias("type"), F.col("_k2").alias("object_id"), F.col("_new")),
        sub.select(sub_type.alias("type"), F.col("_k2").alias("object_id"), F.col("_new")),
        new_stuck.select(F.lit("billing_run.failed").alias("type"), F.col("_new.id").alias("object_id"),
                         F.col("_new")),
    ]
    out = None
    for p in parts:
        p = p.select("type", "object_id", F.col("_new.seq").alias("_seq"), F.to_json("_new").alias("data"))
        out = p if out is None else out.unionByName(p)
    return out.select(stable_id(F.col("type"), F.col("object_id"), F.col("_seq")).alias("id"), "type",
                      "object_id", F.lit(created_at).cast("bigint").alias("created_at"), "data")
