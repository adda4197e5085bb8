"""Outbound records: the payment-provider outbox, metered usage reports and JSON
exports. Every record carries a key derived from its business key, so a rerun
writes the same keys and an append that skips known keys adds nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import stable_id
from .changelog import latest_by_key


def invoice_items_outbox(invoices: DataFrame, line_items: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """One ``item`` per non-zero line (negative kept) and one ``finalize`` per invoice."""
    cust = latest_by_key(customer_rows).select(F.col("id").alias("_cid"), "stripe_customer_id")
    inv = invoices.join(cust, F.col("customer_id") == F.col("_cid"), "left").select(
        "subscription_id", "period_start", "currency", "stripe_customer_id")
    items = (line_items.where(F.col("amount_cents") != 0)
             .select(F.col("subscription_id").alias("_ls"), F.col("period_start").alias("_lp"), "charge_id",
                     "amount_cents", "description"))
    item_rows = inv.join(items, (F.col("subscription_id") == F.col("_ls")) & (F.col("period_start") == F.col("_lp")))
    item_rows = item_rows.select("subscription_id", "period_start", F.lit("item").alias("kind"), "charge_id",
                                 "stripe_customer_id", "currency", "amount_cents", "description")
    finals = inv.select("subscription_id", "period_start", F.lit("finalize").alias("kind"),
                        F.lit(None).cast("string").alias("charge_id"), "stripe_customer_id", "currency",
                        F.lit(None).cast("bigint").alias("amount_cents"),
                        F.lit(None).cast("string").alias("description"))
    rows = item_rows.unionByName(finals)
    key = stable_id(F.col("subscription_id"), F.col("period_start"), F.col("kind"), F.col("charge_id"), size=64)
    return rows.withColumn("idempotency_key", key)


def plain_decimal(quantity_col) -> F.Column:
    """Quantity as plain decimal text: no exponent, no trailing zeros after the point."""
    text = quantity_col.cast("decimal(38,6)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def meter_event_records(invoices: DataFrame, usage: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Usage per invoiced period and metric, stamped with the period's last second."""
    cust = latest_by_key(customer_rows).select(F.col("id").alias("_cid"), "stripe_customer_id")
    u = usage.select(F.col("subscription_id").alias("_us"), F.col("period_start").alias("_up"), "metric",
                     "quantity")
    j = (invoices.join(u, (F.col("subscription_id") == F.col("_us")) & (F.col("period_start") == F.col("_up")))
         .join(cust, F.col("customer_id") == F.col("_cid"), "left"))
    seconds = F.floor(F.col("period_end") / F.lit(1_000_000)).cast("bigint") - F.lit(1)
    return j.select("subscription_id", "stripe_customer_id", "metric", plain_decimal(F.col("quantity")).alias("value"),
                    seconds.alias("timestamp"))


INVOICE_JSON_FIELDS = ("id", "tenant_id", "customer_id", "subscription_id", "billing_run_id", "stripe_invoice_id",
                       "status", "currency", "amount_cents", "period_start", "period_end", "created_at")


def invoices_json(invoices: DataFrame) -> DataFrame:
    """Current invoices as JSON objects; nulls stay as null keys."""
    cur = latest_by_key(invoices)
    doc = F.to_json(F.struct(*[F.col(c) for c in INVOICE_JSON_FIELDS]), {"ignoreNullFields": "false"})
    return cur.select("id", doc.alias("json"))


def usage_flush_records(events: DataFrame, periods: DataFrame, customer_rows: DataFrame,
                        flush: str = "hourly") -> DataFrame:
    """Usage records per customer, metric and hour or day of event time inside each
    period, stamped with the bucket's last second: the hourly and daily flush modes."""
    from ..functions.numeric import exact_sum
    from ..functions.timefns import floor_to
    from .usage import events_in_periods

    unit = {"hourly": 3_600_000_000, "daily": 86_400_000_000}[flush]
    paired = events_in_periods(events.select("customer_id", "metric", "quantity", "timestamp"), periods)
    buckets = paired.withColumn("_bucket", floor_to(F.col("timestamp"), unit))
    agg = buckets.groupBy("subscription_id", "customer_id", "metric", "_bucket").agg(
        exact_sum(F.col("quantity")).alias("quantity"))
    cust = latest_by_key(customer_rows).select(F.col("id").alias("_cid"), "stripe_customer_id")
    j = agg.join(cust, F.col("customer_id") == F.col("_cid"), "left")
    stamp = F.floor((F.col("_bucket") + F.lit(unit)) / F.lit(1_000_000)).cast("bigint") - F.lit(1)
    return j.select("subscription_id", "stripe_customer_id", "metric",
                    plain_decimal(F.col("quantity")).alias("value"), stamp.alias("timestamp"))
