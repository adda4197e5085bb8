"""Usage jobs: aggregations per active subscription period, live pricing by model,
late usage and gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum
from ..operators import usage as U
from ..operators.changelog import existing_ids, latest_by_key
from ..operators.pricing import lines_for_periods, price_lines
from .base import ADMITTED_EVENTS_SQL, admitted_events, events_of_periods, store

_KEYS = ["subscription_id", "customer_id", "metric"]


def _usage(spark: SparkSession, root: str, key: str = "key") -> DataFrame:
    s = store(spark, root)
    periods = U.active_periods(s.subscription_rows)
    return U.period_usage(events_of_periods(s, periods), periods, key)


def usage_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of events per active subscription period and metric."""
    return _usage(spark, root).select(*_KEYS, F.col("events").alias("value"))


def usage_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest single quantity per active subscription period and metric."""
    return _usage(spark, root).select(*_KEYS, F.col("max_quantity").alias("value"))


def usage_unique_count(spark: SparkSession, root: str, key: str = "key") -> DataFrame:
    """Exact distinct values of one property per active subscription period and metric."""
    return _usage(spark, root, key).select(*_KEYS, F.col("unique_values").alias("value"))


def usage_by_declared(spark: SparkSession, root: str) -> DataFrame:
    """Usage under each metric's declared aggregation."""
    s = store(spark, root)
    periods = U.active_periods(s.subscription_rows)
    u = U.usage_by_declared(events_of_periods(s, periods), periods, s.meters)
    return u.select(*_KEYS, "aggregation", "value")


def current_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per active subscription of an existing customer and active metric: declared value
    (0 without events) and the latest event time."""
    s = store(spark, root)
    periods = U.active_periods(s.subscription_rows).join(
        existing_ids(s.customer_rows).withColumnRenamed("id", "_cid"), F.col("customer_id") == F.col("_cid"),
        "left_semi")
    usage = U.usage_by_declared(events_of_periods(s, periods), periods, s.meters).select(
        F.col("subscription_id").alias("_us"), F.col("metric").alias("_um"), "value", "last_timestamp")
    metrics = latest_by_key(s.meters).where(F.col("status") == "active").select(
        F.col("id").alias("metric"), "aggregation")
    cells = periods.crossJoin(metrics)
    j = cells.join(usage, (F.col("subscription_id") == F.col("_us")) & (F.col("metric") == F.col("_um")), "left")
    return j.select("customer_id", "subscription_id", "period_start", "period_end", "metric", "aggregation",
                    F.coalesce("value", F.lit(0.0)).alias("value"), F.col("last_timestamp").alias("updated_at"))


def usage_gauge(spark: SparkSession, root: str, metric: str = "disk_gib") -> DataFrame:
    """Time-weighted average level of a gauge metric over each active period."""
    s = store(spark, root)
    g = U.gauge_average(admitted_events(s), U.active_periods(s.subscription_rows), metric)
    return g.select("subscription_id", "customer_id", "readings", "value")


def _live_lines(spark: SparkSession, root: str) -> DataFrame:
    s = store(spark, root)
    periods = U.active_periods(s.subscription_rows)
    usage = U.usage_sum(events_of_periods(s, periods), periods)
    return price_lines(periods, usage, s.plans, s.charges, s.tiers)


def price_flat(spark: SparkSession, root: str) -> DataFrame:
    """Flat charges of active subscriptions' current periods. Usage never matters, so no events are read."""
    s = store(spark, root)
    flat = s.charges.dropDuplicates(["id"]).where(F.col("model") == "flat").withColumn("tiers", F.lit(None))
    return lines_for_periods(U.active_periods(s.subscription_rows), s.plans, flat).select(
        "subscription_id", "charge_id", F.col("flat_amount").alias("amount_cents"))


def price_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per-unit charges of active subscriptions' current periods."""
    return _live_lines(spark, root).where(F.col("model") == "per_unit").select(
        "subscription_id", "charge_id", "quantity", "amount_cents")


def price_package(spark: SparkSession, root: str) -> DataFrame:
    """Package charges of active subscriptions' current periods."""
    return _live_lines(spark, root).where(F.col("model") == "package").select(
        "subscription_id", "charge_id", "quantity", "packages", "amount_cents")


def price_hybrid(spark: SparkSession, root: str) -> DataFrame:
    """Hybrid charges of active subscriptions' current periods."""
    return _live_lines(spark, root).where(F.col("model") == "hybrid").select(
        "subscription_id", "charge_id", "quantity", "amount_cents")


def price_tiered(spark: SparkSession, root: str) -> DataFrame:
    """Graduated-tier charges of active subscriptions' current periods."""
    return _live_lines(spark, root).where(F.col("model") == "tiered").select(
        "subscription_id", "charge_id", "quantity", F.col("tiers_used").cast("int").alias("tiers_used"),
        "amount_cents")


def unbilled_late_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage that arrived after its period's completed run: never charged."""
    s = store(spark, root)
    runs = (s.billing_runs.where(F.col("status") == "completed").dropDuplicates(["id"])
            .select("subscription_id", F.col("customer_id").alias("_rc"), "period_start", "period_end",
                    "completed_at"))
    e = admitted_events(s).select("customer_id", "metric", "quantity", "timestamp", "received_at")
    cond = ((F.col("customer_id") == F.col("_rc")) & (F.col("timestamp") >= F.col("period_start"))
            & (F.col("timestamp") < F.col("period_end"))
            & (F.unix_micros(F.col("received_at")) > F.col("completed_at")))
    j = e.join(runs, cond)
    return j.groupBy("subscription_id", "customer_id", "period_start", "period_end", "metric").agg(
        F.count(F.lit(1)).alias("events"), exact_sum(F.col("quantity")).alias("quantity"),
        F.max("received_at").alias("last_received_at"))


# Reference SQL (DuckDB) for revenue leakage from usage that arrived after billing.
UNBILLED_LATE_USAGE_SQL = ADMITTED_EVENTS_SQL + """
SELECT r.subscription_id, r.customer_id, r.period_start, r.period_end, a.metric, COUNT(*) AS events,
       CAST(SUM(CAST(a.quantity AS DECIMAL(28,6))) AS DOUBLE) AS quantity, MAX(a.received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM billing_runs WHERE status = 'completed') r
JOIN admitted a ON a.customer_id = r.customer_id AND a."timestamp" >= r.period_start
 AND a."timestamp" < r.period_end AND epoch_us(a.received_at) > r.completed_at
GROUP BY 1, 2, 3, 4, 5
"""
