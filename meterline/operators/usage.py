"""Metering: usage of each subscription period, by metric.

A period is half-open, ``start <= timestamp < end``, and matched to events on the
exact customer id. Events carry no subscription id, so two subscriptions of one
customer each count the same events.

Usage is grouped by subscription, not by customer: the join on customer id then feeds an
aggregation that has to shuffle anyway, so adaptive execution may split the partition of a
customer who sends a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MICROS_PER_DAY
from ..functions import jsonfns
from ..functions.numeric import exact_sum
from .changelog import latest_by_key

AGGREGATIONS = ("sum", "count", "max", "unique_count")


def active_periods(subscription_rows: DataFrame) -> DataFrame:
    """Current period of every active subscription: subscription_id, customer_id,
    plan_id, period_start, period_end."""
    current = latest_by_key(subscription_rows).where(F.col("status") == "active")
    return current.select(
        F.col("id").alias("subscription_id"), "customer_id", "plan_id",
        F.col("current_period_start").alias("period_start"),
        F.col("current_period_end").alias("period_end"))


def events_in_periods(events: DataFrame, periods: DataFrame, how: str = "inner") -> DataFrame:
    """Pair events with every period of their customer that contains their timestamp.

    ``periods`` needs customer_id, period_start and period_end; ``how='right'`` keeps
    periods without events. The customer id stays an equi-join key, so the range
    test is a residual filter and never a nested loop over all pairs.
    """
    p = periods.withColumnRenamed("customer_id", "_p_customer")
    cond = ((F.col("customer_id") == F.col("_p_customer"))
            & (F.col("timestamp") >= F.col("period_start"))
            & (F.col("timestamp") < F.col("period_end")))
    joined = events.join(p, cond, how)
    if how in ("right", "full"):
        joined = joined.withColumn("customer_id", F.coalesce("customer_id", "_p_customer"))
    return joined.drop("_p_customer")


def day_of(instant: Column) -> Column:
    """The UTC day of an instant in Unix microseconds, as days since 1970."""
    return F.floor(instant / F.lit(MICROS_PER_DAY))


def per_day(periods: DataFrame, start: str, end: str) -> DataFrame:
    """One row, with its ``_pday``, for each UTC day that a period touches.

    Joined on customer and day, a customer who sends most events is spread over as many tasks
    as there are days; joined on the customer alone, all of them would meet in one.

    The rows are for a sort-merge join: Spark takes them for as small as the periods and would
    otherwise broadcast them, though there are 30 to 365 times as many."""
    days = F.sequence(day_of(F.col(start)), day_of(F.col(end) - 1))
    return periods.where(F.col(start) < F.col(end)).withColumn("_pday", F.explode(days)).hint("merge")


def property_value(properties: Column, key: str) -> Column:
    """Top-level member ``key`` of the properties object as a typed text key, so that the
    number 7 and the string "7" stay different; null when missing, JSON null, or the
    properties are not an object."""
    v = jsonfns.member(jsonfns.parse(properties), key)
    return F.when(v.isNotNull() & ~jsonfns.is_json_null(v),
                  F.concat(jsonfns.json_type(v), F.lit(":"), F.to_json(v)))


def _per_period(paired: DataFrame, periods: DataFrame, agg: list[Column]) -> DataFrame:
    """Aggregate per period and metric; what a subscription's period determines is carried along."""
    if "subscription_id" not in periods.columns:
        return paired.groupBy(*periods.columns, "metric").agg(*agg)
    keys = ["subscription_id", "period_start", "period_end"]
    carried = [c for c in periods.columns if c not in keys]
    out = paired.groupBy(*keys, "metric").agg(*[F.any_value(c).alias(c) for c in carried], *agg)
    return out.select(*periods.columns, "metric", *out.columns[len(keys) + 1 + len(carried):])


def period_usage(events: DataFrame, periods: DataFrame, unique_key: str = "key") -> DataFrame:
    """Every aggregation of every (period, metric) with at least one event, in one pass.

    Columns: the period columns, metric, quantity (exact sum as double), events,
    max_quantity, unique_values (exact distinct count of property ``unique_key``),
    last_timestamp.
    """
    paired = events_in_periods(events.select("customer_id", "metric", "quantity", "timestamp", "properties"),
                               periods)
    agg = [
        exact_sum(F.col("quantity")).alias("quantity"),
        F.count(F.lit(1)).alias("events"),
        F.max("quantity").alias("max_quantity"),
        F.max("timestamp").alias("last_timestamp"),
    ]
    if unique_key is not None:
        paired = paired.withColumn("_uval", property_value(F.col("properties"), unique_key))
        agg.append(F.count_distinct("_uval").alias("unique_values"))
    return _per_period(paired, periods, agg)


def usage_sum(events: DataFrame, periods: DataFrame, known_by: str | None = None) -> DataFrame:
    """Total quantity (exact) and event count per period and metric.

    ``known_by`` names a period column (Unix microseconds); events received later don't count."""
    received = ["received_at"] if known_by else []
    paired = events_in_periods(events.select("customer_id", "metric", "quantity", "timestamp", *received), periods)
    if known_by:
        paired = paired.where(F.unix_micros("received_at") <= F.col(known_by))
    return _per_period(paired, periods, [
        exact_sum(F.col("quantity")).alias("quantity"), F.count(F.lit(1)).alias("events")])


def declared_value(aggregation: Column) -> Column:
    """Pick the value of the metric's declared aggregation from a ``period_usage`` row."""
    return (F.when(aggregation == "sum", F.col("quantity"))
            .when(aggregation == "count", F.col("events").cast("double"))
            .when(aggregation == "max", F.col("max_quantity"))
            .when(aggregation == "unique_count", F.col("unique_values").cast("double")))


def usage_by_declared(events: DataFrame, periods: DataFrame, meters: DataFrame,
                      unique_key: str = "key") -> DataFrame:
    """Usage per period and metric under the aggregation the metric declares."""
    usage = period_usage(events, periods, unique_key)
    declared = latest_by_key(meters).select(F.col("id").alias("_metric"), "aggregation")
    joined = usage.join(declared, F.col("metric") == F.col("_metric"), "left")
    return joined.withColumn("value", declared_value(F.col("aggregation"))).drop("_metric")


def gauge_average(events: DataFrame, periods: DataFrame, metric: str) -> DataFrame:
    """Time-weighted average level of a gauge metric over each period.

    A reading holds from its timestamp until the next reading of the customer (ties
    ordered by id), for ever for the last. Before the first reading in the period the
    level is that of the last earlier reading, or 0. Result per period whose customer
    has a reading before the period end: readings (in the period) and value (integral
    of the level over the period divided by the period length).
    """
    from pyspark.sql import Window

    readings = (events.where(F.col("metric") == metric).select("id", "customer_id", "timestamp", "quantity")
                .withColumn("_day", day_of(F.col("timestamp"))))
    # The next reading is found inside (customer, day) windows, so a customer with many
    # readings is split by day; the last reading of a day takes the first reading of
    # the customer's next day with readings, found over one row per (customer, day).
    in_day = Window.partitionBy("customer_id", "_day").orderBy("timestamp", "id")
    days = readings.groupBy(F.col("customer_id").alias("_dc"), F.col("_day").alias("_d")).agg(
        F.min("timestamp").alias("_first"))
    next_day = days.withColumn("_next_day_first", F.lead("_first").over(Window.partitionBy("_dc").orderBy("_d")))
    spans = readings.withColumn("_next", F.lead("timestamp").over(in_day))
    # A span inside one day meets the periods of that day; the last reading of a day, one per
    # customer and day, is held across days and meets all periods of the customer.
    held = (spans.where(F.col("_next").isNull()).drop("_next")
            .join(next_day, (F.col("customer_id") == F.col("_dc")) & (F.col("_day") == F.col("_d")), "left")
            .withColumnRenamed("_next_day_first", "_next").drop("_dc", "_d", "_first"))
    p = periods.withColumnRenamed("customer_id", "_p_customer")
    # A reading contributes to a period when its span [timestamp, next) overlaps the period.
    overlaps = ((F.col("customer_id") == F.col("_p_customer")) & (F.col("timestamp") < F.col("period_end"))
                & ((F.col("timestamp") >= F.col("period_start")) | F.col("_next").isNull() | (F.col("_next") > F.col("period_start"))))
    in_one_day = spans.where(F.col("_next").isNotNull()).join(
        per_day(p, "period_start", "period_end"), overlaps & (F.col("_day") == F.col("_pday"))).drop("_pday")
    paired = in_one_day.unionByName(held.join(p, overlaps))
    lo = F.greatest(F.col("timestamp"), F.col("period_start"))
    hi = F.least(F.coalesce(F.col("_next"), F.col("period_end")), F.col("period_end"))
    weighted = F.col("quantity").cast("double") * F.greatest(hi - lo, F.lit(0)).cast("double")
    in_period = (F.col("timestamp") >= F.col("period_start")).cast("bigint")
    out = paired.groupBy(*p.columns).agg(F.sum(in_period).alias("readings"), F.sum(weighted).alias("_area"))
    length = (F.col("period_end") - F.col("period_start")).cast("double")
    return (out.withColumn("value", F.col("_area") / length)
            .withColumnRenamed("_p_customer", "customer_id").drop("_area"))
