"""Recurring periods: scheduled plan migrations, period rolling and recurring billing.

A subscription's current period is period 0. Each later period starts where the
previous one ends and lasts 30 days, or 365 days when the plan in force at its start
is annual (a missing plan counts as monthly). A plan change (``effective_at``) puts its
plan in force from then on, so a period's end depends on all periods before it: they are
built one after the other in a fold over each subscription. Their number is bounded by
elapsed time, not by data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ANNUAL_MICROS, MONTHLY_MICROS
from .changelog import latest_by_key


def migrate_plan(subscriptions: DataFrame, plans: DataFrame, from_plan: str, to_plan: str) -> DataFrame:
    """Active subscriptions of ``from_plan`` move to ``to_plan`` from their next period.
    Empty when ``to_plan`` is not active."""
    target = latest_by_key(plans).where((F.col("id") == to_plan) & (F.col("status") == "active")).select(
        F.col("id").alias("_to"))
    moving = subscriptions.where((F.col("status") == "active") & (F.col("plan_id") == from_plan))
    return moving.crossJoin(target).select(
        F.col("id").alias("subscription_id"), "customer_id", F.lit(from_plan).alias("from_plan"),
        F.col("_to").alias("plan_id"), F.col("current_period_end").alias("effective_at"))


def roll_periods(subscriptions: DataFrame, plans: DataFrame, changes: DataFrame, billing_runs: DataFrame,
                 as_of: int) -> DataFrame:
    """Periods of each active subscription whose start is before ``as_of``."""
    intervals = latest_by_key(plans).select(F.col("id").alias("_pid"), (F.col("interval") == "annual").alias("_annual"))

    def with_interval(rows: DataFrame) -> DataFrame:
        joined = rows.join(intervals, F.col("plan_id") == F.col("_pid"), "left")
        return joined.withColumn("_annual", F.coalesce("_annual", F.lit(False))).drop("_pid")

    ch = with_interval(changes).groupBy(F.col("subscription_id").alias("_cs")).agg(F.sort_array(F.collect_set(F.struct(
        F.col("effective_at").alias("at"), F.col("plan_id").alias("plan"), F.col("_annual").alias("annual")))).alias("_changes"))
    subs = with_interval(subscriptions.where((F.col("status") == "active") & (F.col("current_period_start") < as_of)))
    subs = subs.join(ch, F.col("id") == F.col("_cs"), "left")

    def plan_at(instant: Column) -> Column:
        """The plan of the latest change in force, else the subscription's own."""
        past = F.filter("_changes", lambda c: c["at"] <= instant)
        own = F.struct(F.lit(None).cast("bigint").alias("at"), F.col("plan_id").alias("plan"), F.col("_annual").alias("annual"))
        return F.coalesce(F.try_element_at(past, F.lit(-1)), own)

    def period(start: Column, end: Column, plan: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), plan.alias("plan"))

    def following(periods: Column, _: Column) -> Column:
        """``periods`` and the next one, unless that starts at ``as_of`` or later."""
        start = F.element_at(periods, -1)["end"]
        plan = plan_at(start)
        length = F.when(plan["annual"], F.lit(ANNUAL_MICROS)).otherwise(F.lit(MONTHLY_MICROS))
        return F.when(start < as_of, F.concat(periods, F.array(period(start, start + length, plan["plan"])))).otherwise(periods)

    first = period(F.col("current_period_start"), F.col("current_period_end"), plan_at(F.col("current_period_start"))["plan"])
    most = F.greatest(F.ceil((F.lit(as_of) - F.col("current_period_end")) / MONTHLY_MICROS), F.lit(0))
    steps = F.slice(F.sequence(F.lit(0), most), 2, most.cast("int"))
    listed = F.aggregate(steps, F.array(first).cast("array<struct<start: bigint, end: bigint, plan: string>>"), following)
    rows = subs.select("id", "customer_id", F.posexplode(listed).alias("period_index", "_period"))
    periods = rows.select(F.col("id").alias("subscription_id"), "customer_id", "period_index",
                          F.col("_period.start").alias("period_start"), F.col("_period.end").alias("period_end"),
                          F.col("_period.plan").alias("plan_id"))
    done = (billing_runs.where(F.col("status") == "completed")
            .select(F.col("subscription_id").alias("_bs"), F.col("period_start").alias("_bp")).distinct())
    out = periods.join(done, (F.col("subscription_id") == F.col("_bs")) & (F.col("period_start") == F.col("_bp")),
                       "left")
    return out.select("subscription_id", "customer_id", "period_index", "period_start", "period_end", "plan_id",
                      (F.col("period_end") <= F.lit(as_of)).alias("closed"), F.col("_bs").isNotNull().alias("billed"))
