"""Subscription lifecycle jobs: plan migration, period rolling, recurring billing,
payment-provider sync and the billing change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import billing as B
from ..operators import payments as PAY
from ..operators import periods as PER
from ..operators.changelog import latest_by_key
from ..sources.tables import Store
from .base import AS_OF, admitted_events, current_subscriptions, store

FROM_PLAN = "legacy_2023_monthly"
TO_PLAN = "granite_monthly"


def migrate_plan(spark: SparkSession, root: str, from_plan: str = FROM_PLAN, to_plan: str = TO_PLAN) -> DataFrame:
    """Scheduled moves of active subscriptions to another active plan from their next period."""
    s = store(spark, root)
    return PER.migrate_plan(current_subscriptions(s), s.plans, from_plan, to_plan)


def roll_periods(spark: SparkSession, root: str, as_of: int = AS_OF, from_plan: str = FROM_PLAN,
                 to_plan: str = TO_PLAN) -> DataFrame:
    """Successive periods of each active subscription up to ``as_of`` with the plan in force."""
    s = store(spark, root)
    subs = current_subscriptions(s)
    changes = PER.migrate_plan(subs, s.plans, from_plan, to_plan)
    return PER.roll_periods(subs, s.plans, changes, s.billing_runs, as_of).drop("customer_id")


def bill_recurring_periods(spark: SparkSession, root: str, as_of: int = AS_OF, from_plan: str = FROM_PLAN,
                           to_plan: str = TO_PLAN) -> DataFrame:
    """Invoices for every closed, never-run period since each active subscription's
    current period, priced under the plan in force at the period's start; with the
    subscription's advanced current period (the first period not yet closed)."""
    s = store(spark, root)
    subs = current_subscriptions(s)
    changes = PER.migrate_plan(subs, s.plans, from_plan, to_plan)
    bp, advanced = recurring_pass(s, admitted_events(s, end=as_of), subs, changes, s.billing_runs, as_of)
    return bp.invoices.join(advanced.drop("next_plan_id"), "subscription_id", "left")


def recurring_pass(s: Store, events: DataFrame, subscriptions: DataFrame, changes: DataFrame, runs: DataFrame,
                   as_of: int, store_lines: bool = False) -> tuple[B.BillingPass, DataFrame]:
    """Bill the closed periods of ``subscriptions`` that have no run, under the plan in force.

    Also returns each active subscription's first period still open at ``as_of``:
    subscription_id, next_period_start, next_period_end, next_plan_id."""
    # One microsecond more lists a period that starts exactly at as_of, the next of one that ends there.
    rolled = PER.roll_periods(subscriptions, s.plans, changes, runs, as_of + 1)
    closed = F.col("period_end") <= as_of
    bp = B.build_pass(B.unbilled_periods(rolled.where(closed).select(*B.PERIOD_COLUMNS), runs), events,
                      s.customer_rows, s.plans, s.charges, s.tiers, as_of, store_lines=store_lines)
    first = F.min_by(F.struct("period_start", "period_end", "plan_id"), "period_start").alias("_next")
    advanced = rolled.where(~closed).groupBy("subscription_id").agg(first).select(
        "subscription_id", F.col("_next.period_start").alias("next_period_start"),
        F.col("_next.period_end").alias("next_period_end"), F.col("_next.plan_id").alias("next_plan_id"))
    return bp, advanced


def apply_payment_events(spark: SparkSession, root: str) -> DataFrame:
    """Invoice and subscription state after the payment provider's notifications."""
    s = store(spark, root)
    return PAY.apply_payment_events(s.payment_feed, latest_by_key(s.invoices), current_subscriptions(s), s.plans)


def billing_change_feed(spark: SparkSession, root: str, after_seq: int = 0, until_seq: int | None = None,
                        created_at: int = AS_OF) -> DataFrame:
    """Notifications for what changed in the billing tables after one point of their logs
    and until another (default: everything so far), created at ``created_at``."""
    s = store(spark, root)

    def snapshot(until: int | None) -> dict[str, DataFrame]:
        upto = F.lit(True) if until is None else F.col("seq") <= until
        return {"invoices": latest_by_key(s.invoices.where(upto)),
                "subscriptions": latest_by_key(s.subscription_rows.where(upto)),
                "billing_runs": s.billing_runs.where(upto).dropDuplicates(["id"])}

    return PAY.change_feed(snapshot(after_seq), snapshot(until_seq), created_at)
