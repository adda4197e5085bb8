"""Invoicing: choose due, unbilled periods; meter, price and total them; build
invoices, line items, the run log and the pass summary.

One billing pass is a handful of DataFrame joins and aggregations over all
subscriptions at once, with a single scan of the events. A period is due when
its subscription is active and its period has ended by ``as_of``; it is
unbilled while no run row (of any status) names its subscription and period
start. A subscription whose plan, then customer, is missing fails alone: it
gets a pending run row and an error, no invoice.

Ids are hashes of (tenant, subscription, period start, role), so a rerun after a
crash writes the same ids, which the change-log reader collapses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_TENANT
from ..functions.ids import stable_id
from ..functions.numeric import whole_sum
from .changelog import existing_ids, latest_by_key
from .pricing import price_lines
from .usage import usage_by_declared, usage_sum

PERIOD_COLUMNS = ["subscription_id", "customer_id", "plan_id", "period_start", "period_end"]


def due_subscriptions(subscription_rows: DataFrame, as_of: int, grace: int = 0,
                      include_cancelled: bool = False) -> DataFrame:
    """Active current subscriptions whose period ended by ``as_of - grace`` (an end equal to it is due)."""
    current = latest_by_key(subscription_rows)
    statuses = ["active", "cancelled"] if include_cancelled else ["active"]
    due = current.where(F.col("status").isin(*statuses) & (F.col("current_period_end") <= F.lit(as_of - grace)))
    return due.select(F.col("id").alias("subscription_id"), "customer_id", "plan_id",
                      F.col("current_period_start").alias("period_start"),
                      F.col("current_period_end").alias("period_end"))


def unbilled_periods(due: DataFrame, billing_runs: DataFrame, completed_only: bool = False) -> DataFrame:
    """Due periods with no run row for their subscription and period start.

    By default a run row of any status blocks the period; ``completed_only`` lets a
    stuck pending run be retried.
    """
    runs = billing_runs.where(F.col("status") == "completed") if completed_only else billing_runs
    keys = runs.select(F.col("subscription_id").alias("_rs"), F.col("period_start").alias("_rp")).distinct()
    cond = (F.col("subscription_id") == F.col("_rs")) & (F.col("period_start") == F.col("_rp"))
    return due.join(keys, cond, "left_anti")


def classify_periods(periods: DataFrame, plans: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Add ``error``: plan not found, else customer not found, else null."""
    plan_ids = existing_ids(plans).select(F.col("id").alias("_pid"), F.lit(True).alias("_plan_ok"))
    cust_ids = existing_ids(customer_rows).select(F.col("id").alias("_cid"), F.lit(True).alias("_cust_ok"))
    out = (periods.join(plan_ids, F.col("plan_id") == F.col("_pid"), "left")
           .join(cust_ids, F.col("customer_id") == F.col("_cid"), "left"))
    error = (F.when(F.col("_plan_ok").isNull(),
                    F.format_string("sub %s: plan '%s' not found", F.col("subscription_id"), F.col("plan_id")))
             .when(F.col("_cust_ok").isNull(),
                   F.format_string("sub %s: customer '%s' not found", F.col("subscription_id"),
                                   F.col("customer_id"))))
    return (out.withColumn("error", error).withColumn("plan_ok", F.col("_plan_ok").isNotNull())
            .drop("_pid", "_plan_ok", "_cid", "_cust_ok"))


@dataclass
class BillingPass:
    """All outputs of one billing pass, as lazy DataFrames."""

    periods: DataFrame      # unbilled periods with their ``error`` (null when billable)
    lines: DataFrame        # priced lines of every unbilled period with an existing plan
    invoices: DataFrame     # one open invoice per billable period
    line_items: DataFrame   # the lines of invoiced periods
    run_log: DataFrame      # pending row per attempted period, completed row per invoice
    summary: DataFrame      # processed, skipped, errors


def invoice_id(tenant: str) -> F.Column:
    """Stable id of the invoice of a period."""
    return stable_id(F.lit(tenant), F.col("subscription_id"), F.col("period_start"), F.lit("invoice"))


def run_id(tenant: str, role: str) -> F.Column:
    """Stable id of the pending or completed run row of a period."""
    return stable_id(F.lit(tenant), F.col("subscription_id"), F.col("period_start"), F.lit(f"run:{role}"))


def build_pass(periods: DataFrame, events: DataFrame, customer_rows: DataFrame, plans: DataFrame,
               charges: DataFrame, tiers: DataFrame, as_of: int, skipped: DataFrame | None = None,
               tenant: str = DEFAULT_TENANT, aggregation: str = "sum",
               meters: DataFrame | None = None, store_lines: bool = False) -> BillingPass:
    """Meter, price and invoice ``periods`` (PERIOD_COLUMNS), none of which is billed yet.

    ``skipped`` is a one-row DataFrame with the count of active subscriptions left out
    (not due, or already run); it only feeds the summary. ``aggregation="sum"`` prices
    the quantity total of every metric; ``"declared"`` prices each metric's declared
    aggregation (sum, count, max or unique count of property ``key``) and needs ``meters``.
    ``store_lines`` checkpoints the priced lines, so that several outputs meter once.
    A period with usage out of range fails alone, like one without a plan.
    """
    periods = classify_periods(periods.select(*PERIOD_COLUMNS), plans, customer_rows)
    if aggregation == "sum":
        usage = usage_sum(events, periods.select(*PERIOD_COLUMNS))
    elif aggregation == "declared" and meters is not None:
        usage = usage_by_declared(events, periods.select(*PERIOD_COLUMNS), meters).withColumn(
            "quantity", F.col("value"))
    else:
        raise ValueError("aggregation is 'sum', or 'declared' with meters")
    lines = price_lines(periods.where(F.col("plan_ok")).select(*PERIOD_COLUMNS), usage, plans, charges, tiers)
    if store_lines:
        lines = lines.checkpoint()
    totals = lines.groupBy(F.col("subscription_id").alias("_ls"), F.col("period_start").alias("_lp")).agg(
        whole_sum(F.col("amount_cents")).alias("amount_cents"), F.count(F.lit(1)).alias("lines"))
    found = periods.where(F.col("error").isNull()).select(*PERIOD_COLUMNS)
    unpriced = totals.where(F.col("amount_cents").isNull()).select(F.col("_ls").alias("_fs"), F.col("_lp").alias("_fp"))
    periods = periods.join(unpriced, (F.col("subscription_id") == F.col("_fs")) & (F.col("period_start") == F.col("_fp")), "left")
    periods = periods.withColumn("error", F.coalesce("error", F.when(
        F.col("_fs").isNotNull(), F.format_string("sub %s: usage out of range", F.col("subscription_id"))))).drop("_fs", "_fp")
    billable = periods.where(F.col("error").isNull()).select(*PERIOD_COLUMNS)
    currency = latest_by_key(plans).select(F.col("id").alias("_pid"), "currency")
    invoices = (found.join(totals, (F.col("subscription_id") == F.col("_ls"))
                              & (F.col("period_start") == F.col("_lp")), "left")
                .where(F.col("_ls").isNull() | F.col("amount_cents").isNotNull())
                .join(currency, F.col("plan_id") == F.col("_pid"), "left")
                .select("subscription_id", "customer_id", "currency",
                        F.coalesce("amount_cents", F.lit(0)).cast("bigint").alias("amount_cents"),
                        "period_start", "period_end", F.lit("open").alias("status"),
                        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                        F.lit(as_of).cast("bigint").alias("created_at")))
    of_period = Window.partitionBy("subscription_id", "period_start")
    priced = lines.withColumn("_unpriced", F.max(F.col("amount_cents").isNull()).over(of_period)).where(~F.col("_unpriced"))
    line_items = priced.drop("_unpriced").join(
        found.select(F.col("subscription_id").alias("_bs"), F.col("period_start").alias("_bp")),
        (F.col("subscription_id") == F.col("_bs")) & (F.col("period_start") == F.col("_bp")), "left_semi")
    pending = periods.select(*PERIOD_COLUMNS, F.lit("pending").alias("status"),
                             F.lit(False).alias("has_invoice"), F.lit(as_of).cast("bigint").alias("created_at"),
                             F.lit(0).cast("bigint").alias("completed_at"))
    completed = billable.select(*PERIOD_COLUMNS, F.lit("completed").alias("status"),
                                F.lit(True).alias("has_invoice"), F.lit(as_of).cast("bigint").alias("created_at"),
                                F.lit(as_of).cast("bigint").alias("completed_at"))
    run_log = pending.unionByName(completed)
    counts = periods.agg(
        F.count_if(F.col("error").isNull()).alias("processed"),
        F.sort_array(F.collect_list("error")).alias("errors"))
    if skipped is None:
        skipped = counts.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("skipped"))
    summary = counts.crossJoin(skipped).select("processed", "skipped", "errors")
    return BillingPass(periods, lines, invoices, line_items, run_log, summary)


def skipped_count(subscription_rows: DataFrame, unbilled: DataFrame, as_of: int) -> DataFrame:
    """Active current subscriptions that this pass leaves out: not due, or already run."""
    current = latest_by_key(subscription_rows).where(F.col("status") == "active")
    n_active = current.agg(F.count(F.lit(1)).alias("_n"))
    n_unbilled = unbilled.agg(F.count(F.lit(1)).alias("_u"))
    return n_active.crossJoin(n_unbilled).select((F.col("_n") - F.col("_u")).alias("skipped"))


def plan_pass(events: DataFrame, subscription_rows: DataFrame, billing_runs: DataFrame,
              customer_rows: DataFrame, plans: DataFrame, charges: DataFrame, tiers: DataFrame,
              as_of: int, grace: int = 0, completed_only: bool = False,
              tenant: str = DEFAULT_TENANT, aggregation: str = "sum", meters: DataFrame | None = None,
              bill_cancelled: bool = False, store_lines: bool = False) -> BillingPass:
    """The scheduled pass at ``as_of``: due, unbilled periods of active subscriptions.

    ``grace`` delays due-ness so late events can still arrive; ``completed_only`` lets a
    stuck pending run be retried; ``bill_cancelled`` also bills cancelled subscriptions'
    closing period; ``aggregation`` and ``store_lines`` as in :func:`build_pass`."""
    due = due_subscriptions(subscription_rows, as_of, grace, include_cancelled=bill_cancelled)
    unbilled = unbilled_periods(due, billing_runs, completed_only)
    skipped = skipped_count(subscription_rows, unbilled.join(
        latest_by_key(subscription_rows).where(F.col("status") == "active").select(F.col("id").alias("_aid")),
        F.col("subscription_id") == F.col("_aid"), "left_semi"), as_of)
    return build_pass(unbilled, events, customer_rows, plans, charges, tiers, as_of, skipped, tenant,
                      aggregation, meters, store_lines)


def stored_rows(bp: BillingPass, as_of: int, tenant: str = DEFAULT_TENANT) -> dict[str, DataFrame]:
    """Rows to append for a pass, in the stored table schemas, with stable ids."""
    seq = F.lit(as_of).cast("bigint")
    inv = bp.invoices.select(
        invoice_id(tenant).alias("id"), F.lit(tenant).alias("tenant_id"), "customer_id", "subscription_id",
        run_id(tenant, "pending").alias("billing_run_id"), F.lit("").alias("stripe_invoice_id"),
        "status", "currency", "amount_cents", "period_start", "period_end", "created_at", seq.alias("seq"))
    items = bp.line_items.select(
        stable_id(invoice_id(tenant), F.col("charge_id")).alias("id"), F.lit(tenant).alias("tenant_id"),
        invoice_id(tenant).alias("invoice_id"), "subscription_id", "charge_id", "metric", "description",
        "quantity", "amount_cents", "model")
    runs = bp.run_log.select(
        F.when(F.col("status") == "pending", run_id(tenant, "pending")).otherwise(run_id(tenant, "completed"))
        .alias("id"),
        F.lit(tenant).alias("tenant_id"), "customer_id", "subscription_id", "plan_id", "period_start",
        "period_end", "status",
        F.when(F.col("has_invoice"), invoice_id(tenant)).otherwise(F.lit("")).alias("invoice_id"),
        "created_at", "completed_at",
        (seq + F.when(F.col("status") == "completed", F.lit(1)).otherwise(F.lit(0))).alias("seq"))
    return {"invoices": inv, "invoice_line_items": items, "billing_runs": runs}
