"""Receivables: unpaid invoices, invoices priced again, and costs under other plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import MICROS_PER_DAY, MONTHLY_MICROS
from ..functions.numeric import whole_sum
from ..functions.timefns import utc_date
from .changelog import existing_ids, latest_by_key
from .pricing import price_lines
from .usage import usage_sum


def receivables_by_customer(invoices: DataFrame, feed: DataFrame, as_of: int, terms: int = MONTHLY_MICROS) -> DataFrame:
    """Open ``invoices`` (current versions) without a payment by ``as_of``, per customer and currency.

    An invoice is due ``terms`` microseconds after it was created. ``failed`` counts the
    invoices for which a collection failed. Invoices never sent to the provider stay unpaid.
    """
    seen = (feed.where((F.unix_micros("created_at") <= as_of) & (F.col("object_id") != ""))
            .groupBy(F.col("object_id").alias("_object"))
            .agg(F.max(F.col("kind") == "invoice_paid").alias("_paid"),
                 F.max(F.col("kind") == "payment_failed").alias("_failed")))
    unpaid = (invoices.where((F.col("status") == "open") & (F.col("created_at") <= as_of))
              .join(seen, F.col("stripe_invoice_id") == F.col("_object"), "left")
              .where(~F.coalesce("_paid", F.lit(False))))
    due = F.col("created_at") + terms
    return unpaid.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount_cents").alias("owed_cents"),
        F.sum(F.when(due < as_of, F.col("amount_cents")).otherwise(0)).alias("overdue_cents"),
        F.min(due).alias("oldest_due_at"), F.count_if("_failed").alias("failed"))


def audit_invoices(invoices: DataFrame, billing_runs: DataFrame, events: DataFrame, plans: DataFrame,
                   charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """Price the period of every invoice again and compare.

    Only events received by the invoice's creation count, as later ones could not be
    billed. ``result`` is match, differs, or unknown_plan where no plan can be found.
    """
    runs = billing_runs.dropDuplicates(["id"]).select(F.col("id").alias("_run"), "plan_id")
    known = existing_ids(plans).select(F.col("id").alias("_plan"))
    billed = (invoices.join(runs, F.col("billing_run_id") == F.col("_run"), "left")
              .join(known, F.col("plan_id") == F.col("_plan"), "left"))
    # Each invoice is metered as a period of its own, named by the invoice.
    periods = billed.select(F.col("id").alias("subscription_id"), "customer_id", "plan_id", "period_start",
                            "period_end", F.col("created_at").alias("known_by"))
    usage = usage_sum(events, periods, known_by="known_by")
    totals = (price_lines(periods, usage, plans, charges, tiers).groupBy(F.col("subscription_id").alias("_invoice"))
              .agg(whole_sum(F.col("amount_cents")).alias("_total")))
    expected = F.when(F.col("_plan").isNotNull(), F.when(F.col("_invoice").isNull(), 0).otherwise(F.col("_total")))
    result = F.when(F.col("_plan").isNull(), "unknown_plan").when(F.col("amount_cents") == expected, "match").otherwise("differs")
    return billed.join(totals, F.col("id") == F.col("_invoice"), "left").select(
        F.col("id").alias("invoice_id"), "customer_id", "subscription_id", "plan_id", "currency",
        F.col("amount_cents").alias("billed_cents"), expected.alias("expected_cents"),
        (F.col("amount_cents") - expected).alias("difference_cents"), result.alias("result"))


def compare_plan_costs(periods: DataFrame, events: DataFrame, plans: DataFrame, charges: DataFrame,
                       tiers: DataFrame) -> DataFrame:
    """Cost of each period's usage under its own plan and every active plan of the same
    currency and interval. The usage is metered once, whatever the number of plans."""
    current = latest_by_key(plans).select("id", "currency", "interval", "status")
    own = current.select(F.col("id").alias("_own"), "currency", "interval")
    other = current.where(F.col("status") == "active").select(F.col("id").alias("_other"), "currency", "interval")
    choices = (own.join(other, ["currency", "interval"]).where(F.col("_own") != F.col("_other"))
               .select("_own", "_other", "currency")
               .unionByName(own.select("_own", F.col("_own").alias("_other"), "currency")))
    candidates = periods.join(choices, F.col("plan_id") == F.col("_own")).select(
        "subscription_id", "customer_id", F.col("_other").alias("plan_id"), "period_start", "period_end",
        (F.col("_own") == F.col("_other")).alias("is_own"), "currency")
    costs = (price_lines(candidates, usage_sum(events, periods), plans, charges, tiers)
             .groupBy(F.col("subscription_id").alias("_s"), F.col("plan_id").alias("_p"))
             .agg(whole_sum(F.col("amount_cents")).alias("_cost")))
    priced = candidates.join(costs, (F.col("subscription_id") == F.col("_s")) & (F.col("plan_id") == F.col("_p")), "left")
    priced = priced.withColumn("cost_cents", F.when(F.col("_s").isNull(), 0).otherwise(F.col("_cost")))
    own_cost = F.max(F.when(F.col("is_own"), F.col("cost_cents"))).over(Window.partitionBy("subscription_id"))
    return priced.select("subscription_id", "plan_id", "customer_id", "is_own", "currency", "cost_cents",
                         (F.col("cost_cents") - own_cost).alias("difference_cents"))


def recognize_revenue(invoices: DataFrame) -> DataFrame:
    """Revenue earned, invoiced and not yet invoiced, per currency and UTC month.

    Each of the current ``invoices`` is earned evenly over its period, to whole cents at every month's
    end; an empty period is earned in the month of its start. Months run without gaps from a
    currency's first period or invoice to its last."""
    month = lambda instant: F.trunc(utc_date(instant), "month")
    rows = invoices.select("currency", "amount_cents", "period_start", "period_end", "created_at")
    length = F.col("period_end") - F.col("period_start")
    last = F.greatest("period_end", "period_start")
    spread = rows.withColumn("month", F.explode(F.sequence(month(F.col("period_start")), month(last), F.expr("interval 1 month"))))

    def earned_by(instant: Column) -> Column:
        """The amount times the elapsed share, as an exact whole number rounded half away from zero."""
        wide = lambda c: c.cast("decimal(20,0)")
        doubled = wide(F.abs("amount_cents")) * wide(instant - F.col("period_start")) * 2 + wide(length)
        share = ((doubled - doubled % (wide(length) * 2)) / (wide(length) * 2)).cast("bigint")
        return (F.when(instant <= F.col("period_start"), F.lit(0)).when(instant >= F.col("period_end"), F.col("amount_cents"))
                .otherwise(F.signum("amount_cents").cast("bigint") * share))

    start = F.unix_date("month").cast("bigint") * MICROS_PER_DAY
    end = F.unix_date(F.add_months("month", 1)).cast("bigint") * MICROS_PER_DAY
    own = F.when(length <= 0, F.col("amount_cents")).otherwise(earned_by(end) - earned_by(start))
    earned = spread.groupBy("currency", "month").agg(F.sum(own).alias("earned_cents"))
    invoiced = rows.groupBy("currency", month(F.col("created_at")).alias("month")).agg(F.sum("amount_cents").alias("invoiced_cents"))
    span = rows.groupBy("currency").agg(
        F.min(F.least("period_start", "period_end", "created_at")).alias("first"), F.max(F.greatest("period_start", "period_end", "created_at")).alias("last"))
    months = span.select("currency", F.explode(F.sequence(month(F.col("first")), month(F.col("last")), F.expr("interval 1 month"))).alias("month"))
    by_month = (months.join(earned, ["currency", "month"], "left").join(invoiced, ["currency", "month"], "left")
                .na.fill(0, ["earned_cents", "invoiced_cents"]))
    so_far = Window.partitionBy("currency").orderBy("month")
    return by_month.withColumn("unbilled_cents", F.sum(F.col("earned_cents") - F.col("invoiced_cents")).over(so_far))
