"""Billing jobs: due and unbilled periods, metering, pricing, invoices and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import work_dir
from ..operators import billing as B
from ..operators.usage import active_periods, usage_sum as _usage_sum
from ..sources.tables import Store
from .base import ADMITTED_EVENTS_SQL, AS_OF, admitted_events, events_of_periods, store


def billing_pass(spark: SparkSession, root: str, as_of: int = AS_OF) -> B.BillingPass:
    """All outputs of the scheduled pass at ``as_of``."""
    s = store(spark, root)
    return B.plan_pass(events_of_periods(s, unbilled_periods(spark, root, as_of)), s.subscription_rows, s.billing_runs, s.customer_rows,
                       s.plans, s.charges, s.tiers, as_of)


def due_subscriptions(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Active subscriptions whose current period has ended by ``as_of``."""
    return B.due_subscriptions(store(spark, root).subscription_rows, as_of)


def unbilled_periods(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Due periods that no billing run (of any status) has touched."""
    s = store(spark, root)
    return B.unbilled_periods(B.due_subscriptions(s.subscription_rows, as_of), s.billing_runs)


def usage_sum(spark: SparkSession, root: str) -> DataFrame:
    """Exact quantity total and event count per active subscription period and metric."""
    s = store(spark, root)
    periods = active_periods(s.subscription_rows)
    u = _usage_sum(events_of_periods(s, periods), periods)
    return u.select("subscription_id", "customer_id", "metric", "quantity", "events")


def price_charges(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """One priced line per charge of every unbilled period whose plan exists."""
    return billing_pass(spark, root, as_of).lines.select(
        "subscription_id", "charge_id", "customer_id", "plan_id", "metric", "model", "quantity", "amount_cents")


def build_invoices(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """One open invoice per unbilled period whose plan and customer exist."""
    return billing_pass(spark, root, as_of).invoices


def build_line_items(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Every priced line of every built invoice, with its description."""
    return billing_pass(spark, root, as_of).line_items.select(
        "subscription_id", "charge_id", "metric", "description", "quantity", "amount_cents", "model")


def build_run_log(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Pending row per attempted period, completed row per invoiced one."""
    return billing_pass(spark, root, as_of).run_log.select(
        "subscription_id", "status", "customer_id", "plan_id", "period_start", "period_end",
        "has_invoice", "created_at", "completed_at")


def billing_summary(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Processed and skipped counts and the sorted errors of one pass."""
    return billing_pass(spark, root, as_of).summary


def run_billing(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Invoices of the scheduled pass at ``as_of`` (the job form that appends its
    output is :func:`meterline.plans.jobs.run_billing_job`)."""
    return billing_pass(spark, root, as_of).invoices


def describe_lines(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Invoice description of every priced line."""
    return billing_pass(spark, root, as_of).lines.select("subscription_id", "charge_id", "model", "description")


def nest_invoices(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Invoices with their lines nested; flat lines show no metric or quantity."""
    bp = billing_pass(spark, root, as_of)
    item = F.struct(
        F.when(F.col("model") == "flat", F.lit(None).cast("string")).otherwise(F.col("metric")).alias("metric"),
        F.col("description"),
        F.when(F.col("model") == "flat", F.lit(None).cast("double")).otherwise(F.col("quantity")).alias("quantity"),
        F.col("amount_cents"), F.col("model"))
    nested = bp.line_items.groupBy(F.col("subscription_id").alias("_ns")).agg(F.collect_list(item).alias("line_items"))
    empty = F.array().cast("array<struct<metric:string,description:string,quantity:double,"
                           "amount_cents:bigint,model:string>>")
    return (bp.invoices.join(nested, F.col("subscription_id") == F.col("_ns"), "left")
            .select("subscription_id", "customer_id", "currency", "amount_cents", "period_start", "period_end",
                    "status", F.coalesce("line_items", empty).alias("line_items")))


def export_invoice_items(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Payment-provider outbox of the pass: items of non-zero lines and a finalize per invoice."""
    from ..operators.exports import invoice_items_outbox

    bp = billing_pass(spark, root, as_of)
    out = invoice_items_outbox(bp.invoices, bp.line_items, store(spark, root).customer_rows)
    return out.select("subscription_id", "kind", "charge_id", "stripe_customer_id", "currency", "amount_cents",
                      "description", "idempotency_key")


def export_meter_events(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Usage records per invoiced period and metric, stamped with the period's last second."""
    from ..operators.exports import meter_event_records

    s = store(spark, root)
    bp = billing_pass(spark, root, as_of)
    usage = _usage_sum(events_of_periods(s, unbilled_periods(spark, root, as_of)), bp.invoices.select(*B.PERIOD_COLUMNS[:2], "period_start", "period_end"))
    return meter_event_records(bp.invoices, usage, s.customer_rows)


def export_invoices_json(spark: SparkSession, root: str) -> DataFrame:
    """Current invoices as JSON objects with native JSON values."""
    from ..operators.exports import invoices_json

    return invoices_json(store(spark, root).invoices)


def bill_off_cycle(spark: SparkSession, root: str, period_start: int = 1_777_593_600_000_000,
                   period_end: int = AS_OF) -> DataFrame:
    """Outcome of billing every current customer for one requested period (see
    :func:`off_cycle_pass`)."""
    return off_cycle_pass(spark, root, period_start, period_end)[0]


def off_cycle_pass(spark: SparkSession, root: str, period_start: int, period_end: int,
                   written_runs: DataFrame | None = None) -> tuple[DataFrame, B.BillingPass]:
    """Bill every current customer's active subscriptions for one requested period.

    Requests are one per current customer; a bad period is rejected, a period with a
    run row (in ``written_runs`` too) is refused, a missing plan is an error, otherwise the
    period is priced.
    Returns the outcomes and the billing pass of the priced periods."""
    from ..operators.changelog import latest_by_key

    s = store(spark, root)
    reqs = latest_by_key(s.customer_rows).select(
        F.col("id").alias("customer_id"), F.lit(period_start).cast("bigint").alias("period_start"),
        F.lit(period_end).cast("bigint").alias("period_end"))
    subs = latest_by_key(s.subscription_rows).where(F.col("status") == "active").select(
        F.col("id").alias("subscription_id"), F.col("customer_id").alias("_sc"), "plan_id")
    invalid = F.col("period_start") >= F.col("period_end")
    j = reqs.join(subs, (F.col("customer_id") == F.col("_sc")) & ~invalid, "left").drop("_sc")  # a bad period: one row
    runs = s.billing_runs if written_runs is None else s.billing_runs.unionByName(written_runs)
    runs = runs.select(F.col("subscription_id").alias("_rs"), F.col("period_start").alias("_rp")).distinct()
    j = j.join(runs, (F.col("subscription_id") == F.col("_rs")) & (F.col("period_start") == F.col("_rp")), "left")
    code = (F.when(invalid, F.lit("invalid_period"))
            .when(F.col("subscription_id").isNull(), F.lit("no_active_subscription"))
            .when(F.col("_rs").isNotNull(), F.lit("billing_run_exists")))
    j = j.withColumn("code", code).drop("_rs", "_rp")
    billable = j.where(F.col("code").isNull()).select(*B.PERIOD_COLUMNS)
    bp = B.build_pass(billable, admitted_events(s, period_start, period_end), s.customer_rows, s.plans, s.charges, s.tiers, period_end)
    amounts = bp.invoices.select(F.col("subscription_id").alias("_is"), "amount_cents")
    out = j.join(amounts, F.col("subscription_id") == F.col("_is"), "left")
    status = (F.when(F.col("code").isNotNull(), F.lit("rejected")).when(F.col("_is").isNull(), F.lit("error"))
              .otherwise(F.lit("invoiced")))
    result = out.select(
        "customer_id", F.when(~invalid, F.col("subscription_id")).alias("subscription_id"), "period_start",
        "period_end", status.alias("status"), "code",
        F.when(status == "invoiced", F.col("amount_cents")).alias("amount_cents"))
    return result, bp


def retry_failed_runs(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Outcome of billing every period whose run failed halfway (see :func:`retry_pass`)."""
    s = store(spark, root)
    work_dir(spark)
    return retry_pass(s, s.billing_runs, s.invoices, as_of)[0].drop("invoice_id")


def retry_pass(s: Store, runs: DataFrame, invoices: DataFrame, as_of: int,
               store_lines: bool = False) -> tuple[DataFrame, B.BillingPass]:
    """Bill the periods that have run rows but no completed one, as their pending row says.

    A run that failed only after invoicing is ``invoiced_before`` and not billed again; a missing plan or
    customer, or usage out of range, is an ``error``. The outcomes carry ``invoice_id``, that of the
    earlier invoice; the billing pass holds the periods billed now."""
    from ..operators.reports import list_billing_runs

    earlier = invoices.groupBy(F.col("billing_run_id").alias("run_id")).agg(F.min("id").alias("invoice_id"))
    failed = list_billing_runs(runs).drop("status", "created_at").join(earlier, "run_id", "left").checkpoint()
    retried = failed.where(F.col("invoice_id").isNull())
    bp = B.build_pass(retried, events_of_periods(s, retried), s.customer_rows, s.plans, s.charges, s.tiers, as_of,
                      store_lines=store_lines)
    billed = bp.invoices.select("subscription_id", "period_start", "currency", "amount_cents", "lines")
    status = (F.when(F.col("invoice_id").isNotNull(), "invoiced_before").when(F.col("lines").isNull(), "error").otherwise("invoiced"))
    outcomes = failed.join(billed, ["subscription_id", "period_start"], "left").select(
        "subscription_id", "period_start", "period_end", "customer_id", "plan_id", "run_id", status.alias("status"), "currency",
        "amount_cents", "lines", "invoice_id")
    return outcomes, bp


# Reference SQL (DuckDB) for the usage of every active period.
USAGE_SUM_SQL = ADMITTED_EVENTS_SQL + """
SELECT s.id AS subscription_id, s.customer_id, a.metric,
       CAST(SUM(CAST(a.quantity AS DECIMAL(28,6))) AS DOUBLE) AS quantity, COUNT(*) AS events
FROM admitted a JOIN current_subscriptions s
  ON a.customer_id = s.customer_id AND a."timestamp" >= s.current_period_start
 AND a."timestamp" < s.current_period_end
WHERE s.status = 'active'
GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) for due subscriptions and unbilled periods at 2026-06-01 UTC.
DUE_SUBSCRIPTIONS_SQL = """
WITH cur AS (SELECT * FROM subscription_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id AS subscription_id, customer_id, plan_id, current_period_start AS period_start,
       current_period_end AS period_end
FROM cur WHERE status = 'active' AND current_period_end <= 1780272000000000
"""

UNBILLED_PERIODS_SQL = """
WITH cur AS (SELECT * FROM subscription_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id AS subscription_id, customer_id, plan_id, current_period_start AS period_start,
       current_period_end AS period_end
FROM cur c WHERE status = 'active' AND current_period_end <= 1780272000000000
  AND NOT EXISTS (SELECT 1 FROM billing_runs r WHERE r.subscription_id = c.id
                  AND r.period_start = c.current_period_start)
"""


def export_meter_events_hourly(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Hourly flush mode of the usage report: per invoiced period, metric and hour of event
    time, the usage as plain decimal text stamped with the hour's last second."""
    from ..operators.exports import usage_flush_records

    s = store(spark, root)
    bp = billing_pass(spark, root, as_of)
    periods = bp.invoices.select(*B.PERIOD_COLUMNS[:2], "period_start", "period_end")
    return usage_flush_records(events_of_periods(s, unbilled_periods(spark, root, as_of)), periods, s.customer_rows, "hourly")
