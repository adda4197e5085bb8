"""Closing a month: the catalog as its requests leave it, usage from every intake channel, and
one invoice per due period.

The writing form is :func:`meterline.plans.jobs.close_month_job`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import work_dir
from ..operators import billing as B
from ..operators.catalog_service import apply_all, in_arrival_order
from ..operators.changelog import latest_by_key
from ..operators.intake import all_channels
from ..operators.setup_checks import check_billing_setup as _check_setup
from ..sources.tables import Store
from .base import AS_OF, current_subscriptions, store


def catalog_versions(s: Store) -> dict[str, DataFrame]:
    """New row versions of every catalog table after the requests of both logs, in order of arrival."""
    requests = in_arrival_order(s.catalog_requests, s.signup_requests)
    batch = apply_all(requests, s.customer_rows, s.meters, s.plans, s.charges, s.subscription_rows)
    return {name: rows.checkpoint() for name, rows in batch.versions.items()}


def state_after(s: Store, versions: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The stored change logs with the new versions."""
    return {name: getattr(s, name).unionByName(rows) for name, rows in versions.items()}


def closing_pass(state: dict[str, DataFrame], runs: DataFrame, events: DataFrame, as_of: int) -> B.BillingPass:
    """The billing pass over the catalog ``state``; lines are stored, so usage is metered once."""
    return B.plan_pass(events, state["subscription_rows"], runs, state["customer_rows"], state["plans"], state["charges"],
                       state["tiers"], as_of, store_lines=True)


def closed_invoices(bp: B.BillingPass, customer_rows: DataFrame) -> DataFrame:
    """One row per invoice: its plan, amount, number of lines and of provider items, and the
    customer's provider id."""
    items = bp.line_items.where("amount_cents <> 0").groupBy("subscription_id").agg(F.count("*").alias("items"))
    plans = bp.periods.select("subscription_id", "plan_id")
    provider = latest_by_key(customer_rows).select(F.col("id").alias("customer_id"), "stripe_customer_id")
    return (bp.invoices.join(plans, "subscription_id").join(items, "subscription_id", "left").join(provider, "customer_id", "left")
            .select("subscription_id", "customer_id", "plan_id", "currency", "amount_cents", "period_start", "period_end", "lines",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), F.coalesce("stripe_customer_id", F.lit("")).alias("stripe_customer_id")))


def close_billing_month(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Invoices that close the month at ``as_of``, from pending catalog requests and all channels' usage."""
    work_dir(spark)
    s = store(spark, root)
    state = state_after(s, catalog_versions(s))
    # Channels are checked against the catalog as stored; their events serve several outputs.
    events = all_channels(s.meter_events, s.inbound_payloads, s.customer_rows, s.meters)
    return closed_invoices(closing_pass(state, s.billing_runs, events, as_of), state["customer_rows"])


def check_billing_setup(spark: SparkSession, root: str) -> DataFrame:
    """Faults in plans and subscriptions to mend before a month is closed."""
    s = store(spark, root)
    return _check_setup(current_subscriptions(s), s.customer_rows, s.meters, s.plans, s.charges, s.tiers)


# Reference SQL (DuckDB) for the faults of plans and subscriptions.
CHECK_BILLING_SETUP_SQL = """
WITH subs AS (SELECT * FROM (SELECT * FROM subscription_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
              WHERE status = 'active'),
customers AS (SELECT * FROM customer_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
bounds AS (SELECT charge_id, position, CASE WHEN up_to < 0 THEN 1e300 ELSE up_to END AS bound,
                  lag(CASE WHEN up_to < 0 THEN 1e300 ELSE up_to END) OVER (PARTITION BY charge_id ORDER BY position) AS below,
                  row_number() OVER (PARTITION BY charge_id ORDER BY position DESC) AS from_last FROM (SELECT DISTINCT * FROM tiers)),
faults AS (
  SELECT 'unknown_metric' AS problem, id, plan_id FROM charges WHERE metric <> '' AND metric NOT IN (SELECT id FROM meters)
  UNION ALL SELECT 'unknown_model', id, plan_id FROM charges WHERE model NOT IN ('flat', 'per_unit', 'package', 'hybrid', 'tiered')
  UNION ALL SELECT 'no_package_size', id, plan_id FROM charges WHERE model = 'package' AND package_size <= 0
  UNION ALL SELECT 'no_tiers', id, plan_id FROM charges WHERE model = 'tiered' AND id NOT IN (SELECT charge_id FROM tiers)
  UNION ALL SELECT 'unordered_tiers', id, plan_id FROM charges
            WHERE model = 'tiered' AND id IN (SELECT charge_id FROM bounds WHERE bound <= below)
  UNION ALL SELECT 'bounded_tiers', id, plan_id FROM charges
            WHERE model = 'tiered' AND id IN (SELECT charge_id FROM bounds WHERE from_last = 1 AND bound < 1e300))
SELECT 'missing_plan' AS problem, id AS object_id, plan_id, 1 AS subscriptions FROM subs WHERE plan_id NOT IN (SELECT id FROM plans)
UNION ALL SELECT 'missing_customer', id, plan_id, 1 FROM subs WHERE customer_id NOT IN (SELECT id FROM customers)
UNION ALL SELECT 'unlinked_customer', id, plan_id, 1 FROM subs
          WHERE customer_id IN (SELECT id FROM customers WHERE stripe_customer_id = '')
UNION ALL SELECT problem, id, plan_id, (SELECT count(*) FROM subs s WHERE s.plan_id = f.plan_id) FROM faults f
"""
