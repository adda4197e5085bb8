"""Money jobs: what customers owe, whether invoices are right, what other plans would
cost, which metrics earn, and the notifications of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import payments as PAY
from ..operators import receivables as REC
from ..operators.changelog import latest_by_key
from ..operators.sqlquery import run_sql
from ..operators.usage import active_periods
from .base import AS_OF, admitted_events, store
from .reports import billing_views

REVENUE_BY_METRIC = """
SELECT i.currency, l.metric, l.model, COUNT(*) AS lines, COUNT(DISTINCT i.customer_id) AS customers,
       CAST(SUM(CAST(l.quantity AS DECIMAL(28,6))) AS DOUBLE) AS quantity, SUM(l.amount_cents) AS amount_cents
FROM invoice_line_items l JOIN invoices i ON l.invoice_id = i.id
GROUP BY i.currency, l.metric, l.model
"""


def revenue_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """Lines, customers, usage and revenue per currency, metric and pricing model."""
    return run_sql(spark, billing_views(spark, root), REVENUE_BY_METRIC)


def receivables_by_customer(spark: SparkSession, root: str, as_of: int = AS_OF) -> DataFrame:
    """Unpaid invoices of each customer and currency at ``as_of``, and what is overdue."""
    s = store(spark, root)
    return REC.receivables_by_customer(latest_by_key(s.invoices), s.payment_feed, as_of)


def recognize_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue earned and invoiced per currency and month, and what is earned but not invoiced."""
    return REC.recognize_revenue(latest_by_key(store(spark, root).invoices))


def payment_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One notification for each payment that the provider confirmed or failed to collect."""
    s = store(spark, root)
    return PAY.payment_notifications(s.payment_feed, latest_by_key(s.invoices))


def audit_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Every current invoice against the price of the events known when it was billed."""
    s = store(spark, root)
    return REC.audit_invoices(latest_by_key(s.invoices), s.billing_runs, admitted_events(s), s.plans, s.charges, s.tiers)


def compare_plan_costs(spark: SparkSession, root: str) -> DataFrame:
    """What each active subscription's current usage costs under every comparable plan."""
    s = store(spark, root)
    return REC.compare_plan_costs(active_periods(s.subscription_rows), admitted_events(s), s.plans, s.charges, s.tiers)


# Reference SQL (DuckDB) over the raw tables registered under their names.
RECEIVABLES_BY_CUSTOMER_SQL = """
WITH unpaid AS (
  SELECT i.*, i.created_at + 2592000000000 AS due,
    EXISTS (SELECT 1 FROM payment_feed f WHERE f.kind = 'payment_failed' AND i.stripe_invoice_id <> ''
            AND f.object_id = i.stripe_invoice_id AND epoch_us(f.created_at) <= 1780272000000000) AS failed
  FROM (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) i
  WHERE status = 'open' AND i.created_at <= 1780272000000000
    AND NOT EXISTS (SELECT 1 FROM payment_feed f WHERE f.kind = 'invoice_paid' AND i.stripe_invoice_id <> ''
                    AND f.object_id = i.stripe_invoice_id AND epoch_us(f.created_at) <= 1780272000000000)
)
SELECT customer_id, currency, COUNT(*) AS invoices, CAST(SUM(amount_cents) AS BIGINT) AS owed_cents,
       CAST(COALESCE(SUM(amount_cents) FILTER (due < 1780272000000000), 0) AS BIGINT) AS overdue_cents,
       MIN(due) AS oldest_due_at, COUNT(*) FILTER (failed) AS failed
FROM unpaid GROUP BY ALL
"""

PAYMENT_NOTIFICATIONS_SQL = """
SELECT f.feed_id, i.id AS invoice_id, epoch_us(f.created_at) AS created_at,
       CASE f.kind WHEN 'invoice_paid' THEN 'invoice.paid' ELSE 'invoice.payment_failed' END AS type
FROM (SELECT DISTINCT feed_id, kind, created_at, object_id FROM payment_feed) f
JOIN (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) i
  ON f.object_id = i.stripe_invoice_id AND i.stripe_invoice_id <> ''
WHERE f.kind IN ('invoice_paid', 'payment_failed')
"""

# Reference SQL (DuckDB) for earned and invoiced revenue per currency and month.
RECOGNIZE_REVENUE_SQL = """
WITH cur AS (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
spans AS (SELECT currency, date_trunc('month', make_timestamp(min(least(period_start, period_end, created_at)))) AS a,
                 date_trunc('month', make_timestamp(max(greatest(period_start, period_end, created_at)))) AS b
          FROM cur GROUP BY currency),
months AS (SELECT currency, unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS month FROM spans),
cuts AS (SELECT m.currency, m.month, epoch_us(m.month) AS t0, epoch_us(m.month + INTERVAL 1 MONTH) AS t1 FROM months m),
parts AS (
  SELECT c.currency, c.month, i.amount_cents AS x, i.period_start AS s, i.period_end AS e, t0, t1, i.created_at
  FROM cuts c JOIN cur i ON i.currency = c.currency),
shares AS (
  SELECT *,
    CASE WHEN t0 <= s THEN 0 WHEN t0 >= e THEN x ELSE sign(x) * ((2 * abs(x)::HUGEINT * (t0 - s) + (e - s)) // (2 * (e - s)::HUGEINT)) END AS before,
    CASE WHEN t1 <= s THEN 0 WHEN t1 >= e THEN x ELSE sign(x) * ((2 * abs(x)::HUGEINT * (t1 - s) + (e - s)) // (2 * (e - s)::HUGEINT)) END AS after
  FROM parts),
sums AS (
  SELECT currency, month,
    SUM(CASE WHEN e <= s THEN CASE WHEN s >= t0 AND s < t1 THEN x ELSE 0 END ELSE after - before END) AS earned,
    SUM(CASE WHEN created_at >= t0 AND created_at < t1 THEN x ELSE 0 END) AS invoiced
  FROM shares GROUP BY 1, 2)
SELECT currency, CAST(month AS DATE) AS month, CAST(earned AS BIGINT) AS earned_cents, CAST(invoiced AS BIGINT) AS invoiced_cents,
       CAST(SUM(earned - invoiced) OVER (PARTITION BY currency ORDER BY month) AS BIGINT) AS unbilled_cents
FROM sums
"""
