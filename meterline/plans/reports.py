"""Report jobs over a table folder. Event reports read the admitted events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..operators.billing import stored_rows
from ..operators.changelog import latest_by_key
from ..operators.usage import active_periods, usage_sum
from . import base as _base
from .base import ADMITTED_EVENTS_SQL, APRIL_2026, AS_OF, MAY_2026, admitted_events, events_of_periods, store
from .billing import billing_pass


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored events, active metrics, customers and active plans."""
    s = store(spark, root)
    return R.table_stats(admitted_events(s), s.customer_rows, s.meters, s.plans)


def page_customers(spark: SparkSession, root: str, after: str = "cus_8", limit: int = 20) -> DataFrame:
    """One page of customers after a cursor in id byte order."""
    return R.page_customers(_base.current_customers(store(spark, root)), after, limit)


def top_customers(spark: SparkSession, root: str, metric: str = "http_requests", k: int = 10) -> DataFrame:
    """Top k customers by total usage of a metric over all stored events."""
    return R.top_customers(admitted_events(store(spark, root)), metric, k)


def period_usage_ranking(spark: SparkSession, root: str, metric: str = "compute_minutes") -> DataFrame:
    """Customers' usage of a metric inside their subscriptions' current periods."""
    s = store(spark, root)
    return R.period_usage_ranking(admitted_events(s), _base.current_subscriptions(s), metric)


def near_plan_limit(spark: SparkSession, root: str, threshold: float = 80.0) -> DataFrame:
    """Active subscriptions past a percentage of a tiered charge's first tier bound."""
    s = store(spark, root)
    periods = active_periods(s.subscription_rows)
    usage = usage_sum(events_of_periods(s, periods), periods)
    return R.near_plan_limit(usage, periods, s.charges, s.tiers, threshold)


def revenue_by_plan(spark: SparkSession, root: str, month_start: int = MAY_2026[0]) -> DataFrame:
    """Revenue and distinct customers per current plan for periods from a month on."""
    s = store(spark, root)
    return R.revenue_by_plan(s.invoices, _base.current_subscriptions(s), month_start)


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Usage per customer, metric and UTC day."""
    return R.daily_usage(admitted_events(store(spark, root)))


def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with its subscriptions' plan and status."""
    s = store(spark, root)
    return R.customer_overview(_base.current_customers(s), _base.current_subscriptions(s))


def customer_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions of any status of existing customers."""
    s = store(spark, root)
    return R.customer_subscriptions(s.customer_rows, _base.current_subscriptions(s))


def plan_overview(spark: SparkSession, root: str) -> DataFrame:
    """One summary text per plan."""
    s = store(spark, root)
    return R.plan_overview(s.plans, s.charges, s.tiers)


def filter_admitted_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (customer, metric, region) of GPU and compute events of 10..100 units in EU regions."""
    return R.filter_admitted_events(admitted_events(store(spark, root)))


def usage_by_plan_charge(spark: SparkSession, root: str) -> DataFrame:
    """Event matches per charge of active plans."""
    s = store(spark, root)
    return R.usage_by_plan_charge(admitted_events(s), _base.current_subscriptions(s), s.charges)


def customers_metered_or_invoiced(spark: SparkSession, root: str, month: tuple = APRIL_2026) -> DataFrame:
    """Customers metered or invoiced in a month, with counts from both sides."""
    s = store(spark, root)
    return R.customers_metered_or_invoiced(admitted_events(s, *month), s.invoices, *month)


def customers_without_usage(spark: SparkSession, root: str) -> DataFrame:
    """Current customers that never sent a stored event."""
    s = store(spark, root)
    return R.customers_without_usage(_base.current_customers(s), admitted_events(s))


def subscription_period_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events in each subscription's current period, empty periods included."""
    s = store(spark, root)
    return R.subscription_period_activity(admitted_events(s), _base.current_subscriptions(s))


def customer_metric_grid(spark: SparkSession, root: str) -> DataFrame:
    """Customers x active metrics with event counts."""
    s = store(spark, root)
    return R.customer_metric_grid(_base.current_customers(s), s.meters, admitted_events(s))


def above_average_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices above their currency's mean amount."""
    return R.above_average_invoices(store(spark, root).invoices)


def metric_quantity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-metric totals and extremes for metrics with at least 10 events."""
    return R.metric_quantity_summary(admitted_events(store(spark, root)))


def distinct_customers_per_metric(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers per metric."""
    return R.distinct_customers_per_metric(admitted_events(store(spark, root)))


def approx_distinct_customers_per_metric(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per metric (theta sketch)."""
    return R.approx_distinct_customers_per_metric(admitted_events(store(spark, root)))


def quantity_stats_per_metric(spark: SparkSession, root: str) -> DataFrame:
    """Spread, exact percentiles and time correlation of quantities per metric."""
    return R.quantity_stats_per_metric(admitted_events(store(spark, root)))


def approx_quantity_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90, p99 of quantities per metric."""
    return R.approx_quantity_percentiles(admitted_events(store(spark, root)))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced amounts by currency and plan with subtotals and a grand total."""
    s = store(spark, root)
    return R.revenue_rollup(s.invoices, s.billing_runs)


def top_customers_per_metric(spark: SparkSession, root: str) -> DataFrame:
    """Three heaviest customers of each metric."""
    return R.top_customers_per_metric(admitted_events(store(spark, root)))


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-on-day change of total usage per metric."""
    return R.daily_change(admitted_events(store(spark, root)))


def running_usage(spark: SparkSession, root: str) -> DataFrame:
    """Running and trailing seven-day usage per customer and day."""
    return R.running_usage(admitted_events(store(spark, root)))


def submissions_page(spark: SparkSession, root: str) -> DataFrame:
    """Rows 101 to 150 of the submission log under a multi-key sort."""
    return R.submissions_page(store(spark, root).meter_events)


def kept_and_lost_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers kept, lost and gained between April and May 2026."""
    return R.kept_and_lost_customers(admitted_events(store(spark, root), APRIL_2026[0], MAY_2026[1]), APRIL_2026, MAY_2026)


def email_domains(spark: SparkSession, root: str) -> DataFrame:
    """Customers per e-mail domain."""
    return R.email_domains(_base.current_customers(store(spark, root)))


def weekday_hour_usage(spark: SparkSession, root: str) -> DataFrame:
    """Events and quantity by ISO weekday and UTC hour, with the largest arrival delay."""
    return R.weekday_hour_usage(admitted_events(store(spark, root)))


def quantity_magnitude_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Quantities by metric, sign and power of ten."""
    return R.quantity_magnitude_buckets(admitted_events(store(spark, root)))


def tiers_per_charge(spark: SparkSession, root: str) -> DataFrame:
    """Tiered charges with their ordered tiers and a bound-order check."""
    s = store(spark, root)
    return R.tiers_per_charge(s.charges, s.tiers)


def ingest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Submissions per minute and the per-second rate between readings."""
    return R.ingest_rate(store(spark, root).meter_events)


def usage_by_property(spark: SparkSession, root: str, key: str = "region") -> DataFrame:
    """Usage per customer and metric split by one property's value."""
    return R.usage_by_property(admitted_events(store(spark, root)), key)


def tenant_scope(spark: SparkSession, root: str, tenant: str = "default") -> DataFrame:
    """Per customer of one tenant: its subscriptions and invoices."""
    s = store(spark, root)
    return R.tenant_scope(_base.current_customers(s), _base.current_subscriptions(s), s.invoices, tenant)


def list_active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions active now, with plan and current period."""
    subs = latest_by_key(store(spark, root).subscription_rows)
    return subs.where(subs.status == "active").select(
        subs.id.alias("subscription_id"), "customer_id", "plan_id", "current_period_start", "current_period_end")


def list_billing_runs(spark: SparkSession, root: str, status: str = "pending") -> DataFrame:
    """Stuck billing runs: periods with a pending row and no completed row."""
    return R.list_billing_runs(store(spark, root).billing_runs, status)


def list_invoices(spark: SparkSession, root: str, status: str = "open") -> DataFrame:
    """Invoices whose current version has the given status."""
    return R.list_invoices(store(spark, root).invoices, status)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every customer."""
    return latest_by_key(store(spark, root).customer_rows)


def current_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every subscription."""
    return latest_by_key(store(spark, root).subscription_rows)


def latency_report(spark: SparkSession, root: str, duration_seconds: float = 5_270_400.0) -> DataFrame:
    """Latency, outcomes and throughput of API requests; the samples span 61 days by default."""
    return R.latency_report(store(spark, root).request_samples, duration_seconds)


DEFAULT_SQL = """
SELECT customer_id, metric, COUNT(*) AS events, SUM(quantity) AS quantity
FROM events
GROUP BY customer_id, metric
ORDER BY quantity DESC, customer_id, metric
LIMIT 10
"""


def billing_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """SQL names of the billing tables: current state of each change log, the admitted
    events, and the scheduled pass's invoices with their line items."""
    from ..operators.changelog import latest_by_key as lbk

    s = store(spark, root)
    billed = stored_rows(billing_pass(spark, root, AS_OF), AS_OF)
    return {
        "events": admitted_events(s),
        "customers": lbk(s.customer_rows),
        "metrics": lbk(s.meters),
        "plans": lbk(s.plans),
        "charges": s.charges,
        "tiers": s.tiers,
        "subscriptions": lbk(s.subscription_rows),
        "billing_runs": s.billing_runs.dropDuplicates(["id"]),
        "invoices": lbk(s.invoices.unionByName(billed["invoices"])),
        "invoice_line_items": billed["invoice_line_items"],
    }


def sql_query(spark: SparkSession, root: str, text: str = DEFAULT_SQL) -> DataFrame:
    """Run a caller's read-only SQL over the billing tables (default: top usage pairs)."""
    from ..operators.sqlquery import run_sql

    return run_sql(spark, billing_views(spark, root), text)


# Reference SQL (DuckDB) over the raw tables registered under their names.
LATENCY_REPORT_SQL = """
WITH once AS (SELECT DISTINCT sample_id, endpoint, elapsed_ms, status FROM request_samples),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY elapsed_ms) AS place, COUNT(*) OVER (PARTITION BY endpoint) AS n
  FROM (SELECT * FROM once UNION ALL
        SELECT sample_id, 'TOTAL', elapsed_ms, status FROM once WHERE (SELECT COUNT(DISTINCT endpoint) FROM once) > 1)
)
SELECT endpoint, MIN(elapsed_ms) FILTER (place >= n * 0.50) AS p50_ms, MIN(elapsed_ms) FILTER (place >= n * 0.95) AS p95_ms,
       MIN(elapsed_ms) FILTER (place >= n * 0.99) AS p99_ms, COUNT(*) FILTER (status BETWEEN 200 AND 299) AS ok,
       COUNT(*) FILTER (status NOT BETWEEN 200 AND 299) AS err, COUNT(*) / 5270400.0::DOUBLE AS req_per_sec
FROM placed GROUP BY endpoint
"""

CURRENT_CUSTOMERS_SQL = """
SELECT * FROM customer_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

TOP_CUSTOMERS_SQL = ADMITTED_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total, events
FROM (SELECT customer_id, CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS total, COUNT(*) AS events
      FROM admitted WHERE metric = 'http_requests' GROUP BY customer_id)
ORDER BY total DESC, customer_id LIMIT 10
"""

DAILY_USAGE_SQL = ADMITTED_EVENTS_SQL + """
SELECT customer_id, metric, CAST(make_timestamp("timestamp") AS DATE) AS day,
       CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS quantity, COUNT(*) AS events
FROM admitted GROUP BY 1, 2, 3
"""

LIST_INVOICES_SQL = """
SELECT id, customer_id, subscription_id, currency, amount_cents, period_start, period_end, created_at
FROM (SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
WHERE status = 'open'
"""

DISTINCT_CUSTOMERS_PER_METRIC_SQL = ADMITTED_EVENTS_SQL + """
SELECT metric, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS events FROM admitted GROUP BY metric
"""

_CURRENT = "(SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)"

EMAIL_DOMAINS_SQL = f"""
SELECT CASE WHEN strpos(lower(trim(email)), '@') > 0
             AND right(lower(trim(email)), 1) <> '@'
            THEN string_split(lower(trim(email)), '@')[-1] END AS domain,
       COUNT(*) AS customers, COUNT(*) FILTER (WHERE email <> lower(trim(email))) AS mixed_case
FROM {_CURRENT.format(t='customer_rows')} GROUP BY 1
"""

LIST_BILLING_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM billing_runs),
g AS (SELECT subscription_id, period_start, bool_or(status = 'completed') AS done,
             arg_max(struct_pack(id := id, customer_id := customer_id, plan_id := plan_id, period_end := period_end,
                                 created_at := created_at), CASE WHEN status = 'pending' THEN seq END) AS p
      FROM runs GROUP BY 1, 2)
SELECT subscription_id, p.customer_id AS customer_id, p.plan_id AS plan_id, period_start, p.period_end AS period_end,
       'pending' AS status, p.id AS run_id, p.created_at AS created_at
FROM g WHERE NOT done
"""

TENANT_SCOPE_SQL = f"""
SELECT c.id AS customer_id,
       (SELECT COUNT(*) FROM {_CURRENT.format(t='subscription_rows')} s
        WHERE s.tenant_id = 'default' AND s.customer_id = c.id) AS subscriptions,
       (SELECT COUNT(*) FROM {_CURRENT.format(t='invoices')} i
        WHERE i.tenant_id = 'default' AND i.customer_id = c.id) AS invoices
FROM {_CURRENT.format(t='customer_rows')} c WHERE c.tenant_id = 'default'
"""

CUSTOMERS_METERED_OR_INVOICED_SQL = ADMITTED_EVENTS_SQL + f"""
, m AS (SELECT customer_id, COUNT(*) AS events FROM admitted
        WHERE "timestamp" >= 1775001600000000 AND "timestamp" < 1777593600000000 GROUP BY 1),
i AS (SELECT customer_id, COUNT(*) AS invoices FROM {_CURRENT.format(t='invoices')}
      WHERE created_at >= 1775001600000000 AND created_at < 1777593600000000 GROUP BY 1)
SELECT COALESCE(m.customer_id, i.customer_id) AS customer_id, COALESCE(events, 0) AS events,
       COALESCE(invoices, 0) AS invoices,
       CASE WHEN m.customer_id IS NOT NULL AND i.customer_id IS NOT NULL THEN 'both'
            WHEN m.customer_id IS NOT NULL THEN 'metered_only' ELSE 'invoiced_only' END AS side
FROM m FULL OUTER JOIN i ON m.customer_id = i.customer_id
"""

WEEKDAY_HOUR_USAGE_SQL = ADMITTED_EVENTS_SQL + """
SELECT CAST(isodow(make_timestamp("timestamp")) AS INTEGER) AS weekday,
       CAST(hour(make_timestamp("timestamp")) AS INTEGER) AS hour, COUNT(*) AS events,
       CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS quantity,
       MAX(CAST(trunc((epoch_us(received_at) - "timestamp") / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM admitted GROUP BY 1, 2
"""

SUBMISSIONS_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST, customer_id ASC NULLS FIRST, seq) AS INTEGER)
         AS position, seq, customer_id, metric, quantity
FROM (SELECT DISTINCT ON (seq) * FROM meter_events)
ORDER BY quantity DESC NULLS LAST, customer_id ASC NULLS FIRST, seq LIMIT 50 OFFSET 100
"""

KEPT_AND_LOST_CUSTOMERS_SQL = ADMITTED_EVENTS_SQL + """
, a AS (SELECT DISTINCT customer_id FROM admitted WHERE "timestamp" >= 1775001600000000 AND "timestamp" < 1777593600000000),
b AS (SELECT DISTINCT customer_id FROM admitted WHERE "timestamp" >= 1777593600000000 AND "timestamp" < 1780272000000000)
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL THEN 'kept'
            WHEN a.customer_id IS NOT NULL THEN 'lost' ELSE 'new' END AS status
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
"""

METRIC_QUANTITY_SUMMARY_SQL = ADMITTED_EVENTS_SQL + """
SELECT metric, COUNT(*) AS events, CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS total,
       MIN(quantity) AS min_quantity, MAX(quantity) AS max_quantity,
       CAST(SUM(CAST(quantity AS DECIMAL(28,6))) / COUNT(*) AS DOUBLE) AS avg_quantity,
       COUNT(*) FILTER (WHERE quantity < 0) AS negatives, COUNT(DISTINCT customer_id) AS customers
FROM admitted GROUP BY metric HAVING COUNT(*) >= 10
"""

CUSTOMER_OVERVIEW_SQL = f"""
SELECT c.id AS customer_id, c.name, c.email, s.id AS subscription_id, s.plan_id, s.status
FROM {_CURRENT.format(t='customer_rows')} c LEFT JOIN {_CURRENT.format(t='subscription_rows')} s
  ON s.customer_id = c.id
"""

CUSTOMERS_WITHOUT_USAGE_SQL = ADMITTED_EVENTS_SQL + f"""
SELECT id AS customer_id, name, created_at FROM {_CURRENT.format(t='customer_rows')} c
WHERE NOT EXISTS (SELECT 1 FROM admitted a WHERE a.customer_id = c.id)
"""

REVENUE_ROLLUP_SQL = f"""
SELECT i.currency, r.plan_id,
       CAST(CASE grouping(i.currency, r.plan_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       COUNT(*) AS invoices,
       CAST(SUM(amount_cents) AS BIGINT) AS amount_cents
FROM {_CURRENT.format(t='invoices')} i LEFT JOIN (SELECT DISTINCT id, plan_id FROM billing_runs) r
  ON i.billing_run_id = r.id
GROUP BY ROLLUP (i.currency, r.plan_id)
"""

ABOVE_AVERAGE_INVOICES_SQL = f"""
WITH cur AS {_CURRENT.format(t='invoices')}
SELECT id, customer_id, currency, amount_cents, currency_avg
FROM (SELECT *, AVG(CAST(amount_cents AS DOUBLE)) OVER (PARTITION BY currency) AS currency_avg FROM cur)
WHERE amount_cents > currency_avg
"""

DAILY_CHANGE_SQL = ADMITTED_EVENTS_SQL + """
, d AS (SELECT metric, CAST(make_timestamp("timestamp") AS DATE) AS day,
               CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS total FROM admitted GROUP BY 1, 2)
SELECT metric, day, total, lag(total) OVER (PARTITION BY metric ORDER BY day) AS previous_total,
       total - lag(total) OVER (PARTITION BY metric ORDER BY day) AS change
FROM d
"""

RUNNING_USAGE_SQL = ADMITTED_EVENTS_SQL + """
, d AS (SELECT customer_id, CAST(make_timestamp("timestamp") AS DATE) AS day,
               SUM(CAST(quantity AS DECIMAL(28,6))) AS t FROM admitted GROUP BY 1, 2)
SELECT customer_id, day, CAST(t AS DOUBLE) AS total,
       CAST(SUM(t) OVER (PARTITION BY customer_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_total,
       CAST(SUM(t) OVER (PARTITION BY customer_id ORDER BY day
                         RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS trailing_7d
FROM d
"""

TABLE_STATS_SQL = ADMITTED_EVENTS_SQL + f"""
SELECT (SELECT COUNT(*) FROM admitted) AS events,
       (SELECT COUNT(*) FROM {_CURRENT.format(t='meters')} WHERE status = 'active') AS active_metrics,
       (SELECT COUNT(DISTINCT id) FROM customer_rows) AS customers,
       (SELECT COUNT(*) FROM {_CURRENT.format(t='plans')} WHERE status = 'active') AS active_plans
"""

PAGE_CUSTOMERS_SQL = f"""
WITH after AS (SELECT id, name, email FROM {_CURRENT.format(t='customer_rows')} WHERE id > 'cus_8'),
page AS (SELECT *, row_number() OVER (ORDER BY id) AS position FROM after ORDER BY id LIMIT 20),
more AS (SELECT COUNT(*) > 20 AS has_more FROM after)
SELECT CAST(position AS INTEGER) AS position, id, name, email, has_more,
       CASE WHEN has_more THEN (SELECT max(id) FROM page) END AS next_cursor
FROM page, more
"""

SUBSCRIPTION_PERIOD_ACTIVITY_SQL = ADMITTED_EVENTS_SQL + """
SELECT s.id AS subscription_id, s.customer_id, s.status, COUNT(a.id) AS events, COUNT(DISTINCT a.metric) AS metrics,
       MIN(a."timestamp") AS first_ts, MAX(a."timestamp") AS last_ts
FROM current_subscriptions s LEFT JOIN admitted a
  ON a.customer_id = s.customer_id AND a."timestamp" >= s.current_period_start
 AND a."timestamp" < s.current_period_end
GROUP BY 1, 2, 3
"""

CUSTOMER_METRIC_GRID_SQL = ADMITTED_EVENTS_SQL + f"""
SELECT c.id AS customer_id, m.id AS metric,
       (SELECT COUNT(*) FROM admitted a WHERE a.customer_id = c.id AND a.metric = m.id) AS events
FROM {_CURRENT.format(t='customer_rows')} c, {_CURRENT.format(t='meters')} m WHERE m.status = 'active'
"""

FILTER_ADMITTED_EVENTS_SQL = ADMITTED_EVENTS_SQL + """
, r AS (SELECT *, CASE WHEN json_type(properties) = 'OBJECT' AND json_type(properties, '$.region') = 'VARCHAR'
                       THEN json_extract_string(properties, '$.region') END AS region
        FROM admitted WHERE metric IN ('gpu_seconds', 'compute_minutes') AND quantity BETWEEN 10 AND 100)
SELECT customer_id, metric, region, COUNT(*) AS events FROM r WHERE starts_with(region, 'eu-') GROUP BY 1, 2, 3
"""

USAGE_BY_PROPERTY_SQL = ADMITTED_EVENTS_SQL + """
SELECT customer_id, metric,
       CASE WHEN json_type(properties) = 'OBJECT' AND json_type(properties, '$.region') = 'VARCHAR'
            THEN json_extract_string(properties, '$.region') END AS value,
       COUNT(*) AS events, CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS quantity
FROM admitted GROUP BY 1, 2, 3
"""



LIST_ACTIVE_SUBSCRIPTIONS_SQL = f"""
SELECT id AS subscription_id, customer_id, plan_id, current_period_start, current_period_end
FROM {_CURRENT.format(t='subscription_rows')} WHERE status = 'active'
"""

CUSTOMER_SUBSCRIPTIONS_SQL = f"""
SELECT customer_id, id AS subscription_id, plan_id, status, current_period_start, current_period_end, cancelled_at
FROM {_CURRENT.format(t='subscription_rows')} s
WHERE customer_id IN (SELECT id FROM customer_rows)
"""

REVENUE_BY_PLAN_SQL = f"""
SELECT s.plan_id, COUNT(DISTINCT s.customer_id) AS customers, SUM(i.amount_cents) / 100.0 AS revenue,
       COUNT(*) AS invoices
FROM {_CURRENT.format(t='invoices')} i JOIN {_CURRENT.format(t='subscription_rows')} s ON s.id = i.subscription_id
WHERE i.period_start >= 1777593600000000
GROUP BY s.plan_id
"""

PERIOD_USAGE_RANKING_SQL = ADMITTED_EVENTS_SQL + """
SELECT a.customer_id, CAST(SUM(CAST(a.quantity AS DECIMAL(28,6))) AS DOUBLE) AS used, COUNT(*) AS pairs
FROM admitted a JOIN current_subscriptions s
  ON a.customer_id = s.customer_id AND a."timestamp" >= s.current_period_start
 AND a."timestamp" < s.current_period_end
WHERE a.metric = 'compute_minutes'
GROUP BY a.customer_id
"""

NEAR_PLAN_LIMIT_SQL = ADMITTED_EVENTS_SQL + """
, u AS (SELECT s.id AS subscription_id, a.metric, SUM(CAST(a.quantity AS DECIMAL(28,6))) AS q
        FROM admitted a JOIN current_subscriptions s
          ON a.customer_id = s.customer_id AND a."timestamp" >= s.current_period_start
         AND a."timestamp" < s.current_period_end
        WHERE s.status = 'active' GROUP BY 1, 2),
c AS (SELECT ch.id AS charge_id, ch.plan_id, ch.metric, t.up_to AS first_tier_limit
      FROM (SELECT DISTINCT * FROM charges) ch JOIN (SELECT DISTINCT * FROM tiers) t
        ON t.charge_id = ch.id AND t.position = 0
      WHERE ch.model = 'tiered' AND t.up_to > 0),
r AS (SELECT s.id AS subscription_id, s.customer_id, c.charge_id, c.metric,
             COALESCE(CAST(u.q AS DOUBLE), 0.0) AS used, c.first_tier_limit
      FROM current_subscriptions s JOIN c ON c.plan_id = s.plan_id
      LEFT JOIN u ON u.subscription_id = s.id AND u.metric = c.metric
      WHERE s.status = 'active')
SELECT *, round(used / first_tier_limit * 100, 1) AS pct FROM r WHERE round(used / first_tier_limit * 100, 1) > 80
"""

INGEST_RATE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM meter_events),
m AS (SELECT epoch_us(received_at) // 60000000 * 60000000 AS m, COUNT(*) AS received FROM d GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(m) FROM m), (SELECT max(m) FROM m), 60000000)) AS m),
f AS (SELECT cal.m, COALESCE(received, 0) AS received FROM cal LEFT JOIN m ON m.m = cal.m),
t AS (SELECT m, received, SUM(received) OVER (ORDER BY m) AS total FROM f)
SELECT make_timestamp(m) AS minute, received, CAST(total AS BIGINT) AS total,
       COALESCE(greatest((total - lag(total) OVER (ORDER BY m)) / 60.0, 0.0), 0.0) AS per_second
FROM t
"""
