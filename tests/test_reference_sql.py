"""Jobs compared with their reference SQL run by DuckDB over the same tables (sf0.01)."""

import json
import math
import os

import duckdb
import pytest

from meterline.plans import base, billing, catalog, monthclose, receivables, reports, usage

TABLES = ["meter_events", "customer_rows", "meters", "plans", "charges", "tiers", "subscription_rows",
          "billing_runs", "invoices", "catalog_requests", "payment_feed", "request_samples"]


def duck(root, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same(spark_df, cols, rows, json_cols=()):
    def key(r):
        return tuple(json.loads(x) if c in json_cols and x is not None else norm(x) for c, x in zip(cols, r))
    got = sorted((key(tuple(r[c] for c in cols)) for r in spark_df.collect()), key=repr)
    want = sorted((key(r) for r in rows), key=repr)
    assert got == want


@pytest.mark.parametrize("job,sql,json_cols", [
    (billing.usage_sum, billing.USAGE_SUM_SQL, ()),
    (monthclose.check_billing_setup, monthclose.CHECK_BILLING_SETUP_SQL, ()),
    (receivables.recognize_revenue, receivables.RECOGNIZE_REVENUE_SQL, ()),
    (billing.due_subscriptions, billing.DUE_SUBSCRIPTIONS_SQL, ()),
    (billing.unbilled_periods, billing.UNBILLED_PERIODS_SQL, ()),
    (reports.current_customers, reports.CURRENT_CUSTOMERS_SQL, ()),
    (reports.top_customers, reports.TOP_CUSTOMERS_SQL, ()),
    (reports.daily_usage, reports.DAILY_USAGE_SQL, ()),
    (reports.list_invoices, reports.LIST_INVOICES_SQL, ()),
    (reports.distinct_customers_per_metric, reports.DISTINCT_CUSTOMERS_PER_METRIC_SQL, ()),
    (reports.email_domains, reports.EMAIL_DOMAINS_SQL, ()),
    (reports.list_billing_runs, reports.LIST_BILLING_RUNS_SQL, ()),
    (reports.tenant_scope, reports.TENANT_SCOPE_SQL, ()),
    (reports.customers_metered_or_invoiced, reports.CUSTOMERS_METERED_OR_INVOICED_SQL, ()),
    (reports.weekday_hour_usage, reports.WEEKDAY_HOUR_USAGE_SQL, ()),
    (reports.submissions_page, reports.SUBMISSIONS_PAGE_SQL, ()),
    (reports.kept_and_lost_customers, reports.KEPT_AND_LOST_CUSTOMERS_SQL, ()),
    (reports.metric_quantity_summary, reports.METRIC_QUANTITY_SUMMARY_SQL, ()),
    (reports.customer_overview, reports.CUSTOMER_OVERVIEW_SQL, ()),
    (reports.customers_without_usage, reports.CUSTOMERS_WITHOUT_USAGE_SQL, ()),
    (reports.above_average_invoices, reports.ABOVE_AVERAGE_INVOICES_SQL, ()),
    (reports.daily_change, reports.DAILY_CHANGE_SQL, ()),
    (reports.running_usage, reports.RUNNING_USAGE_SQL, ()),
    (reports.revenue_rollup, reports.REVENUE_ROLLUP_SQL, ()),
    (reports.table_stats, reports.TABLE_STATS_SQL, ()),
    (reports.page_customers, reports.PAGE_CUSTOMERS_SQL, ()),
    (reports.subscription_period_activity, reports.SUBSCRIPTION_PERIOD_ACTIVITY_SQL, ()),
    (reports.customer_metric_grid, reports.CUSTOMER_METRIC_GRID_SQL, ()),
    (reports.filter_admitted_events, reports.FILTER_ADMITTED_EVENTS_SQL, ()),
    (reports.usage_by_property, reports.USAGE_BY_PROPERTY_SQL, ()),
    (catalog.lookup_by_id, catalog.LOOKUP_BY_ID_SQL, ()),
    (reports.list_active_subscriptions, reports.LIST_ACTIVE_SUBSCRIPTIONS_SQL, ()),
    (reports.customer_subscriptions, reports.CUSTOMER_SUBSCRIPTIONS_SQL, ()),
    (reports.revenue_by_plan, reports.REVENUE_BY_PLAN_SQL, ()),
    (reports.period_usage_ranking, reports.PERIOD_USAGE_RANKING_SQL, ()),
    (reports.near_plan_limit, reports.NEAR_PLAN_LIMIT_SQL, ()),
    (reports.ingest_rate, reports.INGEST_RATE_SQL, ()),
    (usage.unbilled_late_usage, usage.UNBILLED_LATE_USAGE_SQL, ()),
    (reports.latency_report, reports.LATENCY_REPORT_SQL, ()),
    (receivables.receivables_by_customer, receivables.RECEIVABLES_BY_CUSTOMER_SQL, ()),
    (receivables.payment_notifications, receivables.PAYMENT_NOTIFICATIONS_SQL, ()),
])
def test_job_matches_reference_sql(spark, sf001, job, sql, json_cols):
    cols, rows = duck(sf001, sql)
    same(job(spark, sf001), cols, rows, json_cols)
