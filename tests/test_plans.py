"""Physical plans: the billing pass scans events once, runs no Python and no Cartesian
product, and reports read only the columns they need."""

import re

from meterline.plans import billing, reports


def explain(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]


def test_billing_plan_shape(spark, sf001):
    plan = explain(spark, billing.run_billing(spark, sf001), "billing_plan")
    scans = re.findall(r"Scan parquet [^\n]*\n(?:[^\n]*\n){0,3}?Location: [^\n]*meter_events", plan)
    assert len(scans) == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reports_prune_columns_at_the_scan(spark, sf001):
    plan = explain(spark, reports.top_customers(spark, sf001), "top_plan")
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    event_schema = [s for s in schemas if "event_id" in s]
    assert event_schema and all("properties" not in s for s in event_schema)


def test_catalog_sides_are_broadcast(spark, sf001):
    plan = explain(spark, billing.price_charges(spark, sf001), "price_plan")
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_days_of_periods_are_never_broadcast(spark):
    from meterline.operators.reports import period_usage_ranking, subscription_period_activity
    from meterline.operators.usage import gauge_average

    events = spark.sql("""SELECT id, 'c' AS customer_id, 'm' AS metric, quantity, day * 86400000000 AS timestamp
                          FROM VALUES ('e1', 2.0D, 5), ('e2', 1.5D, 29), ('e3', 4.0D, 30) AS t(id, quantity, day)""")
    subscriptions = spark.sql("""SELECT 's' AS id, 'c' AS customer_id, 'active' AS status, 0L AS current_period_start,
                                 30 * 86400000000 AS current_period_end FROM VALUES (1)""")
    periods = subscriptions.selectExpr("id AS subscription_id", "customer_id", "current_period_start AS period_start",
                                       "current_period_end AS period_end")
    found = {"ranking": period_usage_ranking(events, subscriptions, "m"),
             "activity": subscription_period_activity(events, subscriptions), "gauge": gauge_average(events, periods, "m")}
    assert [tuple(r) for r in found["ranking"].collect()] == [("c", 3.5, 2)]
    for name, df in found.items():
        joins = re.findall(r"^\(\d+\) (\w*Join)\b((?:.*\n)+?)\n", explain(spark, df, f"{name}_days_plan"), re.M)
        assert {kind for kind, text in joins if "_pday" in text} == {"SortMergeJoin"}, name
