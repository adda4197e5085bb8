"""Cases that the supplied tables rarely hold, on small rows built here."""

import tempfile

from pyspark.sql import functions as F

from meterline.operators.changelog import latest_by_key
from meterline.operators.periods import roll_periods
from meterline.operators.reports import email_domains, metric_quantity_summary
from meterline.plans import billing
from meterline.plans.base import store


def test_several_plan_changes_bill_each_period_once(spark, data_dir):
    s = store(spark, f"{data_dir}/sf0.001")
    subs = latest_by_key(s.subscription_rows)
    one = subs.where("status = 'active'").orderBy("id").first()
    end, plans = one["current_period_end"], [r["id"] for r in latest_by_key(s.plans).where("interval = 'monthly'").limit(2).collect()]
    month = 2_592_000_000_000
    changes = spark.createDataFrame([(one["id"], plans[0], end), (one["id"], plans[1], end + month)],
                                    "subscription_id string, plan_id string, effective_at long")
    rows = roll_periods(subs.where(F.col("id") == one["id"]), s.plans, changes, s.billing_runs, end + 3 * month).orderBy("period_index").collect()
    assert [r["plan_id"] for r in rows] == [one["plan_id"], plans[0], plans[1], plans[1]]


def test_a_bad_off_cycle_period_gives_one_row_per_customer(spark, data_dir):
    rows = billing.bill_off_cycle(spark, f"{data_dir}/sf0.001", 5, 5).collect()
    assert len({r["customer_id"] for r in rows}) == len(rows)
    assert {(r["subscription_id"], r["code"]) for r in rows} == {(None, "invalid_period")}


def test_averages_keep_their_digits_and_domains_lose_white_space(spark):
    events = spark.createDataFrame([("m", "c", q) for q in (1.0, 1.0, 2.0)], "metric string, customer_id string, quantity double")
    assert metric_quantity_summary(events, 1).first()["avg_quantity"] == 4 / 3
    people = spark.createDataFrame([("a@example.org\n",), ("\tB@example.org",)], "email string")
    assert [r["domain"] for r in email_domains(people).collect()] == ["example.org"]


def test_a_hot_customer_is_split_when_metered(spark):
    from meterline.operators.usage import usage_sum

    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        events = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 500)).alias("customer_id"),
            F.lit("m").alias("metric"), F.rand(1).alias("quantity"), F.col("id").alias("timestamp"))
        periods = spark.range(0, 500, 1, 4).select(
            F.concat(F.lit("s"), "id").alias("subscription_id"), F.when(F.col("id") == 0, "hot").otherwise(F.concat(F.lit("c"), "id")).alias("customer_id"),
            F.lit(0).cast("long").alias("period_start"), F.lit(1 << 40).alias("period_end"))
        usage = usage_sum(events, periods)
        assert {r["customer_id"]: r["events"] for r in usage.collect()}["hot"] == 140_000
        assert "skew=true" in usage._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_a_hot_customer_is_dealt_out_by_day(spark):
    from meterline.operators.reports import period_usage_ranking, subscription_period_activity
    from meterline.operators.usage import gauge_average

    day = 86_400_000_000
    events = spark.range(0, 30_000, 1, 8).select(
        F.col("id").cast("string").alias("id"), F.when(F.col("id") % 10 < 6, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 50)).alias("customer_id"),
        F.lit("m").alias("metric"), F.lit(2.0).alias("quantity"), (F.col("id") * (day // 1000)).alias("timestamp"))
    names = spark.createDataFrame([(n,) for n in ["hot", "quiet", *(f"c{i}" for i in range(50))]], "customer_id string")
    subs = names.select(F.concat(F.lit("s_"), "customer_id").alias("id"), "customer_id", F.lit("active").alias("status"),
                        F.lit(5 * day).alias("current_period_start"), F.lit(25 * day).alias("current_period_end"))
    periods = subs.select(F.col("id").alias("subscription_id"), "customer_id", F.col("current_period_start").alias("period_start"),
                          F.col("current_period_end").alias("period_end"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranking = period_usage_ranking(events, subs, "m")
        activity, gauge = subscription_period_activity(events, subs), gauge_average(events, periods, "m")
        for df in (ranking, activity, gauge):
            assert "hashpartitioning(customer_id" in (plan := df._jdf.queryExecution().executedPlan().toString())
            assert any("hashpartitioning(customer_id" in line and ("FLOOR" in line or "_day" in line) for line in plan.splitlines())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r["customer_id"]: (r["used"], r["pairs"]) for r in ranking.collect()}["hot"] == (24_000.0, 12_000)
    seen = {r["customer_id"]: r["events"] for r in activity.collect()}
    assert seen["hot"] == 12_000 and seen["quiet"] == 0
    assert {r["customer_id"]: (r["readings"], round(r["value"], 9)) for r in gauge.collect()}["hot"] == (12_000, 2.0)
