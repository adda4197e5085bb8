"""Reports over stored events, customers, subscriptions and invoices.

Every report is a declarative DataFrame plan: filters and projections reach the
Parquet scan, aggregations run partially before their shuffle, and top-k reports
use a window or ``orderBy().limit()`` so only k rows per group survive.
Quantity totals are exact decimal sums returned as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonfns
from ..functions.numeric import as_exact, exact_sum, exact_total
from ..functions.timefns import iso_weekday, utc_date, utc_hour
from .changelog import latest_by_key
from .usage import day_of, per_day

# --- store headline and listings -------------------------------------------


def table_stats(events: DataFrame, customer_rows: DataFrame, meters: DataFrame, plans: DataFrame) -> DataFrame:
    """Counts of stored events, active metrics, customers and active plans (one row)."""
    e = events.agg(F.count(F.lit(1)).alias("events"))
    m = latest_by_key(meters).agg(F.count_if(F.col("status") == "active").alias("active_metrics"))
    c = customer_rows.agg(F.count_distinct("id").alias("customers"))
    p = latest_by_key(plans).agg(F.count_if(F.col("status") == "active").alias("active_plans"))
    return e.crossJoin(m).crossJoin(c).crossJoin(p)


def page_customers(customers: DataFrame, after: str | None = None, limit: int = 20) -> DataFrame:
    """One page of customers with ids above ``after`` in byte order (limit clamped to 1..100)."""
    limit = max(1, min(100, int(limit)))
    rows = customers
    if after is not None:
        rows = rows.where(F.col("id") > F.lit(after))
    # Spark compares strings by UTF-8 bytes, which is the cursor order.
    window = rows.orderBy("id").limit(limit + 1).select("id", "name", "email")
    w = Window.orderBy("id")
    numbered = window.withColumn("position", F.row_number().over(w))
    has_more = F.max("position").over(Window.partitionBy()) > F.lit(limit)
    page = numbered.withColumn("has_more", has_more).where(F.col("position") <= limit)
    last = F.max_by("id", "position").over(Window.partitionBy())
    return page.select(
        F.col("position").cast("int").alias("position"), "id", "name", "email", "has_more",
        F.when(F.col("has_more"), last).alias("next_cursor"))


def top_customers(events: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """Customers with the highest total of ``metric`` (ties by id), ranks 1..k."""
    totals = (events.where(F.col("metric") == metric).groupBy("customer_id")
              .agg(exact_sum(F.col("quantity")).alias("total"), F.count(F.lit(1)).alias("events")))
    w = Window.orderBy(F.col("total").desc(), F.col("customer_id").asc())
    top = totals.orderBy(F.col("total").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total", "events")


def period_usage_ranking(events: DataFrame, subscriptions: DataFrame, metric: str) -> DataFrame:
    """Usage of ``metric`` inside each customer's subscriptions' current periods, any status.
    An event inside two overlapping subscriptions counts twice."""
    subs = per_day(subscriptions.select(F.col("customer_id").alias("_sc"), "current_period_start", "current_period_end"),
                   "current_period_start", "current_period_end")
    e = events.where(F.col("metric") == metric).select("customer_id", "timestamp", "quantity")
    cond = ((F.col("customer_id") == F.col("_sc")) & (day_of(F.col("timestamp")) == F.col("_pday"))
            & (F.col("timestamp") >= F.col("current_period_start"))
            & (F.col("timestamp") < F.col("current_period_end")))
    return (e.join(subs, cond).groupBy("customer_id")
            .agg(exact_sum(F.col("quantity")).alias("used"), F.count(F.lit(1)).alias("pairs")))


def revenue_by_plan(invoices: DataFrame, subscriptions: DataFrame, month_start: int) -> DataFrame:
    """Revenue (cents / 100) and distinct customers per current plan for periods from ``month_start``."""
    inv = latest_by_key(invoices).where(F.col("period_start") >= month_start) \
        .select(F.col("subscription_id").alias("_is"), "amount_cents")
    subs = subscriptions.select(F.col("id").alias("_sid"), "plan_id", "customer_id")
    return (inv.join(subs, F.col("_is") == F.col("_sid")).groupBy("plan_id")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 (F.sum("amount_cents").cast("double") / F.lit(100.0)).alias("revenue"),
                 F.count(F.lit(1)).alias("invoices")))


def daily_usage(events: DataFrame) -> DataFrame:
    """Usage per customer, metric and UTC day; days without events are absent."""
    return (events.withColumn("day", utc_date(F.col("timestamp")))
            .groupBy("customer_id", "metric", "day")
            .agg(exact_sum(F.col("quantity")).alias("quantity"), F.count(F.lit(1)).alias("events")))


def customer_overview(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each customer with each subscription's plan and status, or nulls when it has none."""
    subs = subscriptions.select(F.col("customer_id").alias("_sc"), F.col("id").alias("subscription_id"),
                                "plan_id", "status")
    return (customers.join(subs, F.col("id") == F.col("_sc"), "left")
            .select(F.col("id").alias("customer_id"), "name", "email", "subscription_id", "plan_id", "status"))


def customer_subscriptions(customer_rows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Current subscriptions (any status) of existing customers."""
    ids = customer_rows.select(F.col("id").alias("_cid")).distinct()
    return (subscriptions.join(ids, F.col("customer_id") == F.col("_cid"), "left_semi")
            .select("customer_id", F.col("id").alias("subscription_id"), "plan_id", "status",
                    "current_period_start", "current_period_end", "cancelled_at"))


def _money(cents_col) -> F.Column:
    return F.format_string("$%.2f", cents_col.cast("double") / F.lit(100.0))


def plan_overview(plans: DataFrame, charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """One summary text of each plan's charges, ordered by charge id, joined with ' · '."""
    tier_counts = tiers.dropDuplicates(["id"]).groupBy(F.col("charge_id").alias("_tc")).agg(
        F.count(F.lit(1)).alias("_ntiers"))
    ch = charges.dropDuplicates(["id"]).join(tier_counts, F.col("id") == F.col("_tc"), "left")
    part = (F.when(F.col("model") == "flat", F.concat(F.lit("flat "), _money(F.col("flat_amount"))))
            .when(F.col("model") == "per_unit",
                  F.concat(F.lit("per_unit "), F.col("metric"), F.lit(" "), _money(F.col("unit_price")),
                           F.lit("/unit")))
            .when(F.col("model") == "tiered",
                  F.format_string("tiered %s (%d tiers)", F.col("metric"), F.coalesce(F.col("_ntiers"), F.lit(0))))
            .when(F.col("model") == "package",
                  F.concat(F.lit("package "), F.col("metric"), F.lit(" "), F.col("package_size").cast("string"),
                           F.lit("/"), _money(F.col("unit_price"))))
            .when(F.col("model") == "hybrid", F.concat(F.lit("hybrid "), F.col("metric")))
            .otherwise(F.col("model")))
    parts = ch.groupBy(F.col("plan_id").alias("_cp")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("id"), part.alias("text")))).alias("_parts"))
    cur = latest_by_key(plans)
    joined = cur.join(parts, F.col("id") == F.col("_cp"), "left")
    texts = F.transform(F.coalesce(F.col("_parts"), F.array()), lambda x: x["text"])
    return joined.select(
        F.col("id").alias("plan_id"), "name", "status", "currency",
        F.size(F.coalesce(F.col("_parts"), F.array())).cast("int").alias("charges"),
        F.when(F.size(texts) == 0, F.lit("—")).otherwise(F.array_join(texts, " · ")).alias("summary"))


# --- filters, joins and set operations ----------------------------------------


def filter_admitted_events(events: DataFrame, metrics=("gpu_seconds", "compute_minutes"),
                           low: float = 10, high: float = 100, region_prefix: str = "eu-") -> DataFrame:
    """Distinct (customer, metric, region) of events passing a compound filter, with counts."""
    region = jsonfns.string_member(F.col("properties"), "region")
    rows = (events.where(F.col("metric").isin(*metrics) & F.col("quantity").between(low, high))
            .withColumn("region", region)
            .where(F.col("region").startswith(region_prefix)))
    return rows.groupBy("customer_id", "metric", "region").agg(F.count(F.lit(1)).alias("events"))


def usage_by_plan_charge(events: DataFrame, subscriptions: DataFrame, charges: DataFrame) -> DataFrame:
    """Event-subscription pairs matched to the charges of active plans, per charge.

    Events are first reduced to counts per (customer, metric) so the join carries one
    row per pair of keys, not one per event."""
    active = subscriptions.where(F.col("status") == "active").select(
        F.col("customer_id").alias("_sc"), F.col("plan_id").alias("_sp"))
    per_key = events.groupBy("customer_id", "metric").agg(F.count(F.lit(1)).alias("_n"))
    ch = charges.dropDuplicates(["id"]).where(F.col("metric") != "").select(
        F.col("id").alias("charge_id"), "plan_id", "metric", "model")
    plans_with_subs = active.select(F.col("_sp").alias("_ap")).distinct()
    ch = ch.join(plans_with_subs, F.col("plan_id") == F.col("_ap"), "left_semi")
    pairs = (per_key.join(active, F.col("customer_id") == F.col("_sc"))
             .select(F.col("_sp").alias("_pp"), F.col("metric").alias("_pm"), "customer_id", "_n"))
    matched = ch.join(pairs, (F.col("plan_id") == F.col("_pp")) & (F.col("metric") == F.col("_pm")), "left")
    return matched.groupBy("charge_id", "plan_id", "metric", "model").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("matches"),
        F.count_distinct("customer_id").alias("customers"))


def customers_metered_or_invoiced(events: DataFrame, invoices: DataFrame, start: int, end: int) -> DataFrame:
    """Full outer match of customers metered and invoiced in [start, end)."""
    metered = (events.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
               .groupBy(F.col("customer_id").alias("_m")).agg(F.count(F.lit(1)).alias("events")))
    invoiced = (latest_by_key(invoices).where((F.col("created_at") >= start) & (F.col("created_at") < end))
                .groupBy(F.col("customer_id").alias("_i")).agg(F.count(F.lit(1)).alias("invoices")))
    j = metered.join(invoiced, F.col("_m") == F.col("_i"), "full")
    side = (F.when(F.col("_m").isNotNull() & F.col("_i").isNotNull(), F.lit("both"))
            .when(F.col("_m").isNotNull(), F.lit("metered_only")).otherwise(F.lit("invoiced_only")))
    return j.select(F.coalesce("_m", "_i").alias("customer_id"),
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"), side.alias("side"))


def customers_without_usage(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Current customers whose id is the customer of no stored event."""
    senders = events.select(F.col("customer_id").alias("_ec")).distinct()
    return (customers.join(senders, F.col("id") == F.col("_ec"), "left_anti")
            .select(F.col("id").alias("customer_id"), "name", "created_at"))


def subscription_period_activity(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Events of each subscription's current period (any status), zero rows included."""
    periods = subscriptions.select(F.col("id").alias("_sid"), F.col("customer_id").alias("_sc"),
                                   F.col("current_period_start").alias("_ps"), F.col("current_period_end").alias("_pe"))
    e = events.select("customer_id", "metric", "timestamp")
    cond = ((F.col("customer_id") == F.col("_sc")) & (day_of(F.col("timestamp")) == F.col("_pday"))
            & (F.col("timestamp") >= F.col("_ps")) & (F.col("timestamp") < F.col("_pe")))
    found = e.join(per_day(periods, "_ps", "_pe"), cond).groupBy("_sid").agg(
        F.count("timestamp").alias("events"), F.count_distinct("metric").alias("metrics"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return subscriptions.join(found, F.col("id") == F.col("_sid"), "left").select(
        F.col("id").alias("subscription_id"), "customer_id", "status", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("metrics", F.lit(0)).cast("bigint").alias("metrics"), "first_ts", "last_ts")


def customer_metric_grid(customers: DataFrame, meters: DataFrame, events: DataFrame) -> DataFrame:
    """Every current customer crossed with every active metric, with event counts.

    The cross product is customers x active metrics (a small catalog, broadcast),
    and the counts come from one aggregation of events joined on both keys."""
    metrics = latest_by_key(meters).where(F.col("status") == "active").select(F.col("id").alias("metric"))
    cells = customers.select(F.col("id").alias("customer_id")).crossJoin(metrics)
    counts = events.groupBy(F.col("customer_id").alias("_c"), F.col("metric").alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"))
    j = cells.join(counts, (F.col("customer_id") == F.col("_c")) & (F.col("metric") == F.col("_m")), "left")
    return j.select("customer_id", "metric", F.coalesce("_n", F.lit(0)).cast("bigint").alias("events"))


def above_average_invoices(invoices: DataFrame) -> DataFrame:
    """Current invoices above the mean amount of their currency."""
    cur = latest_by_key(invoices)
    # The mean per currency is an aggregate (one row per currency) joined back, so no
    # currency's invoices are gathered into one window partition.
    avgs = cur.groupBy(F.col("currency").alias("_cur")).agg(
        F.avg(F.col("amount_cents").cast("double")).alias("currency_avg"))
    return (cur.join(avgs, F.col("currency").eqNullSafe(F.col("_cur")))
            .where(F.col("amount_cents") > F.col("currency_avg"))
            .select("id", "customer_id", "currency", "amount_cents", "currency_avg"))


# --- aggregates and statistics ------------------------------------------------


def metric_quantity_summary(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Per-metric event count, exact total, extremes, mean, negatives and distinct customers, for metrics with
    at least ``min_events`` events."""
    agg = events.groupBy("metric").agg(
        F.count(F.lit(1)).alias("events"),
        exact_total(F.col("quantity")).alias("_total"),
        F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity"),
        F.count_if(F.col("quantity") < 0).alias("negatives"),
        F.count_distinct("customer_id").alias("customers"))
    return (agg.where(F.col("events") >= min_events)
            .select("metric", "events", F.col("_total").cast("double").alias("total"), "min_quantity",
                    "max_quantity", (F.col("_total").cast("double") / F.col("events")).alias("avg_quantity"),
                    "negatives", "customers"))


def distinct_customers_per_metric(events: DataFrame) -> DataFrame:
    """Exact number of distinct customers and events per metric."""
    return events.groupBy("metric").agg(F.count_distinct("customer_id").alias("customers"),
                                        F.count(F.lit(1)).alias("events"))


def approx_distinct_customers_per_metric(events: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct customers per metric from a theta sketch: exact up to ``2**log_entries``
    customers, and within about one percent beyond. Sketches merge, so the events are read once."""
    return events.groupBy("metric").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries)).alias("customers"),
        F.count(F.lit(1)).alias("events"))


def exact_percentiles(events: DataFrame, value: str, ps: dict[str, float], key: str = "metric",
                      buckets: int = 256, nearest: bool = False) -> DataFrame:
    """Exact percentiles with linear interpolation (position ``(n - 1) * p``) per ``key``, or
    with ``nearest`` the value at rank ``ceil(n * p)``.

    Rows are reduced to a histogram of (key, value) counts. The distinct values of each
    key are split into ``buckets`` ranges by approximate quantiles (used only to split
    the work); cumulative counts run inside each (key, bucket) and are offset by the
    counts of the lower buckets, so no key's values are ordered in one task. The two
    values around each position are then found with plain aggregates."""
    hist = events.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(F.col(key).alias("_bk")).agg(F.percentile_approx(value, cuts, 10_000).alias("_bounds"))
    h = hist.join(bounds, F.col(key).eqNullSafe(F.col("_bk"))).drop("_bk")
    h = h.withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col(value)))).drop("_bounds")
    per_bucket = h.groupBy(F.col(key).alias("_ok"), F.col("_b").alias("_ob")).agg(F.sum("_c").alias("_bc"))
    below = Window.partitionBy("_ok").orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_bucket.withColumn("_off", F.coalesce(F.sum("_bc").over(below), F.lit(0)))
               .withColumn("_n", F.sum("_bc").over(Window.partitionBy("_ok"))))
    h = h.join(offsets, F.col(key).eqNullSafe(F.col("_ok")) & (F.col("_b") == F.col("_ob")))
    w = Window.partitionBy(key, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = h.withColumn("_cum", F.col("_off") + F.sum("_c").over(w))
    aggs = []
    for name, p in ps.items():
        pos = (F.ceil(F.col("_n") * F.lit(Decimal(str(p)))) - 1 if nearest
               else (F.col("_n") - 1).cast("double") * F.lit(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when(F.col("_cum") > lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") > hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_f")]
    out = hist.groupBy(key).agg(*aggs)
    return out.select(key, *[(F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f"))
                             .alias(n) for n in ps])


def quantity_stats_per_metric(events: DataFrame) -> DataFrame:
    """Sample standard deviation, population variance, exact median and p90, and correlation of quantity with
    time, per metric with at least two events."""
    quantiles = exact_percentiles(events, "quantity", {"median": 0.5, "p90": 0.9}).withColumnRenamed(
        "metric", "_qm")
    agg = events.groupBy("metric").agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("quantity").alias("stddev"), F.var_pop("quantity").alias("variance"),
        F.covar_pop(F.col("quantity"), F.col("timestamp").cast("double")).alias("_cov"),
        F.stddev_pop("quantity").alias("_sq"), F.stddev_pop(F.col("timestamp").cast("double")).alias("_st"))
    # Pearson correlation; null when either side is constant (zero spread).
    corr = F.when((F.col("_sq") > 0) & (F.col("_st") > 0),
                  F.try_divide(F.col("_cov"), F.col("_sq") * F.col("_st")))
    agg = agg.join(quantiles, F.col("metric") == F.col("_qm"), "left")
    return agg.where(F.col("_n") >= 2).select("metric", "stddev", "variance", "median", "p90",
                                              corr.alias("corr_time"))


def approx_quantity_percentiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles (rank error about 1/accuracy of the count); every
    returned value is an observed quantity."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return events.groupBy("metric").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "metric", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def revenue_rollup(invoices: DataFrame, billing_runs: DataFrame) -> DataFrame:
    """Amounts by (currency, plan) with currency subtotals and a grand total (ROLLUP)."""
    runs = billing_runs.dropDuplicates(["id"]).select(F.col("id").alias("_rid"), F.col("plan_id").alias("_rp"))
    cur = latest_by_key(invoices).join(runs, F.col("billing_run_id") == F.col("_rid"), "left")
    agg = cur.rollup("currency", F.col("_rp").alias("plan_id")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount_cents").cast("bigint").alias("amount_cents"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return agg.select("currency", "plan_id", level.alias("level"), "invoices", "amount_cents")


def top_customers_per_metric(events: DataFrame, k: int = 3, buckets: int = 64) -> DataFrame:
    """Top ``k`` customers per metric. Ranking runs first inside (metric, customer hash
    bucket) groups, keeping k per bucket, then over at most ``k * buckets`` rows per
    metric: exact, and no metric's customers meet in one task."""
    totals = events.groupBy("metric", "customer_id").agg(exact_total(F.col("quantity")).alias("_t"))
    order = [F.col("_t").desc(), F.col("customer_id").asc()]
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets))
    local = Window.partitionBy("metric", "_b").orderBy(*order)
    candidates = (totals.withColumn("_b", bucket).withColumn("_lr", F.row_number().over(local))
                  .where(F.col("_lr") <= k))
    all_totals = totals.groupBy(F.col("metric").alias("_m")).agg(F.sum("_t").alias("_all"))
    w = Window.partitionBy("metric").orderBy(*order)
    ranked = (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
              .join(all_totals, F.col("metric") == F.col("_m")))
    return ranked.select(
        "metric", F.col("rank").cast("int").alias("rank"), "customer_id", F.col("_t").cast("double").alias("total"),
        F.when(F.col("_all") == 0, None).otherwise(F.col("_t").cast("double") / F.col("_all").cast("double"))
        .alias("share"))


def daily_change(events: DataFrame) -> DataFrame:
    """Total usage per metric and UTC day with the previous day-with-usage total and the change."""
    day = events.withColumn("day", utc_date(F.col("timestamp"))).groupBy("metric", "day").agg(
        exact_sum(F.col("quantity")).alias("total"))
    w = Window.partitionBy("metric").orderBy("day")
    return (day.withColumn("previous_total", F.lag("total").over(w))
            .withColumn("change", F.col("total") - F.col("previous_total")))


def running_usage(events: DataFrame) -> DataFrame:
    """Per customer and UTC day: the day total, the running total and the trailing seven-calendar-day total."""
    day = events.withColumn("day", utc_date(F.col("timestamp"))).groupBy("customer_id", "day").agg(
        exact_total(F.col("quantity")).alias("_t"))
    w = Window.partitionBy("customer_id").orderBy("day")
    days = F.datediff(F.col("day"), F.lit("1970-01-01"))
    trailing = Window.partitionBy("customer_id").orderBy(days).rangeBetween(-6, 0)
    return day.select(
        "customer_id", "day", F.col("_t").cast("double").alias("total"),
        F.sum("_t").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("running_total"),
        F.sum("_t").over(trailing).cast("double").alias("trailing_7d"))


def submissions_page(meter_events: DataFrame, offset: int = 100, size: int = 50) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of the distinct-seq submission log ordered by quantity (nulls
    last), customer (nulls first) and seq."""
    rows = meter_events.dropDuplicates(["seq"])
    order = [F.col("quantity").desc_nulls_last(), F.col("customer_id").asc_nulls_first(), F.col("seq").asc()]
    page = rows.orderBy(*order).offset(offset).limit(size)
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + F.lit(offset)).cast("int").alias("position"),
                       "seq", "customer_id", "metric", "quantity")


def kept_and_lost_customers(events: DataFrame, first: tuple[int, int], second: tuple[int, int]) -> DataFrame:
    """Customers with events in both ranges (kept), only the first (lost) or only the second (new)."""
    def senders(rng):
        return (events.where((F.col("timestamp") >= rng[0]) & (F.col("timestamp") < rng[1]))
                .select("customer_id").distinct())
    a, b = senders(first), senders(second)
    kept = a.intersect(b).withColumn("status", F.lit("kept"))
    lost = a.subtract(b).withColumn("status", F.lit("lost"))
    new = b.subtract(a).withColumn("status", F.lit("new"))
    return kept.unionByName(lost).unionByName(new)


def email_domains(customers: DataFrame) -> DataFrame:
    """Customers per e-mail domain (after the last @ of the trimmed, lower-cased address) and how many are
    stored with other case or blanks."""
    clean = F.lower(F.btrim("email", F.lit(" \t\n\x0b\x0c\r")))
    at = F.instr(F.reverse(clean), "@")
    domain = F.when(at > 1, F.substring_index(clean, "@", -1))
    return (customers.withColumn("domain", domain)
            .groupBy("domain").agg(F.count(F.lit(1)).alias("customers"),
                                   F.count_if(F.col("email") != clean).alias("mixed_case")))


def weekday_hour_usage(events: DataFrame) -> DataFrame:
    """Events and exact quantity per ISO weekday and UTC hour of event time, with the largest arrival delay in
    whole seconds."""
    delay = ((F.unix_micros(F.col("received_at")) - F.col("timestamp")) / F.lit(1_000_000)).cast("bigint")
    return (events.withColumn("weekday", iso_weekday(F.col("timestamp")))
            .withColumn("hour", utc_hour(F.col("timestamp")))
            .groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("events"),
                                            exact_sum(F.col("quantity")).alias("quantity"),
                                            F.max(delay).alias("max_delay_seconds")))


def quantity_magnitude_buckets(events: DataFrame) -> DataFrame:
    """Event counts and extremes per metric, sign and power of ten of the quantity, judged on its six-decimal
    value."""
    q = as_exact(F.col("quantity"))
    a = F.abs(q)
    sign = F.when(q < 0, "negative").when(q == 0, "zero").otherwise("positive")
    # Exact power of ten on the six-decimal value: digits of the integer part above 1,
    # else the position of the first non-zero decimal digit.
    int_digits = F.length(F.floor(a).cast("string"))
    micros = F.lpad((a * F.lit(1_000_000)).cast("bigint").cast("string"), 6, "0")
    lead_zeros = F.length(F.regexp_extract(micros, r"^(0*)", 1))
    magnitude = (F.when(q == 0, F.lit(None))
                 .when(a >= 1, int_digits - F.lit(1))
                 .otherwise(-(lead_zeros + F.lit(1)))).cast("int")
    return (events.withColumn("sign", sign).withColumn("magnitude", magnitude)
            .groupBy("metric", "sign", "magnitude").agg(
                F.count(F.lit(1)).alias("events"), F.min("quantity").alias("min_quantity"),
                F.max("quantity").alias("max_quantity")))


def tiers_per_charge(charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each tiered charge with its tiers ordered by position, the first bound and whether bounds ascend with
    only the last unbounded."""
    packed = F.struct("position", "up_to", "unit_price", "flat_fee")
    arrays = tiers.dropDuplicates(["id"]).groupBy(F.col("charge_id").alias("_tc")).agg(
        F.array_sort(F.collect_list(packed)).alias("_tiers"))
    empty = F.array().cast("array<struct<position:int,up_to:bigint,unit_price:bigint,flat_fee:bigint>>")
    ch = charges.dropDuplicates(["id"]).where(F.col("model") == "tiered")
    j = ch.join(arrays, F.col("id") == F.col("_tc"), "left").withColumn("tiers", F.coalesce("_tiers", empty))
    n = F.size("tiers")
    # Ascending: each bounded tier's up_to exceeds the previous bound, and only the last is unbounded.
    idx = F.sequence(F.lit(0), n - 1)
    ok_each = F.forall(
        F.when(n > 0, idx).otherwise(F.array().cast("array<int>")),
        lambda i: F.when(F.element_at("tiers", i + 1)["up_to"] < 0, i == n - 1)
        .otherwise((i == 0) | (F.element_at("tiers", i + 1)["up_to"] > F.element_at("tiers", i)["up_to"])))
    return j.select(F.col("id").alias("charge_id"), "plan_id", "metric", "tiers",
                    F.when(n > 0, F.element_at("tiers", 1)["up_to"]).alias("first_bound"),
                    ok_each.alias("ascending"))


def near_plan_limit(usage: DataFrame, periods: DataFrame, charges: DataFrame, tiers: DataFrame,
                    threshold: float = 80.0) -> DataFrame:
    """Active periods whose usage passed ``threshold`` percent of a tiered charge's first bound."""
    first = tiers.dropDuplicates(["id"]).where(F.col("position") == 0).select(
        F.col("charge_id").alias("_tc"), F.col("up_to").alias("first_tier_limit"))
    tiered = (charges.dropDuplicates(["id"]).where(F.col("model") == "tiered")
              .join(first, F.col("id") == F.col("_tc")).where(F.col("first_tier_limit") > 0)
              .select(F.col("id").alias("charge_id"), F.col("plan_id").alias("_cp"), "metric", "first_tier_limit"))
    lines = periods.join(tiered, F.col("plan_id") == F.col("_cp"))
    u = usage.select(F.col("subscription_id").alias("_us"), F.col("metric").alias("_um"), F.col("quantity"))
    j = lines.join(u, (F.col("subscription_id") == F.col("_us")) & (F.col("metric") == F.col("_um")), "left")
    used = F.coalesce(F.col("quantity"), F.lit(0.0))
    pct = F.round(used / F.col("first_tier_limit").cast("double") * F.lit(100.0), 1)
    return (j.select("subscription_id", "customer_id", "charge_id", "metric", used.alias("used"),
                     "first_tier_limit", pct.alias("pct"))
            .where(F.col("pct") > threshold))


def ingest_rate(meter_events: DataFrame) -> DataFrame:
    """Submissions per UTC minute, running total, and per-second rate between readings.

    Minutes without submissions are filled from a generated range between the first
    and last minute, so the calendar is built by Spark, not the driver."""
    from ..functions.timefns import floor_to

    rows = meter_events.dropDuplicates(["seq"]).withColumn("_m", floor_to(F.unix_micros("received_at"), 60_000_000))
    per_min = rows.groupBy("_m").agg(F.count(F.lit(1)).alias("received"))
    bounds = per_min.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    minutes = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(60_000_000))).alias("_cal"))
    filled = minutes.join(per_min, F.col("_cal") == F.col("_m"), "left").select(
        F.col("_cal").alias("_m"), F.coalesce("received", F.lit(0)).cast("bigint").alias("received"))
    w = Window.orderBy("_m")
    total = F.sum("received").over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = filled.withColumn("total", total.cast("bigint"))
    prev = F.lag("total").over(w)
    rate = F.when(prev.isNull(), F.lit(0.0)).otherwise(
        F.greatest((F.col("total") - prev).cast("double") / F.lit(60.0), F.lit(0.0)))
    return out.select(F.timestamp_micros("_m").alias("minute"), "received", "total", rate.alias("per_second"))


def usage_by_property(events: DataFrame, key: str = "region") -> DataFrame:
    """Events and exact quantity per customer, metric and the string value of one top-level property (null when
    absent or not a string)."""
    value = jsonfns.string_member(F.col("properties"), key)
    return (events.withColumn("value", value).groupBy("customer_id", "metric", "value")
            .agg(F.count(F.lit(1)).alias("events"), exact_sum(F.col("quantity")).alias("quantity")))


def tenant_scope(customers: DataFrame, subscriptions: DataFrame, invoices: DataFrame, tenant: str) -> DataFrame:
    """Per current customer of ``tenant``: its subscriptions and current invoices of that tenant."""
    c = customers.where(F.col("tenant_id") == tenant).select(F.col("id").alias("customer_id"))
    s = (subscriptions.where(F.col("tenant_id") == tenant).groupBy(F.col("customer_id").alias("_sc"))
         .agg(F.count(F.lit(1)).alias("subscriptions")))
    i = (latest_by_key(invoices).where(F.col("tenant_id") == tenant).groupBy(F.col("customer_id").alias("_ic"))
         .agg(F.count(F.lit(1)).alias("invoices")))
    j = c.join(s, F.col("customer_id") == F.col("_sc"), "left").join(i, F.col("customer_id") == F.col("_ic"), "left")
    return j.select("customer_id", F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"))


def list_billing_runs(billing_runs: DataFrame, status: str = "pending") -> DataFrame:
    """Run-log groups (subscription, period start) by status: completed if any completed row."""
    runs = billing_runs.dropDuplicates(["id"])
    g = runs.groupBy("subscription_id", "period_start").agg(
        F.max(F.col("status") == "completed").alias("_done"),
        F.max_by(F.struct("id", "customer_id", "plan_id", "period_end", "created_at"),
                 F.when(F.col("status") == "pending", F.col("seq"))).alias("_p"))
    g = g.withColumn("status", F.when(F.col("_done"), "completed").otherwise("pending")).where(
        F.col("status") == status)
    return g.select("subscription_id", F.col("_p.customer_id").alias("customer_id"),
                    F.col("_p.plan_id").alias("plan_id"), "period_start",
                    F.col("_p.period_end").alias("period_end"), "status",
                    F.col("_p.id").alias("run_id"), F.col("_p.created_at").alias("created_at"))


def list_invoices(invoices: DataFrame, status: str = "open") -> DataFrame:
    """Current invoices with the given status."""
    return latest_by_key(invoices).where(F.col("status") == status).select(
        "id", "customer_id", "subscription_id", "currency", "amount_cents", "period_start", "period_end",
        "created_at")


def latency_report(samples: DataFrame, duration_seconds: float) -> DataFrame:
    """Latency percentiles, successes, failures and throughput per endpoint and, for several
    endpoints, in ``TOTAL``.

    ``samples`` has sample_id, endpoint, elapsed_ms, status; rows with one sample_id count once.
    Percentiles are measured values: those at rank ``ceil(n * p)``. Any status outside 200 to
    299 is an error.
    """
    once = samples.dropDuplicates(["sample_id"]).select("endpoint", "elapsed_ms", F.col("status").between(200, 299).alias("_ok"))
    both = once.withColumn("_row", F.explode(F.array(F.struct("endpoint", F.lit(False).alias("total")), F.struct(
        F.lit("TOTAL").alias("endpoint"), F.lit(True).alias("total")))))
    counts = both.groupBy("_row").agg(F.count_if("_ok").alias("ok"), F.count_if(~F.col("_ok")).alias("err"))
    ranks = exact_percentiles(both, "elapsed_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, key="_row", nearest=True)
    several = once.agg(F.count_distinct("endpoint").alias("_endpoints"))
    rows = counts.join(ranks.withColumnRenamed("_row", "_rank"), F.col("_row").eqNullSafe(F.col("_rank"))).crossJoin(several)
    return rows.where(~F.col("_row.total") | (F.col("_endpoints") > 1)).select(
        "_row.endpoint", "p50_ms", "p95_ms", "p99_ms", "ok", "err",
        ((F.col("ok") + F.col("err")) / F.lit(float(duration_seconds))).alias("req_per_sec"))
