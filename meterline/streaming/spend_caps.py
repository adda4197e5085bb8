"""Spend caps: the event with which a subscription's usage charges first pass a cap.

Spending is what the charges of a period cost above their price for no usage. An event changes
the usage of one metric, so it adds the metric's price after it less the price before it, and
spending is the running sum of these steps in order of arrival. Running sums are taken per hour
of arrival on top of the hours before, so a subscription with most events is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import as_exact, whole_sum
from ..functions.pricing import charge_amount
from ..operators.changelog import existing_ids
from ..operators.pricing import charges_with_tiers
from ..operators.usage import active_periods, events_in_periods
from ..sources.tables import EVENTS
from .intake import _run, read_earlier, stored_by, write_batch

CAP_CENTS = 1_000
ARRIVAL = ["received_at", "seq", "id"]
USAGE = "subscription_id string, metric string, quantity decimal(38,6), events bigint"
NOTICES = ("subscription_id string, customer_id string, plan_id string, event_id string, capped_at timestamp, "
           "capped_cents bigint, events_then bigint")


def metric_charges(charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """The charges of each plan and metric as one array."""
    terms = F.struct("model", "unit_price", "flat_amount", "package_size", "tiers")
    return charges_with_tiers(charges, tiers).groupBy("plan_id", "metric").agg(F.collect_list(terms).alias("charges"))


def usage_cents(usage: Column, charges: Column) -> Column:
    """What ``charges`` cost at this usage above their price for none; free without charges, null out of range."""

    def add(total: Column, c: Column) -> Column:
        def amount(u: Column) -> Column:
            return charge_amount(c["model"], u, c["unit_price"], c["flat_amount"], c["package_size"], c["tiers"])

        return F.try_add(total, F.try_subtract(amount(usage), amount(F.lit(0.0))))

    return F.when(charges.isNull(), F.lit(0).cast("bigint")).otherwise(F.aggregate(charges, F.lit(0).cast("bigint"), add))


def running_totals(rows: DataFrame, keys: list[str], totals: dict[str, str]) -> DataFrame:
    """Add for each ``name: column`` of ``totals`` the column's sum over the key's rows so far, this one
    included. A sum is null from the first null on. ``rows`` has the ``hour`` of arrival."""

    def so_far(column: str, window) -> Column:
        whole = F.count(column).over(window) == F.count(F.lit(1)).over(window)
        return F.when(whole, F.coalesce(F.try_sum(column).over(window), F.lit(0)))

    hours = rows.groupBy(*keys, "hour").agg(*[whole_sum(F.col(c)).alias(f"_{name}") for name, c in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "hour", *[so_far(f"_{name}", earlier).alias(f"_{name}") for name in totals])
    inside = Window.partitionBy(*keys, "hour").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(hours, [*keys, "hour"]).select(
        *rows.columns, *[(F.col(f"_{name}") + so_far(c, inside)).alias(name) for name, c in totals.items()])


def spending(usage: DataFrame, periods: DataFrame, prices: DataFrame) -> DataFrame:
    """Cents spent and events counted per subscription, from its usage by metric."""
    priced = usage.join(periods.select("subscription_id", "plan_id"), "subscription_id").join(prices, ["plan_id", "metric"], "left")
    return priced.groupBy("subscription_id").agg(
        whole_sum(usage_cents(F.col("quantity").cast("double"), F.col("charges"))).alias("cents"), F.sum("events").alias("counted"))


def caps_passed(counted: DataFrame, before: DataFrame, periods: DataFrame, prices: DataFrame, cap: int) -> DataFrame:
    """The first of the ``counted`` events after which a subscription's spending is above ``cap``.

    ``before`` holds the usage of all events that came earlier."""
    rows = counted.withColumn("hour", F.date_trunc("hour", "received_at")).withColumn("exact", as_exact(F.col("quantity")))
    rows = running_totals(rows, ["subscription_id", "metric"], {"added": "exact"})
    known = before.select("subscription_id", "metric", F.col("quantity").alias("earlier"), F.col("events").alias("known"))
    rows = rows.join(known, ["subscription_id", "metric"], "left").join(prices, ["plan_id", "metric"], "left")
    after = F.when(F.col("known").isNull(), F.lit(0)).otherwise(F.col("earlier")) + F.col("added")
    step = F.try_subtract(usage_cents(after.cast("double"), F.col("charges")),
                          usage_cents((after - F.col("exact")).cast("double"), F.col("charges")))
    rows = rows.select("subscription_id", "customer_id", "plan_id", "hour", *ARRIVAL, step.alias("step"), F.lit(1).alias("one"))
    rows = running_totals(rows, ["subscription_id"], {"spent": "step", "place": "one"})
    rows = rows.join(spending(before, periods, prices), "subscription_id", "left")
    start = F.when(F.col("counted").isNull(), F.lit(0)).otherwise(F.col("cents"))
    rows = rows.withColumn("spent", F.try_add(start, F.col("spent"))).where(F.col("spent") > cap)
    notice = F.struct("customer_id", "plan_id", F.col("id").alias("event_id"), F.col("received_at").alias("capped_at"),
                      F.col("spent").alias("capped_cents"), (F.coalesce("counted", F.lit(0)) + F.col("place")).alias("events_then"))
    return rows.groupBy("subscription_id").agg(F.min_by(notice, F.struct(*ARRIVAL)).alias("n")).select("subscription_id", "n.*")


def spend_caps(spark: SparkSession, intake: dict[str, str], subscription_rows: DataFrame, plans: DataFrame, charges: DataFrame,
               tiers: DataFrame, out: str, cap: int = CAP_CENTS, batches_per_trigger: int = 10_000) -> DataFrame:
    """Watch the events of an HTTP intake (the paths it returned) and write one notice to ``cap_notices``
    when a subscription's spending in its current period first passes ``cap`` cents.

    Intake batches are taken whole and in order, so it doesn't matter how many come at a time. Each
    batch stores the usage so far per subscription and metric in ``cap_usage``; the next reads that
    and no earlier events. Older parts of ``cap_usage`` are not read again. Returns, for each
    subscription that passed the cap, the event, the spending right after it, how many events
    followed and the spending after them all.
    """
    periods = active_periods(subscription_rows)
    periods = periods.join(existing_ids(plans).withColumnRenamed("id", "plan_id"), "plan_id", "left_semi")
    prices = metric_charges(charges, tiers)
    usage_path, notices_path = f"{out}/cap_usage", f"{out}/cap_notices"

    def handle(batch: DataFrame, batch_id: int) -> None:
        taken = [r.batch_id for r in batch.select("batch_id").distinct().collect()]  # one number for each intake batch
        events = spark.read.schema(f"{EVENTS}, batch_id bigint").parquet(intake["events"]).where(F.col("batch_id").isin(taken))
        counted = events_in_periods(events.select("customer_id", "metric", "quantity", "timestamp", *ARRIVAL), periods).persist()
        before = stored_by(spark, usage_path, batch_id - 1, USAGE)
        passed = caps_passed(counted, before, periods, prices, cap)
        told = read_earlier(spark, notices_path, batch_id)
        write_batch(passed if told is None else passed.join(told, "subscription_id", "left_anti"), notices_path, batch_id)
        own = counted.select("subscription_id", "metric", as_exact(F.col("quantity")).cast("decimal(38,6)").alias("quantity"),
                             F.lit(1).cast("bigint").alias("events"))
        write_batch(before.unionByName(own).groupBy("subscription_id", "metric").agg(
            whole_sum(F.col("quantity")).alias("quantity"), F.sum("events").alias("events")), usage_path, batch_id)
        counted.unpersist()

    stream = (spark.readStream.schema("written bigint, batch_id bigint").option("maxFilesPerTrigger", batches_per_trigger)
              .parquet(intake["progress"]))
    _run(stream, handle, f"{out}/_caps_checkpoint")
    stored = read_earlier(spark, usage_path, 1 << 62)
    if stored is None:
        return spark.createDataFrame([], NOTICES.replace("events_then", "later_events") + ", final_cents bigint")
    newest = stored.agg(F.max("batch_id")).first()[0]
    told = read_earlier(spark, notices_path, 1 << 62)
    told = spark.createDataFrame([], NOTICES) if told is None else told.drop("batch_id")
    return told.join(spending(stored_by(spark, usage_path, newest, USAGE), periods, prices), "subscription_id").select(
        "subscription_id", "customer_id", "plan_id", "event_id", "capped_at", "capped_cents",
        (F.col("counted") - F.col("events_then")).alias("later_events"), F.col("cents").alias("final_cents"))
