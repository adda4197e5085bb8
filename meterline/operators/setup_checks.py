"""Faults of the catalog that make an invoice fail or leave usage uncharged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.pricing import MODELS
from .changelog import existing_ids, latest_by_key
from .pricing import charges_with_tiers


def check_billing_setup(subscriptions: DataFrame, customer_rows: DataFrame, meters: DataFrame, plans: DataFrame,
                        charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per problem and subscription or charge that has it: problem, object_id, plan_id and
    subscriptions, the number of active subscriptions it touches.

    ``subscriptions`` holds current rows; only active ones are checked. Ids compare exactly."""
    active = subscriptions.where(F.col("status") == "active").select("id", "plan_id", "customer_id")
    plan_ids = existing_ids(plans).select(F.col("id").alias("_plan"))
    customers = latest_by_key(customer_rows).select(F.col("id").alias("_customer"), "stripe_customer_id")
    found = (active.join(plan_ids, F.col("plan_id") == F.col("_plan"), "left")
             .join(customers, F.col("customer_id") == F.col("_customer"), "left"))
    of_subscription = _problems(found, {
        "missing_plan": F.col("_plan").isNull(), "missing_customer": F.col("_customer").isNull(),
        "unlinked_customer": F.col("stripe_customer_id") == ""}).withColumn("subscriptions", F.lit(1).cast("bigint"))

    known = existing_ids(meters).select(F.col("id").alias("_metric"))
    priced = charges_with_tiers(charges, tiers).join(known, F.col("metric") == F.col("_metric"), "left")
    tiered = F.col("model") == "tiered"
    # A negative bound is infinite, so nothing lies above it.
    bound = F.transform("tiers", lambda t: F.when(t["up_to"] < 0, F.lit(None)).otherwise(t["up_to"]))
    rises = lambda low, high: low.isNotNull() & (high.isNull() | (high > low))
    pairs = F.zip_with(F.slice(bound, 1, F.greatest(F.size("tiers") - 1, F.lit(0))),
                       F.slice(bound, 2, F.greatest(F.size("tiers") - 1, F.lit(0))), lambda low, high: rises(low, high))
    of_charge = _problems(priced, {
        "unknown_metric": (F.col("metric") != "") & F.col("_metric").isNull(), "unknown_model": ~F.col("model").isin(*MODELS),
        "no_package_size": (F.col("model") == "package") & (F.col("package_size") <= 0),
        "no_tiers": tiered & (F.size("tiers") == 0), "unordered_tiers": tiered & F.exists(pairs, lambda up: ~up),
        "bounded_tiers": tiered & (F.try_element_at("tiers", F.lit(-1))["up_to"] >= 0)})
    users = active.groupBy(F.col("plan_id").alias("_used")).agg(F.count("*").alias("subscriptions"))
    of_charge = of_charge.join(users, F.col("plan_id") == F.col("_used"), "left").drop("_used")
    return of_subscription.unionByName(of_charge.withColumn("subscriptions", F.coalesce("subscriptions", F.lit(0)).cast("bigint")))


def _problems(rows: DataFrame, problems: dict[str, F.Column]) -> DataFrame:
    """A row for each problem that a row of ``rows`` has."""
    named = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in problems.items())))
    return rows.select(F.explode(named).alias("problem"), F.col("id").alias("object_id"), "plan_id")
