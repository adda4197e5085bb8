"""Priced lines: every charge of every billed period's plan, priced from its usage.

Charges and tiers are the fixed-size catalog, so the charge table with its tier
arrays is broadcast behind a bounded count; lines then join usage on the
(subscription, metric) key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import pricing as P
from .changelog import existing_ids, latest_by_key


def tier_arrays(tiers: DataFrame) -> DataFrame:
    """charge_id -> tiers: array<struct<position, up_to, unit_price, flat_fee>> sorted by position."""
    packed = F.struct("position", "up_to", "unit_price", "flat_fee")
    return (tiers.dropDuplicates(["id"]).groupBy("charge_id")
            .agg(F.array_sort(F.collect_list(packed)).alias("tiers")))


def charges_with_tiers(charges: DataFrame, tiers: DataFrame) -> DataFrame:
    """Charge rows with their tier array (empty when the charge has none)."""
    arrays = tier_arrays(tiers).withColumnRenamed("charge_id", "_tc")
    joined = charges.dropDuplicates(["id"]).join(arrays, F.col("id") == F.col("_tc"), "left").drop("_tc")
    empty = F.array().cast("array<struct<position:int,up_to:bigint,unit_price:bigint,flat_fee:bigint>>")
    return joined.withColumn("tiers", F.coalesce(F.col("tiers"), empty))


def lines_for_periods(periods: DataFrame, plans: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per (period whose plan exists in any version, charge of that plan)."""
    plan_ids = existing_ids(plans).withColumnRenamed("id", "_plan")
    with_plan = periods.join(plan_ids, F.col("plan_id") == F.col("_plan"), "left_semi")
    cat = charges.select(F.col("id").alias("charge_id"), F.col("plan_id").alias("_cplan"), "metric", "model",
                         "unit_price", "flat_amount", "package_size", "display", "tiers")
    return with_plan.join(cat, F.col("plan_id") == F.col("_cplan"), "inner").drop("_cplan")


def price_lines(periods: DataFrame, usage: DataFrame, plans: DataFrame, charges: DataFrame,
                tiers: DataFrame) -> DataFrame:
    """Price every charge of every period's plan.

    ``usage`` has subscription_id, metric, quantity. Usage without a charge is free;
    a charge without usage prices zero usage. Adds quantity (u), amount_cents,
    tiers_used, packages and description to the period and charge columns. The amount is
    null when it doesn't fit a bigint, or when the usage is unknown and not free.
    """
    cat = charges_with_tiers(charges, tiers)
    lines = lines_for_periods(periods, plans, cat)
    totals = usage.select(F.col("subscription_id").alias("_us"), F.col("period_start").alias("_up"),
                          F.col("metric").alias("_um"), F.col("quantity").alias("_uq"))
    cond = ((F.col("subscription_id") == F.col("_us")) & (F.col("period_start") == F.col("_up"))
            & (F.col("metric") == F.col("_um")))
    priced = lines.join(totals, cond, "left")
    q = F.when(F.col("_us").isNull(), F.lit(0.0)).otherwise(F.col("_uq"))
    fold = P.tier_fold(F.col("quantity"), F.col("tiers"))
    # Only a usage price needs the usage: flat charges, unknown models and free units have an amount anyway.
    by_usage = F.col("model").isin("per_unit", "package", "hybrid") & (F.col("unit_price") != 0)
    u = F.when(by_usage, F.col("quantity")).otherwise(F.coalesce("quantity", F.lit(0.0)))
    return (priced.withColumn("quantity", q).drop("_us", "_up", "_um", "_uq")
            .withColumn("_fold", F.when(F.col("model") == "tiered", fold))
            .withColumn("amount_cents", F.when((F.col("model") == "tiered") & F.col("quantity").isNull(), F.lit(None))
                        .when(F.col("model") == "tiered", F.col("_fold.total"))
                        .otherwise(P.charge_amount(F.col("model"), u, F.col("unit_price"), F.col("flat_amount"),
                                                   F.col("package_size"), F.col("tiers"))))
            .withColumn("tiers_used", F.coalesce(F.col("_fold.used"), F.lit(0))).drop("_fold")
            .withColumn("packages", P.packages(F.col("quantity"), F.col("package_size")))
            .withColumn("description", P.describe(F.col("model"), F.col("display"), F.col("quantity"),
                                                  F.col("unit_price"))))


def current_plans(plans: DataFrame) -> DataFrame:
    """Latest version of every plan."""
    return latest_by_key(plans)
