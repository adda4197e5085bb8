"""Charge pricing as Column expressions: flat, per-unit, package, hybrid, tiered.

Usage ``u`` is a double (an exact decimal total converted once). All arithmetic
is in double; every rounding is half away from zero to whole cents. Amounts for
unknown models are 0; an amount is null when usage is unknown or the amount passes a bigint. No UDF is involved: the graduated-tier rule is a fold
(``aggregate``) over the charge's tier array sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import cents

MODELS = ("flat", "per_unit", "package", "hybrid", "tiered")


def per_unit_amount(u: Column, unit_price: Column) -> Column:
    """round(u * unit_price) in cents."""
    return cents(u * unit_price)


def packages(u: Column, package_size: Column) -> Column:
    """Whole packages started; 0 when the package size is not positive."""
    started = u / F.when(package_size > 0, package_size).cast("double")
    return F.when(package_size <= 0, F.lit(0).cast("bigint")).when(F.abs(started) < 2.0**63, F.ceil(started))


def package_amount(u: Column, package_size: Column, unit_price: Column) -> Column:
    """Whole packages started times the package price."""
    return F.try_multiply(packages(u, package_size), unit_price)


def hybrid_amount(u: Column, flat_amount: Column, unit_price: Column) -> Column:
    """Base fee plus round(u * unit_price); no allowance."""
    return F.try_add(flat_amount, cents(u * unit_price))


def tier_fold(u: Column, tiers: Column) -> Column:
    """Graduated pricing over ``tiers``: array<struct<position, up_to, unit_price, flat_fee>>.

    Visit tiers by position while unpriced usage ``r`` is positive. A tier's bound is
    ``up_to`` (infinite when negative); it takes ``t = min(bound - b, r)`` units, adds
    ``round(t * unit_price) + flat_fee`` and moves the lower edge ``b`` to its bound.
    Returns struct<total bigint, used int> (``used`` counts the tiers visited).
    Usage at or below zero costs nothing; descending bounds give negative widths,
    priced as they stand.
    """
    start = F.struct(
        u.cast("double").alias("r"),
        F.lit(0.0).alias("b"),
        F.lit(0).cast("bigint").alias("total"),
        F.lit(0).alias("used"),
    )

    def step(acc: Column, tier: Column) -> Column:
        bound = F.when(tier["up_to"] < 0, F.lit(float("inf"))).otherwise(tier["up_to"].cast("double"))
        t = F.least(bound - acc["b"], acc["r"])
        priced = F.struct(
            (acc["r"] - t).alias("r"),
            bound.alias("b"),
            F.try_add(F.try_add(acc["total"], cents(t * tier["unit_price"].cast("double"))), tier["flat_fee"]).alias("total"),
            (acc["used"] + F.lit(1)).alias("used"),
        )
        return F.when(acc["r"] > 0, priced).otherwise(acc)

    folded = F.aggregate(F.coalesce(F.array_sort(tiers), F.array()), start, step)
    return F.struct(folded["total"].alias("total"), folded["used"].alias("used"))


def charge_amount(model: Column, u: Column, unit_price: Column, flat_amount: Column,
                  package_size: Column, tiers: Column) -> Column:
    """Price of one charge at usage ``u``, by model; unknown models cost 0."""
    return (F.when(model == "flat", flat_amount)
            .when(model == "per_unit", per_unit_amount(u, unit_price))
            .when(model == "package", package_amount(u, package_size, unit_price))
            .when(model == "hybrid", hybrid_amount(u, flat_amount, unit_price))
            .when(model == "tiered", tier_fold(u, tiers)["total"])
            .otherwise(F.lit(0).cast("bigint")))


def describe(model: Column, display: Column, u: Column, unit_price: Column) -> Column:
    """Invoice text: the charge's display text, or a per-model default with the usage."""
    default = (F.when(model == "flat", F.lit("Flat fee"))
               .when(model == "per_unit",
                     F.format_string("%.4f units × $%.6f/unit", u, unit_price.cast("double") / F.lit(100.0)))
               .when(model == "package", F.format_string("Package usage (%.0f units)", u))
               .when(model == "hybrid", F.format_string("Base fee + %.4f units", u))
               .when(model == "tiered", F.format_string("Tiered usage (%.4f units)", u))
               .otherwise(F.concat(model, F.lit(" usage"))))
    return F.when(F.coalesce(display, F.lit("")) != "", display).otherwise(default)
