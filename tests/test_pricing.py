"""Pricing edges: each charge model at usages on and around its boundaries."""

import pytest
from pyspark.sql import functions as F

from meterline.functions import pricing as P

TIER = "array<struct<position:int,up_to:bigint,unit_price:bigint,flat_fee:bigint>>"


def tiers_literal(tiers):
    return F.array(*[F.struct(F.lit(i).alias("position"), F.lit(u).cast("bigint").alias("up_to"),
                              F.lit(p).cast("bigint").alias("unit_price"), F.lit(f).cast("bigint").alias("flat_fee"))
                     for i, (u, p, f) in enumerate(tiers)]).cast(TIER)


def price(spark, model, usages, unit_price=0, flat_amount=0, package_size=0, tiers=()):
    df = spark.createDataFrame([(float(u),) for u in usages], "u double")
    t = tiers_literal(tiers) if tiers else F.array().cast(TIER)
    out = df.select("u", P.charge_amount(F.lit(model), F.col("u"), F.lit(unit_price).cast("bigint"),
                                         F.lit(flat_amount).cast("bigint"), F.lit(package_size).cast("bigint"),
                                         t).alias("a"))
    return {r.u: r.a for r in out.collect()}


def test_per_unit_rounds_half_away_from_zero(spark):
    assert price(spark, "per_unit", [0, 0.49, 2.5, -2.5], unit_price=1) == {0: 0, 0.49: 0, 2.5: 3, -2.5: -3}
    assert price(spark, "per_unit", [1.005], unit_price=100) == {1.005: 100}


def test_package_counts_started_packages(spark):
    got = price(spark, "package", [0, 1, 1000, 1001, -1, -1500], unit_price=10, package_size=1000)
    assert got == {0: 0, 1: 10, 1000: 10, 1001: 20, -1: 0, -1500: -10}
    assert price(spark, "package", [50], unit_price=10, package_size=0) == {50: 0}


def test_only_amounts_beyond_a_bigint_have_no_price(spark):
    got = price(spark, "package", [2e14, 1e19, 1e29], unit_price=10, package_size=10**9)  # bytes, sold by the gigabyte
    assert got == {2e14: 2_000_000, 1e19: 10**11, 1e29: None}
    assert price(spark, "per_unit", [1e18, 1e19], unit_price=1) == {1e18: 10**18, 1e19: None}
    assert price(spark, "hybrid", [1e30], unit_price=0, flat_amount=7) == {1e30: 7}
    assert price(spark, "tiered", [1e15, 1e19], tiers=[(10, 1, 0), (-1, 2, 3)]) == {1e15: 2 * (10**15 - 10) + 13, 1e19: None}


def test_hybrid_has_no_allowance(spark):
    assert price(spark, "hybrid", [0, 1.5], unit_price=3, flat_amount=500) == {0: 500, 1.5: 505}


@pytest.mark.parametrize("tiers,expected", [
    ([(10, 0, 0), (100, 2, 0), (-1, 1, 0)],
     {-5: 0, 0: 0, 10: 0, 10.25: 1, 25: 30, 100: 180, 100.5: 181, 150: 230}),
    ([(10, 5, 100), (20, 3, 50)], {0: 0, 10: 150, 10.25: 201, 10.5: 202, 25: 230, 150: 230}),
    ([(100, 2, 0), (10, 1, 7), (-1, 3, 0)], {25: 50, 100: 200, 100.5: 389, 150: 537}),
])
def test_graduated_tiers(spark, tiers, expected):
    assert price(spark, "tiered", list(expected), tiers=tiers) == expected


def test_unknown_model_and_empty_tiers_cost_nothing(spark):
    assert price(spark, "volume", [50], unit_price=7) == {50: 0}
    assert price(spark, "tiered", [50]) == {50: 0}


def test_default_descriptions(spark):
    df = spark.createDataFrame([(m,) for m in ["flat", "per_unit", "package", "hybrid", "tiered", "legacy"]],
                               "model string")
    out = df.select("model", P.describe(F.col("model"), F.lit(""), F.lit(12.0), F.lit(25).cast("bigint"))
                    .alias("d")).collect()
    got = {r.model: r.d for r in out}
    assert got == {"flat": "Flat fee", "per_unit": "12.0000 units × $0.250000/unit",
                   "package": "Package usage (12 units)", "hybrid": "Base fee + 12.0000 units",
                   "tiered": "Tiered usage (12.0000 units)", "legacy": "legacy usage"}
