"""Bounded, repeatable samples for fitting models, and hold-out marks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether ``key`` falls into the fold that models must not learn from (a null key: as '')."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds)) == fold


def bounded_sample(rows: DataFrame, size: int, *by: str) -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of the columns ``by``; all rows of a smaller table."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(*by, F.lit("sample")), F.lit(1 << 30)) < int(size / total * (1 << 30)))
