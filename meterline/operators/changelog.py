"""Current state of append-only change logs.

Every stored table is a log of row versions: an update writes the whole row
again under the same key with a higher ``seq``. The current state of a key is
its version with the highest ``seq``; rows repeated with one ``seq`` are copies.

``max_by`` runs as a partial aggregate before the shuffle, so a key written many
times costs one row per map task, not one row per version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(changes: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq") -> DataFrame:
    """One row per key: the version with the highest ``order`` value, all columns unchanged."""
    keys = list(keys)
    values = [c for c in changes.columns if c not in keys]
    # One max_by per column (versions with one seq are copies, so all columns come from
    # the same version); unused columns are pruned before the shuffle.
    latest = changes.groupBy(*keys).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in values])
    return latest.select(*changes.columns)


def distinct_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that repeat one key (the tables promise such rows are copies)."""
    return rows.dropDuplicates(list(keys))


def existing_ids(changes: DataFrame, key: str = "id") -> DataFrame:
    """Distinct keys of a change log, any version or status: the existence test."""
    return changes.select(F.col(key).alias(key)).where(F.col(key).isNotNull()).distinct()


def current_with_status(changes: DataFrame, status: str) -> DataFrame:
    """Current rows whose status is ``status``."""
    return latest_by_key(changes).where(F.col("status") == status)
