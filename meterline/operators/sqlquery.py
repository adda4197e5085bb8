"""Read-only SQL over the billing tables.

Tables are registered as temporary views under their SQL names; the caller's text
must start with SELECT, WITH, EXPLAIN or SHOW, and its parsed plan (read through
``EXPLAIN EXTENDED``, which parses without running) must contain no write or DDL
node, so ``WITH ... INSERT OVERWRITE DIRECTORY`` and similar are refused.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

ALLOWED_PREFIXES = ("select", "with", "explain", "show")
_WRITE_NODES = re.compile(
    r"^\W*'?(Insert|Create|Drop|Alter|Truncate|Delete|Update|Merge|Replace|Cache|Uncache|Refresh|"
    r"SetCommand|ResetCommand|AddJar|AddFile|LoadData|Analyze|Repair|Overwrite)\w*", re.IGNORECASE | re.MULTILINE)


class ReadOnlyViolation(ValueError):
    pass


def register_views(views: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its SQL name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def check_read_only(spark: SparkSession, text: str) -> None:
    """Raise ReadOnlyViolation unless the text is a read-only SELECT, WITH, EXPLAIN or SHOW statement."""
    stripped = text.strip().lower()
    if not stripped.startswith(ALLOWED_PREFIXES):
        raise ReadOnlyViolation("only SELECT, WITH, EXPLAIN and SHOW are allowed")
    if stripped.startswith(("explain", "show")):
        return
    plan = spark.sql(f"EXPLAIN EXTENDED {text}").collect()[0][0]
    parsed = plan.split("== Analyzed Logical Plan ==")[0]
    if _WRITE_NODES.search(parsed):
        raise ReadOnlyViolation("statement writes or changes the catalog")


def run_sql(spark: SparkSession, views: dict[str, DataFrame], text: str) -> DataFrame:
    """Register ``views`` and run a read-only statement; returns the lazy result."""
    register_views(views)
    check_read_only(spark, text)
    return spark.sql(text)
