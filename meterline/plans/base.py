"""Shared inputs of the named jobs: the table store and the admitted events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import admission
from ..operators.changelog import latest_by_key
from ..sources.tables import Store

# Billing instant of the scheduled pass: 2026-06-01 00:00 UTC in Unix microseconds.
AS_OF = 1_780_272_000_000_000
# Calendar months used by monthly reports (Unix microseconds, UTC).
APRIL_2026 = (1_775_001_600_000_000, 1_777_593_600_000_000)
MAY_2026 = (1_777_593_600_000_000, 1_780_272_000_000_000)


def store(spark: SparkSession, root: str) -> Store:
    """Lazy typed handles on the tables of a folder."""
    return Store(spark, root)


# Session setting naming a stored events table (written by ``jobs.ingest_http_job``). When
# set, named jobs read it instead of re-running admission over the submission log.
EVENTS_PATH_SETTING = "meterline.events.path"


def admitted_events(s: Store, start: int | None = None, end: int | None = None) -> DataFrame:
    """Stored events: HTTP submissions that pass admission, first submission per id.

    Admission runs over the submission log unless ``meterline.events.path`` names a
    stored events table, which is then read directly (admit once, report many). A caller
    that needs only ``start <= timestamp < end`` says so: other days are then not read
    from the stored table. Callers still filter, as admission returns every event."""
    from ..sources.tables import read_stored_events

    path = s.spark.conf.get(EVENTS_PATH_SETTING, None)
    if path:
        return read_stored_events(s.spark, path, start, end).drop("event_date")
    admitted, _ = admission.admit_http(s.meter_events, s.customer_rows, s.meters)
    return admitted


def events_of_periods(s: Store, periods: DataFrame) -> DataFrame:
    """Admitted events for metering ``periods``; of a stored table only the days they span."""
    if not s.spark.conf.get(EVENTS_PATH_SETTING, None):
        return admitted_events(s)
    span = periods.agg(F.min("period_start").alias("start"), F.max("period_end").alias("end")).first()
    return admitted_events(s, span.start or 0, span.end or 0)


def current_customers(s: Store) -> DataFrame:
    """Latest version of every customer."""
    return latest_by_key(s.customer_rows)


def current_subscriptions(s: Store) -> DataFrame:
    """Latest version of every subscription."""
    return latest_by_key(s.subscription_rows)


# Reference SQL (DuckDB dialect) for the admitted events, as a CTE prefix over the
# raw tables registered under their names; tests compare the Spark jobs with it.
ADMITTED_EVENTS_SQL = """
WITH judged AS (
  SELECT m.*,
    CASE
      WHEN event_id IS NULL OR event_id = '' OR customer_id IS NULL OR customer_id = ''
        OR metric IS NULL OR metric = '' OR quantity IS NULL OR "timestamp" IS NULL THEN 'field'
      WHEN "timestamp" > epoch_us(received_at) + 60000000 THEN 'future'
      WHEN "timestamp" < epoch_us(received_at) - 86400000000 THEN 'past'
      WHEN customer_id NOT IN (SELECT id FROM customer_rows WHERE id IS NOT NULL) THEN 'customer'
      WHEN metric NOT IN (SELECT id FROM meters WHERE id IS NOT NULL) THEN 'metric'
    END AS failure
  FROM meter_events m
),
admitted AS (
  SELECT event_id AS id, 'default' AS tenant_id, customer_id, metric, quantity, "timestamp",
         COALESCE(CAST(json(properties) AS VARCHAR), '{}') AS properties, received_at, seq
  FROM judged WHERE failure IS NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
),
current_subscriptions AS (
  SELECT * FROM subscription_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
"""

INGEST_HTTP_EVENTS_SQL = ADMITTED_EVENTS_SQL + "SELECT * FROM admitted"
