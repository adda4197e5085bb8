"""Fixed schemas (Spark DDL) of every table the engine reads or writes, and a typed reader.

Tables are read under these declared schemas and never inferred, so a file with a
drifting schema fails loudly instead of silently changing types. Parquet reads
every column back as nullable; validating operators enforce what must be present.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# --- raw intake -------------------------------------------------------------

METER_EVENTS = (
    "seq bigint, received_at timestamp, event_id string, customer_id string, metric string, "
    "quantity double, timestamp bigint, properties string")

INBOUND_PAYLOADS = (
    "payload_id string, channel string, received_at timestamp, attempt int, body string")

CATALOG_REQUESTS = (
    "request_id bigint, received_at timestamp, kind string, target_id string, body string")

PAYMENT_FEED = (
    "feed_id string, kind string, created_at timestamp, object_id string, plan_id string, payload string")

# --- stored state (change logs: the current version of a key has the highest seq)

CUSTOMER_ROWS = (
    "id string, tenant_id string, name string, email string, stripe_customer_id string, "
    "metadata string, created_at bigint, seq bigint")

METERS = (
    "id string, tenant_id string, display string, aggregation string, status string, "
    "created_at bigint, seq bigint")

PLANS = (
    "id string, tenant_id string, name string, status string, currency string, `interval` string, "
    "created_at bigint, seq bigint")

CHARGES = (
    "id string, tenant_id string, plan_id string, metric string, model string, unit_price bigint, "
    "flat_amount bigint, package_size bigint, display string, seq bigint")

TIERS = (
    "id string, tenant_id string, charge_id string, up_to bigint, unit_price bigint, "
    "flat_fee bigint, position int, seq bigint")

SUBSCRIPTION_ROWS = (
    "id string, tenant_id string, customer_id string, plan_id string, status string, "
    "current_period_start bigint, current_period_end bigint, stripe_subscription_id string, "
    "created_at bigint, cancelled_at bigint, seq bigint")

BILLING_RUNS = (
    "id string, tenant_id string, customer_id string, subscription_id string, plan_id string, "
    "period_start bigint, period_end bigint, status string, invoice_id string, created_at bigint, "
    "completed_at bigint, seq bigint")

INVOICES = (
    "id string, tenant_id string, customer_id string, subscription_id string, billing_run_id string, "
    "stripe_invoice_id string, status string, currency string, amount_cents bigint, "
    "period_start bigint, period_end bigint, created_at bigint, seq bigint")

# --- measurements of the service

REQUEST_SAMPLES = "sample_id bigint, sent_at timestamp, endpoint string, elapsed_ms double, status int"

# --- tables the engine writes ----------------------------------------------

EVENTS = (
    "id string, tenant_id string, customer_id string, metric string, quantity double, "
    "timestamp bigint, properties string, received_at timestamp, seq bigint")

INVOICE_LINE_ITEMS = (
    "id string, tenant_id string, invoice_id string, subscription_id string, charge_id string, "
    "metric string, description string, quantity double, amount_cents bigint, model string")

SCHEMAS: dict[str, str] = {
    "meter_events": METER_EVENTS,
    "inbound_payloads": INBOUND_PAYLOADS,
    "catalog_requests": CATALOG_REQUESTS,
    "signup_requests": CATALOG_REQUESTS,
    "payment_feed": PAYMENT_FEED,
    "customer_rows": CUSTOMER_ROWS,
    "meters": METERS,
    "plans": PLANS,
    "charges": CHARGES,
    "tiers": TIERS,
    "subscription_rows": SUBSCRIPTION_ROWS,
    "billing_runs": BILLING_RUNS,
    "invoices": INVOICES,
    "request_samples": REQUEST_SAMPLES,
}


def table_path(root: str, name: str) -> str:
    """Path of a table folder member: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Store:
    """Lazy handles on the tables of one folder; each table is read on first use."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def read_stored_events(spark: SparkSession, path: str, start: int | None = None,
                       end: int | None = None) -> DataFrame:
    """Stored events (partitioned by UTC ``event_date``) with ``start <= timestamp < end``.

    The date predicate is added explicitly so Parquet partition pruning applies; Spark
    does not derive it from a filter on the microsecond column."""
    from pyspark.sql import functions as F

    from ..functions.timefns import utc_date

    df = spark.read.schema(EVENTS + ", event_date date").parquet(path)
    if start is not None:
        df = df.where((F.col("event_date") >= utc_date(F.lit(start))) & (F.col("timestamp") >= start))
    if end is not None:
        df = df.where((F.col("event_date") <= utc_date(F.lit(end))) & (F.col("timestamp") < end))
    return df
