"""Catalog jobs: bulk customer, metric, plan and subscription requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as C
from .base import current_customers, current_subscriptions, store


def create_customers(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each customer creation request, with the created rows."""
    s = store(spark, root)
    return C.create_customers(s.catalog_requests, s.customer_rows)


def patch_customers(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each customer patch with the profile right after it."""
    s = store(spark, root)
    return C.patch_customers(s.catalog_requests, current_customers(s))


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer table after applying creations and patches in arrival order."""
    s = store(spark, root)
    return C.upsert_customers(s.catalog_requests, current_customers(s))


def lookup_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Answers to customer and metric fetch requests."""
    s = store(spark, root)
    return C.lookup_by_id(s.catalog_requests, s.customer_rows, s.meters)


def create_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each metric creation request."""
    s = store(spark, root)
    return C.create_metrics(s.catalog_requests, s.meters).drop("created_at")


def archive_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each metric archive request."""
    s = store(spark, root)
    return C.archive_metrics(s.catalog_requests, s.meters)


def create_plans(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each plan document."""
    s = store(spark, root)
    return C.create_plans(s.catalog_requests, s.plans).drop("name", "created_at")


def flatten_charges(spark: SparkSession, root: str) -> DataFrame:
    """Stored charge rows of every submitted plan document."""
    return C.flatten_charges(store(spark, root).catalog_requests)


def flatten_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Stored tier rows of every valid tiered charge."""
    return C.flatten_tiers(store(spark, root).catalog_requests)


def archive_plans(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each plan archive request."""
    s = store(spark, root)
    return C.archive_plans(s.catalog_requests, s.plans)


def create_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each subscription creation request with its first period."""
    s = store(spark, root)
    return C.create_subscriptions(s.catalog_requests, s.customer_rows, s.plans,
                                  s.subscription_rows).drop("stripe_subscription_id")


def change_plan(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each plan change request."""
    s = store(spark, root)
    return C.change_plan(s.catalog_requests, s.plans, current_subscriptions(s))


def cancel_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each cancellation request."""
    s = store(spark, root)
    return C.cancel_subscriptions(s.catalog_requests, current_subscriptions(s))


def apply_catalog_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog request's outcome, all kinds applied together in request order:
    request_id, kind, target, status, code. Lookups report found or not_found.

    The job form that also appends the new versions is
    :func:`meterline.plans.jobs.apply_catalog_job`."""
    from ..operators.catalog_service import apply_all

    s = store(spark, root)
    batch = apply_all(s.catalog_requests, s.customer_rows, s.meters, s.plans, s.charges, s.subscription_rows)
    return batch.outcomes


# Reference SQL (DuckDB) over the raw tables registered under their names.
LOOKUP_BY_ID_SQL = """
SELECT r.request_id, r.kind, r.target_id,
       (c.id IS NOT NULL OR m.id IS NOT NULL) AS found, COALESCE(c.name, m.display) AS label
FROM catalog_requests r
LEFT JOIN (SELECT * FROM customer_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c
  ON r.kind = 'get_customer' AND r.target_id = c.id
LEFT JOIN (SELECT * FROM (SELECT * FROM meters QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
           WHERE status = 'active') m
  ON r.kind = 'get_metric' AND r.target_id = m.id
WHERE r.kind IN ('get_customer', 'get_metric')
"""


def nest_plans(spark: SparkSession, root: str) -> DataFrame:
    """Each current plan rebuilt as a plan document (JSON) from plans, charges and tiers."""
    s = store(spark, root)
    return C.nest_plans(s.plans, s.charges, s.tiers)
