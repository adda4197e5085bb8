"""Admission of usage events: field, time-window and reference checks, first-wins
deduplication and normalization into stored event rows.

A submission is judged by the first rule it fails, in this order:

1. ``event_id``, ``customer_id``, ``metric`` null or ``''`` (no trimming: ``' '`` passes);
2. ``quantity`` null, then ``timestamp`` null;
3. ``timestamp`` more than 60 s after arrival, then more than 24 h before it (both edges pass);
4. ``customer_id`` equal to no customer id, then ``metric`` equal to no metric id
   (archived metrics pass; ids match exactly).

Among passing submissions each event id is kept once, for all time and whatever
its customer: the earliest submission wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_TENANT, MAX_FUTURE_MICROS, MAX_PAST_MICROS
from ..functions import jsonfns
from .changelog import existing_ids

REQUIRED_TEXT = ("event_id", "customer_id", "metric")
REQUIRED_VALUE = ("quantity", "timestamp")


def first_missing_field() -> Column:
    """Name of the first missing required field, null when all are present."""
    expr = F.lit(None).cast("string")
    for name in reversed(REQUIRED_VALUE):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr)
    for name in reversed(REQUIRED_TEXT):
        expr = F.when(F.col(name).isNull() | (F.col(name) == ""), F.lit(name)).otherwise(expr)
    return expr


def time_window_error(timestamp: Column, arrival_micros: Column, with_value: bool = True) -> Column:
    """Message for an event time outside [arrival - 24 h, arrival + 60 s], else null."""
    if with_value:
        future = F.format_string("timestamp %d is more than 60 seconds in the future", timestamp)
        past = F.format_string("timestamp %d is more than 24 hours in the past", timestamp)
    else:
        future = F.lit("timestamp is more than 60 seconds in the future")
        past = F.lit("timestamp is more than 24 hours in the past")
    return (F.when(timestamp > arrival_micros + F.lit(MAX_FUTURE_MICROS), future)
            .when(timestamp < arrival_micros - F.lit(MAX_PAST_MICROS), past))


def unknown_customers(rows: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """The distinct customer ids (``id``) of ``rows`` that are in no version of the customer table."""
    named = rows.select(F.col("customer_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return named.join(existing_ids(customer_rows), "id", "left_anti")


def flag_references(rows: DataFrame, customer_rows: DataFrame, meters: DataFrame, unknown: DataFrame | None = None) -> DataFrame:
    """Add ``customer_ok`` and ``metric_ok``: the id exists in any version of its table.

    The metric catalog is fixed-size and broadcast; customer ids are broadcast only
    while small, else joined by shuffle where adaptive execution splits hot customers.
    With ``unknown``, the ``unknown_customers`` of ``rows``, only these are broadcast and no row moves.
    """
    known = unknown is None
    customers = existing_ids(customer_rows) if known else F.broadcast(unknown)
    customers = customers.select(F.col("id").alias("_cid"), F.lit(known).alias("customer_ok"))
    metrics = existing_ids(meters).select(F.col("id").alias("_mid"), F.lit(True).alias("metric_ok"))
    out = rows.join(customers, F.col("customer_id") == F.col("_cid"), "left")
    out = out.join(F.broadcast(metrics), F.col("metric") == F.col("_mid"), "left")
    otherwise = F.lit(False) if known else F.col("customer_id").isNotNull()
    return (out.withColumn("customer_ok", F.coalesce("customer_ok", otherwise)).drop("_cid", "_mid")
            .withColumn("metric_ok", F.coalesce("metric_ok", F.lit(False))))


def judge(submissions: DataFrame, customer_rows: DataFrame, meters: DataFrame,
          arrival: str = "received_at", check_references: bool = True, unknown: DataFrame | None = None) -> DataFrame:
    """Add ``code``, ``message`` and ``param`` for the first failed rule (all null when it passes).

    ``arrival`` names a timestamp column holding the arrival instant; for ``unknown`` see :func:`flag_references`.
    """
    missing = first_missing_field()
    window = time_window_error(F.col("timestamp"), F.unix_micros(F.col(arrival)))
    rows = submissions.withColumn("_missing", missing).withColumn("_late", window)
    if check_references:
        rows = flag_references(rows, customer_rows, meters, unknown)
    else:
        rows = rows.withColumn("customer_ok", F.lit(True)).withColumn("metric_ok", F.lit(True))
    field_failed = F.col("_missing").isNotNull() | F.col("_late").isNotNull()
    code = (F.when(field_failed, F.lit("invalid_event"))
            .when(~F.col("customer_ok") | ~F.col("metric_ok"), F.lit("not_found")))
    message = (F.when(F.col("_missing").isNotNull(), F.concat(F.col("_missing"), F.lit(" is required")))
               .when(F.col("_late").isNotNull(), F.col("_late"))
               .when(~F.col("customer_ok"), F.format_string("customer '%s' not found", F.col("customer_id")))
               .when(~F.col("metric_ok"), F.format_string("metric '%s' not found", F.col("metric"))))
    param = (F.when(field_failed, F.lit(None).cast("string"))
             .when(~F.col("customer_ok"), F.lit("customer_id"))
             .when(~F.col("metric_ok"), F.lit("metric")))
    return (rows.withColumn("code", code).withColumn("message", message).withColumn("param", param)
            .withColumn("field_error", field_failed)
            .drop("_missing", "_late", "customer_ok", "metric_ok"))


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple.

    ``min_by`` aggregates partially before the shuffle, so a resent id costs one row
    per map task. Rows must be distinct in ``order`` unless they are copies.
    """
    values = [c for c in rows.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    # One min_by per column: every column comes from the same first row (the ordering
    # is unique per distinct row), and columns a caller never reads are pruned by the
    # optimizer before the shuffle instead of travelling inside one packed struct.
    first = rows.groupBy(key).agg(*[F.min_by(F.col(c), ordering).alias(c) for c in values])
    return first.select(*rows.columns)


def normalized_properties(properties: Column) -> Column:
    """Properties as compact JSON text, ``{}`` when absent."""
    return jsonfns.normalize_text(properties, "{}")


def to_stored(rows: DataFrame, tenant: str = DEFAULT_TENANT, also: Sequence[str] = ()) -> DataFrame:
    """Stored event rows: ``event_id`` becomes ``id``, tenant set, properties normalized; columns of ``also`` stay."""
    return rows.select(
        F.col("event_id").alias("id"),
        F.lit(tenant).alias("tenant_id"),
        "customer_id", "metric", "quantity", "timestamp",
        normalized_properties(F.col("properties")).alias("properties"),
        "received_at", "seq", *also)


def last_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value (per-column ``max_by``)."""
    values = [c for c in rows.columns if c != key]
    last = rows.groupBy(key).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in values])
    return last.select(*rows.columns)


def admit_http(meter_events: DataFrame, customer_rows: DataFrame, meters: DataFrame,
               tenant: str = DEFAULT_TENANT, keep: str = "first") -> tuple[DataFrame, DataFrame]:
    """Judge HTTP submissions; return ``(admitted events, rejected submissions)``.

    Admitted: one stored row per event id, the passing submission with the lowest
    ``seq`` (``keep="last"``: the highest, so a resend replaces the stored event).
    Rejected: one row per distinct ``seq`` with code, message and param.
    """
    judged = judge(meter_events, customer_rows, meters)
    passing = judged.where(F.col("code").isNull()).drop("code", "message", "param", "field_error")
    if keep == "first":
        chosen = first_per_key(passing, "event_id", ["seq"])
    elif keep == "last":
        chosen = last_per_key(passing, "event_id", "seq")
    else:
        raise ValueError("keep is 'first' or 'last'")
    admitted = to_stored(chosen, tenant)
    rejected = (judged.where(F.col("code").isNotNull())
                .select("seq", "event_id", "code", "message", "param")
                .dropDuplicates(["seq"]))
    return admitted, rejected


def required_field_report(meter_events: DataFrame) -> DataFrame:
    """Per distinct seq: ``ok``, the first missing ``field`` and its ``message``."""
    rows = meter_events.dropDuplicates(["seq"]).withColumn("field", first_missing_field())
    return rows.select(
        "seq",
        F.col("field").isNull().alias("ok"),
        "field",
        F.when(F.col("field").isNotNull(), F.concat(F.col("field"), F.lit(" is required"))).alias("message"))


def time_window_report(meter_events: DataFrame) -> DataFrame:
    """Per distinct seq with a timestamp: whether it lies in the admission window."""
    rows = meter_events.where(F.col("timestamp").isNotNull()).dropDuplicates(["seq"])
    message = time_window_error(F.col("timestamp"), F.unix_micros(F.col("received_at")))
    return rows.select("seq", "timestamp", "received_at", message.isNull().alias("ok"), message.alias("message"))


def reference_report(meter_events: DataFrame, customer_rows: DataFrame, meters: DataFrame) -> DataFrame:
    """Per distinct seq with all required fields: whether customer and metric exist."""
    rows = (meter_events.where(first_missing_field().isNull())
            .select("seq", "customer_id", "metric").dropDuplicates(["seq"]))
    flagged = flag_references(rows, customer_rows, meters)
    message = (F.when(~F.col("customer_ok"), F.format_string("customer '%s' not found", F.col("customer_id")))
               .when(~F.col("metric_ok"), F.format_string("metric '%s' not found", F.col("metric"))))
    param = F.when(~F.col("customer_ok"), F.lit("customer_id")).when(~F.col("metric_ok"), F.lit("metric"))
    return flagged.select("seq", "customer_ok", "metric_ok", message.alias("message"), param.alias("param"))


def normalize_report(meter_events: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Stored-row form of every distinct seq that has all required fields."""
    rows = meter_events.where(first_missing_field().isNull()).dropDuplicates(["seq"])
    return rows.select(
        "seq", F.col("event_id").alias("id"), F.lit(tenant).alias("tenant_id"),
        "customer_id", "metric", "quantity", "timestamp",
        normalized_properties(F.col("properties")).alias("properties"))


def resubmission_report(meter_events: DataFrame) -> DataFrame:
    """Per event id: first seq, number of submissions, distinct customers, and whether
    resubmissions disagree with each other (nulls equal nulls, properties as text)."""
    rows = (meter_events.where(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
            .dropDuplicates(["seq"]))
    content = F.struct("customer_id", "metric", "quantity", "timestamp", "properties")
    return rows.groupBy("event_id").agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("customer_id").alias("customers"),
        (~F.min(content).eqNullSafe(F.max(content))).alias("conflicting"))
