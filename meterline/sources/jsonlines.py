"""JSON-lines sources and sinks.

``read_event_json`` reads one event object per line (the HTTP single-event body) into
typed columns, with the same type rules as the queue and batch paths; ``load_event_json``
keeps the readable events and sets the other lines aside; ``write_json``
writes any DataFrame as JSON lines keeping nulls as null keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonfns as J
from ..operators.intake import EVENT_FIELDS, _fields_ok, _values, with_event_members

LOADED_LINES = ("line bigint, event_id string, customer_id string, metric string, quantity double, timestamp bigint, "
                "properties string, text string, readable boolean")


def read_event_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``line`` number, ``readable``, the six typed event fields and the text.

    Unknown fields are ignored; a line that is not a JSON object with well-typed known
    fields is kept with ``readable`` false and null fields, so nothing is dropped."""
    lines = spark.read.text(path).withColumn("line", F.monotonically_increasing_id())
    parsed = with_event_members(lines, J.parse(F.col("value")))
    ok = F.coalesce(F.col("_is_obj") & _fields_ok(lambda f: F.col(f"_m_{f}")), F.lit(False))
    values = _values(lambda f: F.col(f"_m_{f}"), null_properties_as_text=False)
    return parsed.select("line", ok.alias("readable"),
                         *[F.when(ok, v).alias(n) for v, n in zip(values, EVENT_FIELDS)], F.col("value").alias("text"))


def load_event_json(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Store every line once under the new folder ``out`` and return the events of readable lines.

    Readable lines lie in ``out/readable=true``; the others in ``out/readable=false`` with their
    text as a quarantine. No admission rule applies, so incomplete and repeated events stay."""
    lines = read_event_json(spark, path)
    lines.withColumn("text", F.when(~F.col("readable"), F.col("text"))).write.partitionBy("readable").parquet(out)
    stored = spark.read.schema(LOADED_LINES).parquet(out)
    return stored.where("readable").select(*EVENT_FIELDS)


def to_json_lines(df: DataFrame) -> DataFrame:
    """Each row as one JSON object (column ``json``); nulls stay as null keys, numbers,
    booleans and strings stay native, other types become their JSON forms."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
                     .alias("json"))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON-lines text files."""
    to_json_lines(df).write.mode(mode).text(path)
