"""JSON helpers built on Spark's VARIANT type.

Bodies and properties arrive as JSON text. ``try_parse_json`` yields a VARIANT
(null for text that is not JSON, including ``NaN``), from which typed fields are
read and checked against the JSON type the API expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse(text: Column) -> Column:
    """VARIANT of JSON text, null when the text is null or not valid JSON."""
    return F.try_parse_json(text)


def member(v: Column, name: str) -> Column:
    """A top-level member of a VARIANT object (SQL null when absent or not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a VARIANT: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(json_type(v).isin(*_INTEGER_TYPES), F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def absent_or_null(v: Column) -> Column:
    """True when a member is missing or JSON null."""
    return v.isNull() | F.coalesce(is_json_null(v), F.lit(False))


def typed_ok(v: Column, check: Column) -> Column:
    """A known field is acceptable when absent, JSON null, or of the expected type."""
    return absent_or_null(v) | check


def as_string(v: Column) -> Column:
    """String value of a member; null when absent, JSON null or not a string."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_long(v: Column) -> Column:
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def to_text(v: Column) -> Column:
    """Compact JSON text of a VARIANT value (null stays null)."""
    return F.to_json(v)


def normalize_text(text: Column, default: str = "{}") -> Column:
    """Compact JSON text equal as a value to the input; ``default`` when null.

    Text that does not parse is kept as it is rather than lost.
    """
    return F.when(text.isNull(), F.lit(default)).otherwise(
        F.coalesce(F.to_json(F.try_parse_json(text)), text))


def string_member(text: Column, name: str) -> Column:
    """A top-level string member of JSON object text; null when missing, null,
    not a string, or the text is not an object."""
    return as_string(member(F.try_parse_json(text), name))
