"""Calendar helpers on Unix-microsecond instants that ignore the session zone.

All calendars in billing are UTC. Deriving dates arithmetically keeps results
the same whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE


def utc_date(micros: Column) -> Column:
    """UTC calendar date of an instant in Unix microseconds."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(micros: Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(micros: Column) -> Column:
    """ISO weekday of the UTC date: 1 is Monday, 7 is Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def floor_to(micros: Column, unit_micros: int) -> Column:
    """Start of the unit-sized bucket holding the instant (floor division)."""
    return F.floor(micros / F.lit(unit_micros)).cast("bigint") * F.lit(unit_micros)


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute of a timestamp column, as a timestamp."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), MICROS_PER_MINUTE))


def micros_of(ts: Column) -> Column:
    """A timestamp column as Unix microseconds."""
    return F.unix_micros(ts)
