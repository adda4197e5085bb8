"""Stable identifiers derived from business keys.

Re-running a job after a crash must produce the same ids, so ids are SHA-256
hashes of an unambiguous encoding of their key parts (each part length-prefixed),
never random values or clock readings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*parts: Column, size: int = 26) -> Column:
    """Hex id of the given key parts; nulls encode distinctly from ''."""
    encoded = [F.coalesce(F.concat(F.length(p.cast("string")).cast("string"), F.lit(":"), p.cast("string")),
                          F.lit("~")) for p in parts]
    return F.substring(F.sha2(F.concat_ws("|", *encoded), 256), 1, size)
