"""Strict timestamp parsing into zone-less timestamps.

Impossible calendar times (30 February) become null, and no time zone is ever
applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export format of the fleet's text tables: yyyy-MM-dd HH:mm:ss, nothing else.
EXPORT_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"

# ISO 8601 as the request services accept it: date, 'T' or space, hh:mm:ss,
# optional fraction, optional 'Z' or +hh:mm / -hh:mm (the suffix is ignored).
ISO_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):([0-5]\d)(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _build(text: Column, pattern: str, with_fraction: bool) -> Column:
    parts = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 6)]
    sec = F.regexp_extract(text, pattern, 6).cast("decimal(16,6)")
    if with_fraction:
        frac = F.regexp_extract(text, pattern, 7)
        sec = sec + F.when(frac != "", F.concat(F.lit("0"), frac).cast("decimal(16,6)")).otherwise(
            F.lit(0).cast("decimal(16,6)")
        )
    ts = F.try_make_timestamp_ntz(parts[0], parts[1], parts[2], parts[3], parts[4], sec)
    return F.when(text.rlike(pattern), ts)


def parse_export_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time; anything else is null.

    Text that matches the pattern has no zone, so a plain cast reads it as written.
    """
    return F.when(text.rlike(EXPORT_TS_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 request time keeping the clock time as written; else null."""
    return _build(text, ISO_TS_PATTERN, with_fraction=True)


def format_iso(ts: Column) -> Column:
    """Zone-less timestamp as ``yyyy-MM-ddTHH:mm:ss`` text."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
