"""Zone-free arithmetic on ``timestamp_ntz`` columns.

Spark's timestamp-difference functions cast zone-less values to the session time
zone first, which shifts wall-clock times around daylight-saving changes. These
helpers build the arithmetic from calendar parts instead, so a result never
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp (as a long)."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction, decimal(8,6)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(_DAY_US)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def diff_micros(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, zone-free."""
    return epoch_micros(later) - epoch_micros(earlier)


def add_micros(ts: Column, micros: Column) -> Column:
    """Zone-less timestamp shifted by a whole number of microseconds (day-time interval arithmetic)."""
    secs = micros.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(20,0)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 (``dayofweek`` would give Monday = 2)."""
    return F.weekday(ts)
