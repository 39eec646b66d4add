"""Time arithmetic on zone-less timestamps (``TIMESTAMP_NTZ``).

Zone-less values are wall times.  Every helper here works from the
calendar fields (date, hour, minute, second), which Spark extracts from a
zone-less value without consulting the session time zone, so results are
the same whatever zone the session is in.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_seconds(ts: Column) -> Column:
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400)
            + F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, the fraction cut off."""
    return _whole_seconds(_c(ts).cast("timestamp_ntz"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less time."""
    ts = _c(ts).cast("timestamp_ntz")
    fraction = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long") \
        - F.second(ts).cast("long") * F.lit(1_000_000)
    return _whole_seconds(ts) * F.lit(1_000_000) + fraction


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """(whole epoch seconds of end - those of start) / 60, unrounded."""
    return ((epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0))


def truncate_to_hour(ts: Column | str) -> Column:
    """The zone-less time cut down to its hour (no session zone involved)."""
    ts = _c(ts).cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def truncate_to_minutes(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-long bucket (aligned to the hour) holding ts."""
    ts = _c(ts).cast("timestamp_ntz")
    m = F.minute(ts) - F.pmod(F.minute(ts), F.lit(minutes))
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), m, F.lit(0))
