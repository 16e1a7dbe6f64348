"""Time helpers that do not depend on the session time zone.

Instants (``timestamp``) are rendered and split into calendar fields in UTC,
so a job gives the same folders and keys whatever zone the session runs in.
The UTC wall clock is built from epoch arithmetic as a ``timestamp_ntz``
(which carries no zone), never by shifting an instant by a zone offset,
which goes wrong around daylight-saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as a zone-free ``timestamp_ntz``."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / _MICROS_PER_DAY)
    in_day = micros - day * _MICROS_PER_DAY
    date = F.date_from_unix_date(day.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.floor(in_day / 3_600_000_000).cast("int"),
        F.floor((in_day % 3_600_000_000) / 60_000_000).cast("int"),
        ((in_day % 60_000_000) / 1_000_000).cast("decimal(8,6)"),
    )


# Pattern letters understood by the zone-free formatters, longest first.
_FIELDS = {
    "yyyy": (F.year, 4),
    "MM": (F.month, 2),
    "dd": (F.dayofmonth, 2),
    "HH": (F.hour, 2),
    "mm": (F.minute, 2),
    "ss": (F.second, 2),
}


def _format_fields(value: Column, fmt: str) -> Column:
    """Render ``value`` by ``fmt`` from its calendar fields; any text other
    than ``yyyy MM dd HH mm ss`` is copied as is. ``date_format`` is avoided
    because it converts through the session zone."""
    pieces, i = [], 0
    while i < len(fmt):
        for token, (fn, width) in _FIELDS.items():
            if fmt.startswith(token, i):
                pieces.append(F.lpad(fn(value).cast("string"), width, "0"))
                i += len(token)
                break
        else:
            pieces.append(F.lit(fmt[i]))
            i += 1
    return F.concat(*pieces)


def format_utc(ts: Column, fmt: str, spark: SparkSession | None = None) -> Column:
    """Format an instant as UTC wall-clock text (``yyyy MM dd HH mm ss``)."""
    return _format_fields(utc_wall_clock(ts), fmt)


def format_date(d: Column, fmt: str) -> Column:
    """Format a date (``yyyy MM dd``) without passing through the session zone."""
    return _format_fields(d, fmt)


def utc_hour_fields(ts: Column, spark: SparkSession | None = None) -> list[Column]:
    """``year, month, day, hour`` of an instant in UTC, as integers."""
    w = utc_wall_clock(ts)
    return [F.year(w).alias("year"), F.month(w).alias("month"), F.dayofmonth(w).alias("day"), F.hour(w).alias("hour")]
