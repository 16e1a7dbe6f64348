"""Scalar column functions with null-safe conventions.

Spark's ANSI mode raises on bad casts, bad dates, out-of-range indexes and
division by zero; these helpers use the ``try_`` forms so that one bad value
becomes null instead of failing a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b``, null when ``b`` is zero or null."""
    return F.try_divide(a, b)


def money_text(c: Column, scale: int = 2) -> Column:
    """Round half up as a decimal and format with thousands separators."""
    return F.format_number(F.round(c.cast("decimal(38,18)"), scale), scale)


def parse_date(c: Column, fmt: str | None = None) -> Column:
    """Text to a date by a pattern; null when it does not parse."""
    return F.try_to_date(c, fmt) if fmt else c.try_cast("date")


def parse_timestamp(c: Column, fmt: str | None = None) -> Column:
    """Text to an instant by a pattern; null when it does not parse."""
    return F.try_to_timestamp(c, F.lit(fmt)) if fmt else c.try_cast("timestamp")


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def element(arr: Column, index: int, one_based: bool = True) -> Column:
    """An array element by 1-based or 0-based index; null when out of range."""
    return F.try_element_at(arr, F.lit(index)) if one_based else F.get(arr, index)


def map_value(m: Column, key) -> Column:
    """A map value, null when the key is absent."""
    return F.try_element_at(m, F.lit(key))


def struct_field(c: Column, path: str) -> Column:
    """A nested field by dotted path, safe for names that hold dots when
    given as separate segments (``a``, ``b.c``) via ``getField``."""
    out = c
    for part in path.split("."):
        out = out.getField(part)
    return out


def explode_json_array(c: Column, schema: str) -> Column:
    """One row per object of a JSON array (single quotes accepted), for
    ``select(..., explode_json_array(...))``; null or empty arrays give none."""
    return F.explode(F.from_json(c, f"array<{schema}>" if not schema.startswith("array<") else schema,
                                 {"allowSingleQuotes": "true"}))
