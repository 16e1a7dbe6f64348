"""Delimited text held in a column: quote-aware splitting and CSV lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quote_re(s: str) -> str:
    return "".join("\\" + c if c in ".^$*+?()[]{}|\\" else c for c in s)


def split_outside_quotes(text: Column, sep: str = ",") -> Column:
    """Split on ``sep`` where it is not inside a double-quoted span (quotes
    are kept in the pieces): a separator counts when an even number of quote
    characters follows it up to the end of the text. An empty text gives one
    empty piece."""
    return F.split(text, f'{_quote_re(sep)}(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)')


def parse_csv_line(line: Column, fields: Sequence[str], sep: str = ",") -> Column:
    """Parse one CSV line (double-quote quoting, ``""`` inside quotes) into a
    struct of text fields plus ``n_fields``, the quote-aware field count.
    Fields are kept as read: an empty field is ``''``, not null."""
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = F.from_csv(line, schema, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    n = F.size(split_outside_quotes(line, sep))
    # The CSV parser reads an empty field as null; a field that exists is text.
    return F.struct(
        *[F.when(n > i, F.coalesce(parsed.getField(f), F.lit(""))).alias(f) for i, f in enumerate(fields)],
        n.alias("n_fields"),
    )
