"""Cleaning and enrichment of text columns.

Every operator is one projection of built-in expressions (no Python per
row), so Catalyst folds chains of them into a single ``Project`` inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablekit.operators.windows import global_row_number


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def blank_null(c: Column) -> Column:
    """Null and the exact text ``null`` become ``''``; other values are trimmed."""
    return F.when(c.isNull() | (c == "null"), F.lit("")).otherwise(F.trim(c))


def blank_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Apply :func:`blank_null` to ``cols`` (default: every column, as text)."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*[blank_null(F.col(c).cast("string")).alias(c) if c in cols else F.col(c) for c in df.columns])


def title_case(c: Column) -> Column:
    """First letter of each space-separated word upper, the rest lower."""
    return F.initcap(c)


def trim_initcap(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim and title-case the given columns."""
    return df.select(*[title_case(F.trim(F.col(c))).alias(c) if c in cols else F.col(c) for c in df.columns])


def snake_case_name(name: str) -> str:
    """Lower-case a column name and turn spaces into ``_`` (camel case is not split)."""
    return name.lower().replace(" ", "_")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`snake_case_name`; raise on a collision."""
    names = [snake_case_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after snake-casing: {names}")
    return df.toDF(*names)


def bulk_regex_replace(df: DataFrame, rules: Sequence[tuple[str, str]], trim: bool = False,
                       cols: Sequence[str] | None = None) -> DataFrame:
    """Apply ordered ``(pattern, replacement)`` rules to every string column
    (or ``cols``); with ``trim`` each value is trimmed before every rule."""
    targets = set(cols) if cols is not None else set(_string_cols(df))
    out = []
    for c in df.columns:
        v = F.col(c)
        if c in targets:
            for pat, rep in rules:
                v = F.regexp_replace(F.trim(v) if trim else v, pat, rep)
        out.append(v.alias(c))
    return df.select(*out)


# No letter, digit or underscore of any script.
SYMBOLS_ONLY = r"^[^\p{L}\p{N}_]*\z"


def scoped_regex_replace(df: DataFrame, rules: Sequence[tuple[str, str]], include: Sequence[str],
                         blank: Sequence[str] | None = None) -> DataFrame:
    """Apply ordered ``(pattern, replacement)`` rules to the ``include`` columns,
    each value trimmed before every rule; after every rule, a value of the
    ``blank`` columns (default: every text column) without any letter, digit
    or underscore becomes ``''``. Nulls stay null."""
    blank = _string_cols(df) if blank is None else blank
    for pat, rep in rules:
        # Two steps, so that the test for symbols and its result share one replaced value.
        df = df.withColumns({c: F.regexp_replace(F.trim(F.col(c)), pat, rep) for c in df.columns if c in include})
        df = df.withColumns({c: F.when(F.col(c).rlike(SYMBOLS_ONLY), F.lit("")).otherwise(F.col(c)) for c in df.columns if c in blank})
    return df


def remove_column_text(df: DataFrame, col: str, other: str, out: str | None = None) -> DataFrame:
    """Trim both columns, then remove every literal occurrence of ``other``
    from ``col`` (no final trim; a null in either gives null)."""
    return df.withColumn(out or col, F.replace(F.trim(F.col(col)), F.trim(F.col(other)), F.lit("")))


def canonicalize(c: Column, synonyms: Mapping[str, Sequence[str]], default: str | None = None) -> Column:
    """Map spelling variants to a label after lower-casing (no trim); values
    not listed get ``default``. One literal map lookup per row."""
    pairs = []
    for label, variants in synonyms.items():
        for v in variants:
            pairs.extend([F.lit(v.lower()), F.lit(label)])
    m = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(m, F.lower(c)), F.lit(default))


def band_values(c: Column, threshold, high: str = "High", low: str = "Low") -> Column:
    """``high`` when strictly above ``threshold``, else ``low``; null stays null."""
    return F.when(c.isNull(), F.lit(None)).when(c > threshold, F.lit(high)).otherwise(F.lit(low))


def parse_money(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text such as ``$1,200.50`` as a decimal; unreadable text gives null."""
    cleaned = F.regexp_replace(c, r"[$,]", "")
    return F.when(F.trim(cleaned) != "", cleaned.try_cast(f"decimal({precision},{scale})"))


def assign_surrogate_key(df: DataFrame, order, run_ts, width: int = 5, out: str = "sys_sk") -> DataFrame:
    """Prepend ``sys_sk = yyMMddHH(run_ts) * 10^width + row number`` (rows
    numbered from 1 in ``order``). ``run_ts`` is passed in so two runs are
    reproducible; more than ``10^width - 1`` rows is an error.

    Row numbers come from range-segmented numbering, so no single task holds
    the table; the row count is checked before any key is emitted.
    """
    if not 1 <= width <= 10:
        raise ValueError("width must be between 1 and 10")
    prefix = int(run_ts.strftime("%y%m%d%H"))
    limit = 10**width - 1
    n = df.count()
    if n > limit:
        raise ValueError(f"{n} rows do not fit in a surrogate key of width {width}")
    numbered = global_row_number(df, order, out="_rn")
    key = (F.lit(prefix).cast("bigint") * F.lit(10**width).cast("bigint") + F.col("_rn")).alias(out)
    return numbered.select(key, *df.columns)
