"""Nested data and schema mapping: exploding arrays, flattening structs,
mapping drifting inputs to a fixed layout, packing and nesting records.

Schema-driven operators walk the (small) schema on the driver and emit one
``select``; the data itself never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablekit.functions.json import json_object_map

# ---------------------------------------------------------------------------
# Arrays
# ---------------------------------------------------------------------------


def explode_array(df: DataFrame, col: str, outer: bool = False, pos: str | None = None,
                  out: str | None = None) -> DataFrame:
    """One row per element; ``outer`` keeps rows with a null or empty array
    (with a null element). ``pos`` adds the 0-based position."""
    keep = [c for c in df.columns if c != col]
    if pos:
        fn = F.posexplode_outer if outer else F.posexplode
        return df.select(*keep, fn(col).alias(pos, out or col))
    fn = F.explode_outer if outer else F.explode
    return df.select(*keep, fn(col).alias(out or col))


def explode_delimited(df: DataFrame, col: str, sep: str, pos: str | None = None,
                      out: str | None = None, trim: bool = True) -> DataFrame:
    """Split text on a regex, one trimmed row per piece; null text gives no rows."""
    pieces = F.split(F.col(col), sep)
    if trim:
        pieces = F.transform(pieces, lambda p: F.trim(p))
    return explode_array(df.withColumn(col, pieces), col, pos=pos, out=out)


def flatten_arrays(c: Column) -> Column:
    """Merge an array of arrays into one array, keeping duplicates."""
    return F.flatten(c)


# ---------------------------------------------------------------------------
# Flattening
# ---------------------------------------------------------------------------


def clean_name(name: str) -> str:
    """Lower-case, spaces to ``_``, and drop backticks, apostrophes and commas."""
    return name.lower().replace(" ", "_").replace("`", "").replace("'", "").replace(",", "")


def flatten_structs(df: DataFrame, sep: str = "-", clean_names: bool = False) -> DataFrame:
    """Lift every struct leaf to a top-level column named by its path joined
    with ``sep``, keeping its type. Arrays and maps stay whole. Plain columns
    keep their names; with ``clean_names`` leaf names are cleaned
    (:func:`clean_name`). Raises on a name collision."""
    out: list[Column] = []
    names: list[str] = []

    def walk(col: Column, dtype, path: list[str]):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(col.getField(f.name), f.dataType, [*path, f.name])
        else:
            name = sep.join(path)
            if clean_names and len(path) > 1:
                name = clean_name(name)
            out.append(col.alias(name))
            names.append(name)

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.dataType, [f.name])
    if len(set(names)) != len(names):
        raise ValueError(f"flattened names collide: {names}")
    return df.select(*out)


def json_normalize(df: DataFrame, record_path: str, meta: Sequence[str], sep: str = "-") -> DataFrame:
    """Keep ``meta`` columns, explode the ``record_path`` array (childless
    parents survive with nulls) and flatten the records."""
    exploded = df.select(*meta, F.explode_outer(record_path).alias(record_path))
    return flatten_structs(exploded, sep)


def _field_getter(name: str):
    return lambda x: x.getField(name)


def flatten_to_text(df: DataFrame, sep: str = "_", join: str = " | ", lower: bool = True,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Flatten through structs *and* arrays of structs without adding rows;
    every leaf becomes one text column named by its (lower-cased) path.

    A leaf under an array of structs is the element values joined with
    ``join`` in list order, nulls skipped; scalars are their text; null and
    empty lists become ``''``. ``keep`` columns pass through unchanged.
    """
    out: list[Column] = [F.col(k) for k in keep]

    def walk(col: Column, dtype, path: list[str], in_array: bool):
        name = sep.join(path)
        if lower:
            name = name.lower()
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                child = F.transform(col, _field_getter(f.name)) if in_array else col.getField(f.name)
                walk(child, f.dataType, [*path, f.name], in_array)
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            walk(col, dtype.elementType, path, True) if not in_array else walk(
                F.flatten(col), dtype.elementType, path, True
            )
        elif in_array or isinstance(dtype, ArrayType):
            texts = F.transform(col, lambda x: x.cast("string"))
            out.append(F.coalesce(F.concat_ws(join, texts), F.lit("")).alias(name))
        else:
            out.append(F.coalesce(col.cast("string"), F.lit("")).alias(name))

    for f in df.schema.fields:
        if f.name not in keep:
            walk(F.col(f"`{f.name}`"), f.dataType, [f.name], False)
    return df.select(*out)


def similar_column_groups(columns: Sequence[str]) -> dict[str, list[str]]:
    """Group column names that are equal after replacing ``-`` with ``_``;
    each group is named like its first member (sorted) with ``_``."""
    groups: dict[str, list[str]] = {}
    for c in sorted(columns):
        groups.setdefault(c.replace("-", "_"), []).append(c)
    return groups


def merge_similar_columns(df: DataFrame, join: str = " | ", keep: Sequence[str] = ()) -> DataFrame:
    """Merge columns whose names differ only by ``-`` versus ``_`` into one
    text column: non-null member values joined with ``join`` in sorted name
    order; all null gives ``''``. ``keep`` columns pass through unchanged."""
    groups = similar_column_groups([c for c in df.columns if c not in keep])
    merged = [
        F.concat_ws(join, *[F.col(f"`{m}`").cast("string") for m in members]).alias(name)
        for name, members in groups.items()
    ]
    return df.select(*[F.col(k) for k in keep], *merged)


def similar_keys_text(m: Column, name: str, join: str = " | ") -> Column:
    """The non-null values of a text map under all keys that equal ``name``
    after replacing ``-`` with ``_``, joined in key order; ``''`` when there are none."""
    alike = F.filter(F.sort_array(F.map_keys(m)), lambda k: F.replace(k, F.lit("-"), F.lit("_")) == name)
    return F.coalesce(F.array_join(F.transform(alike, lambda k: m[k]), join), F.lit(""))


def add_missing_columns(df: DataFrame, cols: Sequence[str], fill=None, dtype: str = "string") -> DataFrame:
    """Add each absent column as ``fill`` (null by default) cast to ``dtype``."""
    missing = [c for c in cols if c not in df.columns]
    return df.select("*", *[F.lit(fill).cast(dtype).alias(c) for c in missing])


def first_non_blank(cols: Sequence[Column], blank_is_empty: bool = True, default=None) -> Column:
    """The first value whose trimmed text is non-empty, returned untrimmed."""
    picks = [F.when(F.trim(c.cast("string")) != "", c.cast("string")) if blank_is_empty else c.cast("string")
             for c in cols]
    return F.coalesce(*picks, F.lit(default).cast("string"))


def map_columns(df: DataFrame, mapping: Sequence[tuple[str, Sequence[str]]], default=None,
                keep: Sequence[str] = ()) -> DataFrame:
    """Output ``keep`` then each target (in mapping order) as the first source
    that is non-blank after trimming, untrimmed; ``default`` when none is."""
    return df.select(
        *[F.col(k) for k in keep],
        *[first_non_blank([F.col(f"`{s}`") for s in sources], default=default).alias(t) for t, sources in mapping],
    )


def parse_mapping_sheet(sheet: str) -> list[tuple[str, list[str]]]:
    """Read ``target | src1, src2`` lines; blank lines are skipped and all
    whitespace and a trailing comma are removed from the source list."""
    out = []
    for line in sheet.splitlines():
        if not line.strip():
            continue
        target, _, sources = line.partition("|")
        srcs = "".join(sources.split()).rstrip(",")
        out.append((target.strip(), [s for s in srcs.split(",") if s]))
    return out


def normalize_to_mapping(df: DataFrame, sheet: str, keep: Sequence[str] = ()) -> DataFrame:
    """Map a flat, drifting input to the fixed layout of a mapping sheet:
    absent sources are added as null, then each target takes its first
    non-blank source. One projection, no shuffle."""
    mapping = parse_mapping_sheet(sheet)
    sources = [s for _, srcs in mapping for s in srcs]
    return map_columns(add_missing_columns(df, sources), mapping, keep=keep)


def json_text_columns(df: DataFrame, col: str, keep: Sequence[str] = (), nested: bool = True,
                      sep: str = "_") -> DataFrame:
    """Turn a JSON-object text column into one text column per key, the
    union of keys over all records (missing is null); with ``nested``, keys
    of object values are flattened as ``parent<sep>child``. Names are
    lower-cased; of keys that differ in case only, the first non-null value
    in sorted order counts. Records that are not strict JSON objects give nulls.

    The key union is found with one distinct-keys aggregation (the schema of
    the data, a handful of names), like schema inference.
    """
    m = df.select(*keep, json_object_map(F.col(col)).alias("_m"))
    key_rows = (
        m.select(F.explode("_m").alias("k", "v"))
        .groupBy(F.lower("k").alias("k"))
        .agg(F.max(F.coalesce(F.trim("v").startswith("{"), F.lit(False))).alias("is_obj"), F.sort_array(F.collect_set("k")).alias("spellings"))
        .collect()
    )
    texts = {r["k"]: _any_spelling(F.col("_m"), r["spellings"]) for r in sorted(key_rows, key=lambda r: r["k"])}
    out = [c.alias(k) for k, c in texts.items()]
    for k in [r["k"] for r in key_rows if r["is_obj"]] if nested else []:
        sub = json_object_map(texts[k])
        spellings: dict[str, list[str]] = {}
        for r in sorted(m.select(F.explode(F.map_keys(sub))).distinct().collect()):
            spellings.setdefault(r[0].lower(), []).append(r[0])
        out += [_any_spelling(sub, names).alias(f"{k}{sep}{name}") for name, names in sorted(spellings.items())]
    return m.select(*keep, *out)


def _any_spelling(m: Column, names: Sequence[str]) -> Column:
    """The first non-null value of a map under keys that differ in case only."""
    return F.coalesce(*(m.getItem(name) for name in names))


def project_json_paths(df: DataFrame, json_col: Column, mapping: Sequence[tuple[str, str]],
                       keep: Sequence[str] = ()) -> DataFrame:
    """Pick ``(target, json_path)`` pairs from a JSON text column: scalars as
    text, objects and arrays as compact JSON text, misses as null."""
    valid = json_object_map(json_col).isNotNull()
    return df.select(*keep, *[F.when(valid, F.get_json_object(json_col, p)).alias(t) for t, p in mapping])


def project_row_paths(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """The same, over the whole row seen as JSON."""
    return project_json_paths(df, F.to_json(F.struct("*")), mapping)


def pack_attributes(df: DataFrame, out: str, fields: Sequence[tuple[str, Column]],
                    keep: Sequence[str] = ()) -> DataFrame:
    """Fold ``(name, value)`` pairs into ``array<struct<name,value>>``; values
    are trimmed text and ``''`` when missing. The sources are not output."""
    arr = F.array(
        *[F.struct(F.lit(n).alias("name"), F.coalesce(F.trim(v.cast("string")), F.lit("")).alias("value"))
          for n, v in fields]
    )
    return df.select(*keep, arr.alias(out))


def nest_children(parent: DataFrame, key: str, children: Mapping[str, tuple[DataFrame, Sequence[str], Sequence[str]]],
                  how: str = "inner") -> DataFrame:
    """One nested record per parent: for each child table, an array of
    structs of its columns sorted by the given leading fields. Each child is
    grouped by ``key`` first (one shuffle), then joined to the parent; an
    inner join drops parents without children."""
    out = parent
    for name, (child, cols, sort_by) in children.items():
        fields = [*sort_by, *[c for c in cols if c not in sort_by]]
        grouped = child.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
        if list(fields) != list(cols):
            grouped = grouped.withColumn(name, F.transform(name, lambda s: F.struct(*[s[c].alias(c) for c in cols])))
        out = out.join(grouped, key, how)
    return out


def parse_id_names(df: DataFrame, col: str, id_col: str = "id", name_col: str = "name") -> DataFrame:
    """Read ``id "name"`` lines: split on the double quote, drop lines with
    fewer than two pieces or a non-numeric id; the name is kept as is."""
    parts = F.split(F.col(col), '"')
    hero = F.trim(F.get(parts, 0)).try_cast("bigint")
    return (
        df.select(hero.alias(id_col), F.get(parts, 1).alias(name_col), F.size(parts).alias("_n"))
        .filter((F.col("_n") >= 2) & F.col(id_col).isNotNull())
        .drop("_n")
    )
