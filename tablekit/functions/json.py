"""JSON text in columns: strict parsing, path extraction and repair of
Python-literal "almost JSON".

Parsing is strict about quoting: single-quoted JSON counts as invalid unless
a caller asks for it (``allow_single_quotes``), so "valid JSON" means the
same thing here as in other engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

STRICT = {"allowSingleQuotes": "false"}
LENIENT = {"allowSingleQuotes": "true"}


# The parser stops after the first value of a text and never looks at what
# follows. So a record is parsed as the first element of an array that ends in
# this one: if anything but one value stands before the end, the end is not
# where it should be.
_END = "_end_of_record"


def _only_value(c: Column, element: str | StructType, is_end) -> Column:
    """The JSON value of ``c`` as ``element``, null unless ``c`` holds exactly that."""
    kind = f"array<{element}>" if isinstance(element, str) else ArrayType(element)
    whole = F.from_json(F.concat(F.lit("["), c, F.lit(f',{{"{_END}":"1"}}]')), kind, STRICT)
    # Bound to a name, so that the text is parsed once however often the result is looked at.
    return F.get(F.transform(F.array(whole), lambda a: F.when((F.size(a) == 2) & is_end(F.get(a, F.lit(1))), F.get(a, F.lit(0)))), F.lit(0))


def json_object_map(c: Column, allow_single_quotes: bool = False) -> Column:
    """A JSON object as ``map<string,string>``: scalar values as their text,
    nested objects and arrays as compact JSON text, JSON null as null. Null
    when the text is not exactly one JSON object."""
    if allow_single_quotes:
        return F.from_json(c, "map<string,string>", LENIENT)
    return _only_value(c, "map<string,string>", lambda end: F.map_contains_key(end, _END))


def is_json_object(c: Column) -> Column:
    return json_object_map(c).isNotNull()


def json_path_text(c: Column, path: str) -> Column:
    """Value at a JSON path as text, null when the record is not a strict
    JSON object, the path is missing or the value is JSON null. Objects and
    arrays come back as JSON text."""
    return F.when(is_json_object(c), F.get_json_object(c, path))


def parse_json(c: Column, schema: str, allow_single_quotes: bool = False) -> Column:
    """Parse JSON text with a declared schema; a field of the wrong JSON type
    becomes null on its own, the rest of the record is kept. Unless single
    quotes are allowed, text after the object makes all of it null."""
    return F.from_json(c, schema, LENIENT) if allow_single_quotes else parse_json_object(c, schema)


# A Python-literal single-quoted string (with backslash escapes).
# Possessive, so that very long strings don't exhaust the stack.
_PY_SQ_STRING = r"'([^'\\]*+(?:\\.[^'\\]*+)*+)'"


def python_literal_to_json(c: Column) -> Column:
    """Repair a Python ``repr`` of a list of dicts into JSON text.

    Single-quoted strings become double-quoted JSON strings (inner double
    quotes escaped), double-quoted strings are kept, and ``None``, ``True``
    and ``False`` outside strings become ``null``, ``true`` and ``false``;
    text inside strings (a name containing "None") is left alone.

    The text is cut into string tokens and the runs between them; outside
    strings a Python literal holds only punctuation, numbers and those three
    words, so plain (non-regex) replacements suffice there.
    """
    token = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|' + _PY_SQ_STRING + r"|[^'\"]+"
    toks = F.regexp_extract_all(c, F.lit(f"({token})"), 1)

    def fix(t: Column) -> Column:
        inner = F.substring(t, F.lit(2), F.length(t) - 2)
        quoted = F.concat(F.lit('"'), F.replace(F.replace(inner, F.lit("\\'"), F.lit("'")), F.lit('"'), F.lit('\\"')),
                          F.lit('"'))
        words = F.replace(F.replace(F.replace(t, F.lit("None"), F.lit("null")), F.lit("True"), F.lit("true")),
                          F.lit("False"), F.lit("false"))
        return F.when(t.startswith("'"), quoted).when(t.startswith('"'), t).otherwise(words)

    return F.when(c.isNotNull(), F.array_join(F.transform(toks, fix), ""))


def parse_json_object(c: Column, schema: str | StructType) -> Column:
    """Parse JSON text with a declared struct schema in one pass; null when
    the text is not exactly one strict JSON object (cut off, single-quoted, an
    array, a scalar, or followed by anything but white space). A field of
    another JSON type is null on its own."""
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    whole = StructType([*fields.fields]).add(_END, "string")
    found = _only_value(c, whole, lambda end: end.getField(_END).isNotNull())
    return found.dropFields(_END)
