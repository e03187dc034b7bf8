"""Classifying and decoding JSON Lines text with native Spark expressions.

A line is a *record* when, after dropping one leading byte-order mark and one
trailing carriage return, it is a single JSON object.  A line of JSON white
space only is *blank*.  Everything else is *malformed*: ``not_json`` when the
text is not JSON at all (truncated, bad escapes, single quotes) and
``not_object`` when it is JSON but not an object (an array, a string).

Validity is checked with ``try_parse_json``, which is strict about the JSON
grammar but stops after the first value.  The line is therefore parsed as the
first element of an array whose second one, a hash of the line, must be found.
An object that repeats a key is JSON only under
``spark.sql.variant.allowDuplicateKeys``.  Field values are then decoded with
``from_json`` and the declared schema: a string is decoded, a JSON null or a
missing key gives NULL, and any other value keeps its JSON text without
white space (``12`` becomes ``'12'``, ``12.50`` stays ``'12.50'``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine recipe fields of a feed record, all read as text.
RECIPE_FIELDS = (
    "name",
    "ingredients",
    "url",
    "image",
    "cookTime",
    "recipeYield",
    "datePublished",
    "prepTime",
    "description",
)

RECIPE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RECIPE_FIELDS])

# Characters JSON allows as white space around values.
JSON_WHITESPACE = " \t\n\r"

# Text that may hold a number which ``from_json`` would write anew: a fraction, an exponent or a negative zero.
_REWRITTEN = r"[:,\[][ \t\n\r]*+(?:-?\d++[.eE]|-0)"
# The next number of a JSON text, after everything before it: strings are passed over as a whole.
_NEXT_NUMBER = r'\G([^"\d-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\d-]*+)*+)(-?\d[\d.eE+-]*+)'

BLANK = "blank"
RECORD = "record"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_line(col: Column | str) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    text = _as_col(col)
    no_bom = F.when(text.startswith("﻿"), F.substring(text, F.lit(2), F.length(text))).otherwise(text)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def is_blank(clean: Column | str) -> Column:
    """Whether a cleaned line holds JSON white space only; told without parsing it."""
    return F.btrim(_as_col(clean), F.lit(JSON_WHITESPACE)) == ""


def line_class(clean: Column | str) -> Column:
    """'blank', 'record', 'not_json' or 'not_object' for a cleaned line."""
    text = _as_col(clean)
    core = F.btrim(text, F.lit(JSON_WHITESPACE))
    first = F.substring(core, 1, 1)
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    is_json = F.coalesce(F.try_variant_get(both, "$[1]", "bigint") == mark, F.lit(False))
    return (
        F.when(core == "", F.lit(BLANK))
        .when(is_json & (first == "{"), F.lit(RECORD))
        .when(is_json, F.lit(NOT_OBJECT))
        .otherwise(F.lit(NOT_JSON))
    )


def _with_exact_numbers(text: Column, schema: T.StructType) -> Column:
    """Struct of the declared fields, whose text fields keep every number as it is written.

    Numbers are read as strings between two marks, which hold a hash of the line
    and so occur nowhere else in it; the marks are then taken away.
    """
    mark = F.concat(F.lit("#"), F.xxhash64(text).cast("string"), F.lit("#"))
    quoted = F.regexp_replace(text, F.lit(_NEXT_NUMBER), F.concat(F.lit('$1"'), mark, F.lit("$2"), mark, F.lit('"')))
    is_text = [isinstance(f.dataType, T.StringType) for f in schema.fields]

    def numbered(source: Column, wanted: bool) -> Column:
        """The text fields or the others, named by position, since names may differ in case alone."""
        picked = [(i, f) for i, f in enumerate(schema.fields) if is_text[i] == wanted]
        names = T.StructType([T.StructField(f"_{i}", f.dataType) for i, f in picked])
        return F.from_json(source, T.StructType([f for _, f in picked])).cast(names)

    def unmarked(value: Column) -> Column:
        inside = F.replace(F.replace(value, F.concat(F.lit('"'), mark), F.lit("")), F.concat(mark, F.lit('"')), F.lit(""))
        return F.replace(inside, mark, F.lit(""))

    parts = [numbered(source, wanted).alias(name) for name, source, wanted in (("text", quoted, True), ("other", text, False)) if wanted in is_text]
    fields = lambda r: F.struct(*[unmarked(r["text"][f"_{i}"]).alias(f"_{i}") if t else r["other"][f"_{i}"].alias(f"_{i}") for i, t in enumerate(is_text)])
    return F.transform(F.array(F.struct(*parts)), fields)[0].cast(schema)


def decode_record(clean: Column | str, schema: T.StructType = RECIPE_SCHEMA) -> Column:
    """Struct of the declared fields of a JSON object line (see module docstring)."""
    text = _as_col(clean)
    if not any(isinstance(f.dataType, T.StringType) for f in schema.fields):
        return F.from_json(text, schema)
    return F.when(text.rlike(_REWRITTEN), _with_exact_numbers(text, schema)).otherwise(F.from_json(text, schema))
