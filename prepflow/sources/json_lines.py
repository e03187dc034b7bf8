"""JSON Lines files as recipe records.

Files are read as text, one row per ``\\n``-terminated line, so that byte
order marks, carriage returns and lines wrapped in ``[...]`` are judged by the
same rules as archived feed lines, rather than by the JSON reader's own (it
would accept an array of objects as several records).  Folders are searched
recursively and folder names are not taken as columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.functions.json_lines import (
    RECIPE_FIELDS,
    RECIPE_SCHEMA,
    RECORD,
    clean_line,
    decode_record,
    is_blank,
    line_class,
)

# A field of an object type as printed by ``schema_of_variant``.
_NAMED_TYPE = re.compile(r"(?:`(?P<quoted>(?:[^`]|``)*)`|(?P<plain>[^:`]*)): *(?P<type>.*)", re.DOTALL)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the text files below ``path`` as ``value``, split on line feeds only."""
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(paths)
    )


def read_json_lines(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType = RECIPE_SCHEMA,
) -> DataFrame:
    """Records of JSON Lines files, decoded with a declared schema (no inference pass).

    Blank and malformed lines give no row.  A missing key or JSON null gives
    NULL; a non-string value keeps its JSON text.
    """
    lines = read_lines(spark, path).withColumn("_clean", clean_line("value"))
    records = lines.where(line_class("_clean") == RECORD)
    decoded = records.select(decode_record("_clean", schema).alias("_rec"))
    return decoded.select(*[F.col("_rec")[f.name].alias(f.name) for f in schema.fields])


def _variant_type_to_spark(text: str) -> T.DataType:
    """Spark type for a variant type name as printed by ``schema_of_variant``.

    Follows the JSON reader's inference: integers are ``bigint``, other
    numbers ``double``, null-only values and mixtures ``string``.
    """
    t = text.strip()
    upper = t.upper()
    if upper.startswith("OBJECT<") and upper.endswith(">"):
        inner = t[len("OBJECT<") : -1]
        fields = []
        for name, sub in _split_fields(inner):
            fields.append(T.StructField(name, _variant_type_to_spark(sub), True))
        fields.sort(key=lambda f: f.name)
        return T.StructType(fields)
    if upper.startswith("ARRAY<") and upper.endswith(">"):
        return T.ArrayType(_variant_type_to_spark(t[len("ARRAY<") : -1]), True)
    if upper in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return T.LongType()
    if upper.startswith("DECIMAL") or upper in ("DOUBLE", "FLOAT"):
        return T.DoubleType()
    if upper == "BOOLEAN":
        return T.BooleanType()
    return T.StringType()


def _split_fields(inner: str) -> list[tuple[str, str]]:
    """Split ``a: T1, b: OBJECT<...>`` at top-level commas into (name, type); names in backticks may hold any character."""
    pieces, depth, start, quoted = [], 0, 0, False
    for i, ch in enumerate(inner):
        if ch == "`":
            quoted = not quoted
        elif quoted:
            continue
        elif ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            pieces.append(inner[start:i])
            start = i + 1
    if inner[start:].strip():
        pieces.append(inner[start:])
    found = [_NAMED_TYPE.fullmatch(piece.strip()) for piece in pieces]
    return [(m["plain"] if m["quoted"] is None else m["quoted"].replace("``", "`"), m["type"]) for m in found]


def infer_record_schema(spark: SparkSession, records: DataFrame, clean_col: str = "_clean") -> T.StructType:
    """Schema of the JSON objects in ``records`` (one aggregate pass over the data).

    The types of whole records are merged where they are read.  A key whose
    values are all objects becomes a struct, all
    arrays an array, all integers ``bigint``, all numbers ``double``, all
    booleans ``boolean``, and any mixture or null-only key a string.  Keys are
    sorted by name.
    """
    merged = records.agg(F.schema_of_variant_agg(F.try_parse_json(F.col(clean_col)))).first()[0]
    schema = _variant_type_to_spark(merged)
    return schema if isinstance(schema, T.StructType) else T.StructType()


def read_json_lines_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Records of JSON Lines files with the schema inferred from the data.

    One row per non-blank line.  A malformed line gives a row of NULLs with
    ``_corrupt_record`` holding the line as read; records have it NULL.
    """
    lines = read_lines(spark, path).withColumn("_clean", clean_line("value"))
    classified = lines.where(~is_blank("_clean")).withColumn("_class", line_class("_clean"))
    schema = infer_record_schema(spark, classified.where(F.col("_class") == RECORD))
    decoded = classified.select(
        F.when(F.col("_class") == RECORD, decode_record("_clean", schema)).alias("_rec"),
        F.when(F.col("_class") != RECORD, F.col("value")).alias("_corrupt_record"),
    )
    # Star expansion keeps fields that differ only in case apart.
    return decoded.select("_rec.*", "_corrupt_record")


__all__ = [
    "RECIPE_FIELDS",
    "RECIPE_SCHEMA",
    "infer_record_schema",
    "read_json_lines",
    "read_json_lines_inferred",
    "read_lines",
]
