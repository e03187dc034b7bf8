"""Column-level functions: durations, difficulty, JSON line decoding, keyword matching."""

from prepflow.functions.durations import (
    DURATION_PATTERN,
    difficulty,
    duration_minutes,
    duration_minutes_sql,
    duration_seconds,
    is_valid_duration,
    register_sql_functions,
    total_minutes,
)
from prepflow.functions.json_lines import (
    RECIPE_FIELDS,
    RECIPE_SCHEMA,
    clean_line,
    decode_record,
    line_class,
)
from prepflow.functions.text import contains_keyword, ingredient_lines

__all__ = [
    "DURATION_PATTERN",
    "RECIPE_FIELDS",
    "RECIPE_SCHEMA",
    "clean_line",
    "contains_keyword",
    "decode_record",
    "difficulty",
    "duration_minutes",
    "duration_minutes_sql",
    "duration_seconds",
    "ingredient_lines",
    "is_valid_duration",
    "line_class",
    "register_sql_functions",
    "total_minutes",
]
