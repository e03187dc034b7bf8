"""Building blocks of the reference SQL (DuckDB dialect) that states what the jobs compute.

The reference SQL restates the rules independently of the Spark code: the
duration grammar with DuckDB's regular expressions and exact integer
arithmetic on microseconds, and JSON record detection with DuckDB's JSON
functions.  Tests run it over the same tables and compare results.
"""

from __future__ import annotations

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

_NUM = "[0-9]{1,9}(?:[.,][0-9]{1,6})?"
_PATTERN = (
    f"^(-?)P(?:({_NUM})Y)?(?:({_NUM})M)?(?:({_NUM})W)?(?:({_NUM})D)?"
    f"(?:T(?:({_NUM})H)?(?:({_NUM})M)?(?:({_NUM})S)?)?$"
)
_UNITS = {4: 604800, 5: 86400, 6: 3600, 7: 60, 8: 1}


def _micros(x: str, group: int) -> str:
    """Microseconds of one component as an exact integer."""
    g = f"regexp_extract({x}, '{_PATTERN}', {group})"
    return f"CAST(CAST('0' || replace({g}, ',', '.') AS DECIMAL(18,6)) * 1000000 AS HUGEINT)"


def duration_minutes(x: str, wrap_days: bool = False) -> str:
    """DuckDB expression: minutes of duration text ``x``, NULL when invalid."""
    total = " + ".join(f"{_micros(x, g)} * {unit}" for g, unit in _UNITS.items())
    sign = f"(CASE WHEN regexp_extract({x}, '{_PATTERN}', 1) = '-' THEN -1 ELSE 1 END)"
    micros = f"({sign} * ({total}))"
    shape_ok = (
        f"(regexp_full_match({x}, '{_PATTERN}') AND NOT regexp_full_match({x}, '-?P') "
        f"AND NOT ends_with({x}, 'T'))"
    )
    if wrap_days:
        day = 86400 * 1000000
        value = f"((({micros} % {day}) + {day}) % {day}) // 60000000"
        valid = shape_ok
    else:
        value = f"{sign} * ((({total})) // 60000000)"
        valid = f"({shape_ok} AND {_micros(x, 2)} = 0 AND {_micros(x, 3)} = 0)"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' OR {x} = 'PT' THEN 0 "
        f"WHEN {valid} AND ({value}) BETWEEN -2147483648 AND 2147483647 THEN CAST({value} AS INTEGER) END)"
    )


def difficulty(total: str) -> str:
    return (
        f"(CASE WHEN {total} IS NULL THEN 'unknown' WHEN {total} > 60 THEN 'hard' "
        f"WHEN {total} > 30 THEN 'medium' ELSE 'easy' END)"
    )


def clean(v: str) -> str:
    """Drop one leading U+FEFF and one trailing carriage return."""
    nobom = f"(CASE WHEN starts_with({v}, chr(65279)) THEN substr({v}, 2) ELSE {v} END)"
    return f"(CASE WHEN ends_with({nobom}, chr(13)) THEN substr({nobom}, 1, length({nobom}) - 1) ELSE {nobom} END)"


def line_class(c: str) -> str:
    ws = "' ' || chr(9) || chr(10) || chr(13)"
    return (
        f"(CASE WHEN trim({c}, {ws}) = '' THEN 'blank' "
        f"WHEN json_type(try_cast({c} AS JSON)) = 'OBJECT' THEN 'record' "
        f"WHEN try_cast({c} AS JSON) IS NOT NULL THEN 'not_object' ELSE 'not_json' END)"
    )


def field(c: str, name: str) -> str:
    return f"json_extract_string({c}, '$.\"{name}\"')"


# Distinct archive lines with their class and cleaned text.
CLASSIFIED_LINES = f"""
classified AS (
  SELECT source_id, fetch_id, line_no, fetched_at, value, c, {line_class('c')} AS k
  FROM (SELECT *, {clean('value')} AS c FROM (SELECT DISTINCT * FROM feed_lines))
)"""

# Record lines of the archive, fields decoded as text.
RECORDS = CLASSIFIED_LINES + ",\n" + f"""
records AS (
  SELECT source_id, fetch_id, line_no, fetched_at,
         {", ".join(field("c", f) + " AS " + f'"{f}"' for f in RECIPE_FIELDS)}
  FROM classified WHERE k = 'record'
)"""

# Records with minutes, total and difficulty.
RECIPES = RECORDS + ",\n" + f"""
converted AS (
  SELECT * REPLACE ({duration_minutes('"prepTime"')} AS "prepTime", {duration_minutes('"cookTime"')} AS "cookTime")
  FROM records
),
recipes AS (
  SELECT *, CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT) AS total,
         {difficulty('CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT)')} AS difficulty
  FROM converted
)"""

RECIPES_WRAPPED = RECORDS + ",\n" + f"""
converted AS (
  SELECT * REPLACE ({duration_minutes('"prepTime"', True)} AS "prepTime", {duration_minutes('"cookTime"', True)} AS "cookTime")
  FROM records
),
recipes AS (
  SELECT *, CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT) AS total,
         {difficulty('CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT)')} AS difficulty
  FROM converted
)"""

OUTPUT_SELECT = (
    'name, ingredients, url, image, "cookTime", "recipeYield", "datePublished", "prepTime", description, '
    "difficulty, DATE '2025-01-15' AS date_of_execution"
)
