"""Jobs and reports over partner exports (records already split into columns)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.durations import (
    duration_minutes,
    is_valid_duration,
    register_sql_functions,
    total_minutes,
)
from prepflow.functions.text import ingredient_lines, lower_characters
from prepflow.operators.transforms import (
    filter_keyword,
    normalize_durations,
    transform_recipes,
    with_difficulty,
    with_execution_date,
)
from prepflow.plans import reference_sql as _R
from prepflow.plans.tables import RUN_DATE, recipe_exports, search_terms
from prepflow.session import work_path
from prepflow.sinks.parquet import append_parquet

DURATION_FIELDS = ("cookTime", "prepTime")


def _distinct_duration_texts(exports: DataFrame) -> DataFrame:
    """Every distinct text of either duration field, NULL included."""
    texts = exports.select(F.explode(F.array(*[F.col(c) for c in DURATION_FIELDS])).alias("duration"))
    return texts.distinct()


def duration_minutes_table(spark: SparkSession, data_dir: str, wrap_days: bool = False) -> DataFrame:
    """Each distinct duration text of the exports with its minutes (NULL when invalid)."""
    texts = _distinct_duration_texts(recipe_exports(spark, data_dir))
    return texts.select("duration", duration_minutes("duration", wrap_days=wrap_days, on_invalid="null").alias("minutes"))


def duration_minutes_wrapped_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`duration_minutes_table`, keeping only the time of day."""
    return duration_minutes_table(spark, data_dir, wrap_days=True)


def export_total_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row: prep and cook minutes and their 64-bit total."""
    exports = recipe_exports(spark, data_dir)
    mins = exports.select(
        "export_file",
        "line_no",
        duration_minutes("prepTime", on_invalid="null").alias("prep_minutes"),
        duration_minutes("cookTime", on_invalid="null").alias("cook_minutes"),
    )
    return mins.withColumn("total_minutes", total_minutes("prep_minutes", "cook_minutes"))


def export_normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports with both duration columns replaced in place by minutes."""
    return normalize_durations(recipe_exports(spark, data_dir), on_invalid="null")


def export_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export row: minutes and difficulty label."""
    exports = recipe_exports(spark, data_dir).select("export_file", "line_no", "prepTime", "cookTime")
    return with_difficulty(normalize_durations(exports, on_invalid="null"))


def export_execution_date(spark: SparkSession, data_dir: str, run_date: str | _dt.date = RUN_DATE) -> DataFrame:
    """Per export row: the run date stamp."""
    exports = recipe_exports(spark, data_dir).select("export_file", "line_no")
    return with_execution_date(exports, run_date)


def export_ingredient_filter(spark: SparkSession, data_dir: str, keyword: str = "beef") -> DataFrame:
    """Export rows whose ingredients contain ``keyword``, ignoring case."""
    return filter_keyword(recipe_exports(spark, data_dir), keyword)


def export_transform_stage(
    spark: SparkSession,
    data_dir: str,
    run_date: str | _dt.date = RUN_DATE,
    on_invalid: str = "null",
) -> DataFrame:
    """The transform stage alone over stored records: minutes, difficulty and run date."""
    return transform_recipes(recipe_exports(spark, data_dir), run_date=run_date, on_invalid=on_invalid)


DURATION_SQL = """
SELECT d AS duration, duration_minutes(d) AS minutes
FROM (SELECT cookTime AS d FROM exports UNION SELECT prepTime AS d FROM exports)
"""


def duration_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration conversion called by name from SQL over the exports view."""
    register_sql_functions(spark, on_invalid="null")
    recipe_exports(spark, data_dir).createOrReplaceTempView("exports")
    return spark.sql(DURATION_SQL)


def _pieces(text: Column, lengths: list[int]) -> Column:
    """The distinct runs of some lengths, in characters, of a text."""

    def runs(chars: Column) -> Column:
        at = lambda i, n: F.array_join(F.slice(chars, i + 1, n), "")
        return F.array_distinct(F.flatten(F.transform(chars, lambda _, i: F.array(*[at(i, n) for n in lengths]))))

    return F.transform(F.array(F.split(text, "")), runs)[0]  # the lambda keeps Spark from splitting once per character


def texts_holding(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``texts`` (text, ...) with each ``wanted`` text (wanted, not empty) that they contain as a plain substring.

    A text can only contain what its own characters begin: the first three of a
    wanted text, or all of a shorter one.  Texts and wanted ones are joined on these, and the
    pairs found are then tested in full.  Only hashes of texts take part in the first join.
    """
    starts = wanted.select("wanted").distinct().withColumn("piece", F.array_join(F.slice(F.split("wanted", ""), 1, 3), ""))
    lengths = sorted(r[0] for r in starts.select(F.length("piece")).distinct().collect())
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    if not lengths:
        return keyed.withColumn("wanted", F.lit("")).where("false").drop("text_key")
    pieces = keyed.select("text_key", "text").distinct().select("text_key", F.explode(_pieces(F.col("text"), lengths)).alias("piece"))
    candidates = pieces.join(starts, "piece").select("text_key", "wanted").distinct()
    return keyed.join(candidates, "text_key").where(F.contains("text", "wanted")).drop("text_key")


def search_term_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored search term: matching export rows and distinct recipe urls.

    An empty term matches every text and is answered from the totals.
    """
    terms = search_terms(spark, data_dir).select("term_id", "term")
    texts = (
        recipe_exports(spark, data_dir)
        .where(F.col("ingredients").isNotNull())
        .groupBy(lower_characters(F.col("ingredients")).alias("text"), "url")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    wanted = terms.where("term <> ''").select("term_id", lower_characters(F.col("term")).alias("wanted"))
    counts = texts_holding(texts, wanted).groupBy("wanted").agg(F.sum("n").alias("records"), F.countDistinct("url").alias("recipes"))
    counts = wanted.join(counts, "wanted").drop("wanted")
    total = texts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("records"), F.countDistinct("url").alias("recipes")).first()
    found = lambda name: F.when(F.col("term") == "", F.lit(total[name])).otherwise(F.coalesce(name, F.lit(0))).alias(name)
    return terms.join(counts, "term_id", "left").select("term_id", "term", found("records"), found("recipes"))


def ingredient_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct recipes of each normalised ingredient line."""
    exports = recipe_exports(spark, data_dir).where(F.col("ingredients").isNotNull())
    pieces = exports.select("url", F.explode(ingredient_lines("ingredients")).alias("ingredient_line"))
    return pieces.groupBy("ingredient_line").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("url").alias("recipes")
    )


def invalid_durations(records: DataFrame, key: tuple[str, ...] = ("export_file", "line_no")) -> DataFrame:
    """Every (row, field) whose duration text cannot be converted, with the raw text."""
    stacked = records.select(
        *key,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value")) for c in DURATION_FIELDS])
        ).alias("f"),
    ).select(*key, "f.field", "f.raw_value")
    return stacked.where(~is_valid_duration("raw_value"))


def load_with_quarantine(
    records: DataFrame,
    target: str,
    quarantine: str,
    run_date: str | _dt.date | None = None,
    key: tuple[str, ...] = ("export_file", "line_no"),
) -> None:
    """Set invalid durations aside in their own table; load every row with NULL minutes for them.

    Without a ``run_date`` the rows carry the session's current date.
    Rows whose durations are invalid keep NULL minutes and difficulty
    'unknown' in the main output, so the load never stops on bad text.
    """
    invalid_durations(records, key).write.mode("append").parquet(quarantine)
    append_parquet(transform_recipes(records, run_date=run_date, on_invalid="null"), target)


def invalid_duration_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports with a quarantine of invalid durations; return the quarantine table."""
    base = work_path(spark, "duration-quarantine")
    load_with_quarantine(recipe_exports(spark, data_dir), f"{base}/target", f"{base}/quarantine")
    return spark.read.schema(
        "export_file string, line_no int, field string, raw_value string"
    ).parquet(f"{base}/quarantine")


VALUE_CLASSES = ("null", "empty", "invalid", "wrap_differs", "valid")


def duration_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per duration field, rows per value class: null, empty, invalid, wrap_differs, valid.

    One pass with conditional counts (no shuffle of rows), then the ten
    counters are turned into rows.
    """
    exports = recipe_exports(spark, data_dir).select(*DURATION_FIELDS)
    minutes = exports.select(
        *DURATION_FIELDS,
        *[duration_minutes(c, on_invalid="null").alias(f"{c}_e") for c in DURATION_FIELDS],
        *[duration_minutes(c, wrap_days=True, on_invalid="null").alias(f"{c}_w") for c in DURATION_FIELDS],
    )
    classes = minutes.select(
        *[
            F.when(F.col(c).isNull(), "null")
            .when(F.col(c).isin("", "PT"), "empty")
            .when(F.col(f"{c}_e").isNull(), "invalid")
            .when(~F.col(f"{c}_e").eqNullSafe(F.col(f"{c}_w")), "wrap_differs")
            .otherwise("valid")
            .alias(c)
            for c in DURATION_FIELDS
        ]
    )
    totals = classes.agg(
        *[
            F.struct(*[F.count(F.when(F.col(c) == k, 1)).alias(k) for k in VALUE_CLASSES]).alias(c)
            for c in DURATION_FIELDS
        ]
    )
    rows = [
        F.struct(F.lit(c).alias("field"), F.lit(k).alias("value_class"), F.col(c)[k].alias("value_count"))
        for c in DURATION_FIELDS
        for k in VALUE_CLASSES
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Reference SQL (DuckDB) stating the results of the queries above.
_DISTINCT_TEXTS = "(SELECT cookTime AS duration FROM recipe_exports UNION SELECT prepTime FROM recipe_exports)"
DURATION_MINUTES_REFERENCE_SQL = f"SELECT duration, {_R.duration_minutes('duration')} AS minutes FROM {_DISTINCT_TEXTS}"
DURATION_MINUTES_WRAPPED_REFERENCE_SQL = (
    f"SELECT duration, {_R.duration_minutes('duration', True)} AS minutes FROM {_DISTINCT_TEXTS}"
)
TOTAL_MINUTES_REFERENCE_SQL = f"""
SELECT export_file, line_no, prep_minutes, cook_minutes,
       CAST(prep_minutes AS BIGINT) + CAST(cook_minutes AS BIGINT) AS total_minutes
FROM (SELECT export_file, line_no, {_R.duration_minutes('"prepTime"')} AS prep_minutes,
             {_R.duration_minutes('"cookTime"')} AS cook_minutes FROM recipe_exports)"""
NORMALIZE_DURATIONS_REFERENCE_SQL = f"""
SELECT * REPLACE ({_R.duration_minutes('"cookTime"')} AS "cookTime", {_R.duration_minutes('"prepTime"')} AS "prepTime")
FROM recipe_exports"""
DIFFICULTY_REFERENCE_SQL = f"""
SELECT export_file, line_no, "prepTime", "cookTime",
       {_R.difficulty('CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT)')} AS difficulty
FROM (SELECT export_file, line_no, {_R.duration_minutes('"prepTime"')} AS "prepTime",
             {_R.duration_minutes('"cookTime"')} AS "cookTime" FROM recipe_exports)"""
EXECUTION_DATE_REFERENCE_SQL = "SELECT export_file, line_no, DATE '2025-01-15' AS date_of_execution FROM recipe_exports"
INGREDIENT_FILTER_REFERENCE_SQL = "SELECT * FROM recipe_exports WHERE contains(lower(ingredients), lower('beef'))"
TRANSFORM_STAGE_REFERENCE_SQL = f"""
SELECT *, {_R.difficulty('CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT)')} AS difficulty,
       DATE '2025-01-15' AS date_of_execution
FROM ({NORMALIZE_DURATIONS_REFERENCE_SQL})"""
SEARCH_TERM_MATCH_COUNTS_REFERENCE_SQL = """
SELECT t.term_id, t.term, count(e.ingredients) AS records, count(DISTINCT e.url) AS recipes
FROM search_terms t
LEFT JOIN recipe_exports e ON contains(lower(e.ingredients), lower(t.term))
GROUP BY t.term_id, t.term"""
INGREDIENT_LINE_COUNTS_REFERENCE_SQL = """
SELECT ingredient_line, count(*) AS occurrences, count(DISTINCT url) AS recipes
FROM (
  SELECT url, lower(trim(regexp_replace(piece, '\\r$', ''), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))
         AS ingredient_line
  FROM (SELECT url, unnest(string_split(ingredients, chr(10))) AS piece FROM recipe_exports
        WHERE ingredients IS NOT NULL)
)
WHERE ingredient_line <> ''
GROUP BY ingredient_line"""
INVALID_DURATION_QUARANTINE_REFERENCE_SQL = f"""
SELECT export_file, line_no, field, raw_value FROM (
  SELECT export_file, line_no, 'cookTime' AS field, "cookTime" AS raw_value FROM recipe_exports
  UNION ALL
  SELECT export_file, line_no, 'prepTime' AS field, "prepTime" AS raw_value FROM recipe_exports
) WHERE {_R.duration_minutes('raw_value')} IS NULL"""
DURATION_FORMAT_PROFILE_REFERENCE_SQL = f"""
WITH v AS (
  SELECT 'cookTime' AS field, "cookTime" AS d FROM recipe_exports
  UNION ALL SELECT 'prepTime', "prepTime" FROM recipe_exports
),
c AS (
  SELECT field, CASE WHEN d IS NULL THEN 'null' WHEN d IN ('', 'PT') THEN 'empty'
    WHEN {_R.duration_minutes('d')} IS NULL THEN 'invalid'
    WHEN {_R.duration_minutes('d')} IS DISTINCT FROM {_R.duration_minutes('d', True)} THEN 'wrap_differs'
    ELSE 'valid' END AS value_class FROM v
),
grid AS (
  SELECT * FROM (VALUES ('cookTime'), ('prepTime')) f(field),
                (VALUES ('null'), ('empty'), ('invalid'), ('wrap_differs'), ('valid')) k(value_class)
)
SELECT g.field, g.value_class, count(c.field) AS value_count
FROM grid g LEFT JOIN c ON g.field = c.field AND g.value_class = c.value_class
GROUP BY g.field, g.value_class"""
DURATION_SQL_FUNCTION_REFERENCE_SQL = DURATION_MINUTES_REFERENCE_SQL
