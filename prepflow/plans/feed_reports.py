"""Reports over the feed archive: difficulty mixes, line quality, fetch health, drift.

Every report reads the stored tables of a data folder and returns a
DataFrame.  Records are the distinct ``(fetch_id, line_no)`` lines that hold
one JSON object; repeated deliveries count once.  Aggregations are partial
(map-side) wherever possible, so a feed holding a large share of all lines is
reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepflow.functions.json_lines import RECIPE_FIELDS, RECORD, clean_line, line_class
from prepflow.functions.text import contains_keyword
from prepflow.operators.feed_lines import LINE_KEY, distinct_lines, line_report_classes, parse_records
from prepflow.operators.latest import latest_per_key
from prepflow.plans import reference_sql as _R
from prepflow.plans.tables import archive_recipes, feed_fetches, feed_lines, feed_sources, recipe_exports, with_minutes
from prepflow.functions.durations import duration_minutes


def _summary(records: DataFrame) -> DataFrame:
    return records.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("recipes"),
        F.sum("total").alias("total_minutes"),
    )


def difficulty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and total minutes per difficulty ('unknown' when a duration is invalid)."""
    return _summary(archive_recipes(spark, data_dir, keep=(), fields=("prepTime", "cookTime")))


def difficulty_summary_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`difficulty_summary`, with whole days dropped from both durations."""
    return _summary(
        archive_recipes(spark, data_dir, keep=(), fields=("prepTime", "cookTime"), wrap_days=True)
    )


def keyword_difficulty_summary(spark: SparkSession, data_dir: str, keyword: str = "beef") -> DataFrame:
    """Records whose ingredients contain ``keyword`` (any case), per difficulty."""
    records = archive_recipes(
        spark,
        data_dir,
        keep=(),
        fields=("ingredients", "prepTime", "cookTime"),
        where=contains_keyword("ingredients", keyword),
    )
    return _summary(records)


def publish_year_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per publication year (NULL unless a valid ``yyyy-MM-dd``) and difficulty."""
    records = archive_recipes(spark, data_dir, keep=(), fields=("datePublished", "prepTime", "cookTime"))
    text = F.col("datePublished")
    year = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.year(F.try_to_date(text, "yyyy-MM-dd")),
    ).cast("int")
    return records.groupBy(year.alias("pub_year"), "difficulty").agg(F.count(F.lit(1)).alias("recipes"))


def difficulty_mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's records per difficulty, with the share of the feed's records."""
    records = archive_recipes(spark, data_dir, keep=("source_id",), fields=("prepTime", "cookTime"))
    counts = records.groupBy("source_id", "difficulty").agg(F.count(F.lit(1)).alias("recipes"))
    per_source = Window.partitionBy("source_id")
    return counts.withColumn("share", F.col("recipes") / F.sum("recipes").over(per_source))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: distinct lines, and how many are records, blank or malformed."""
    classes = line_report_classes(feed_lines(spark, data_dir))
    cls = F.col("line_class")
    out = classes.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(cls == RECORD, 1)).alias("records"),
        F.count(F.when(cls == "blank", 1)).alias("blank"),
        F.count(F.when(~cls.isin(RECORD, "blank"), 1)).alias("malformed"),
    )
    return out.withColumn("malformed_share", F.col("malformed") / F.col("lines"))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows received, distinct lines, repeats and distinct fetches.

    Three partial aggregations, from the finest key up, instead of distinct
    counts per feed: no step groups a whole feed's lines in one task.
    """
    lines = feed_lines(spark, data_dir)
    per_line = lines.groupBy("source_id", *LINE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_fetch = per_line.groupBy("source_id", "fetch_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("lines")
    )
    out = per_fetch.groupBy("source_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return out.select(
        "source_id", "row_count", "lines", (F.col("row_count") - F.col("lines")).alias("repeated"), "fetches"
    )


def feed_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered feed: fetch attempts, successes, not-modified, failures, last success."""
    fetches = feed_fetches(spark, data_dir)
    status = F.col("status")
    stats = fetches.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(status == 200, 1)).alias("ok"),
        F.count(F.when(status == 304, 1)).alias("not_modified"),
        F.max(F.when(status == 200, F.col("requested_at"))).alias("last_ok_at"),
    )
    sources = feed_sources(spark, data_dir).select("source_id", "url", "active")
    joined = sources.join(stats, "source_id", "left")
    fetched = F.coalesce(F.col("fetches"), F.lit(0))
    ok = F.coalesce(F.col("ok"), F.lit(0))
    nm = F.coalesce(F.col("not_modified"), F.lit(0))
    return joined.select(
        "source_id",
        "url",
        "active",
        fetched.alias("fetches"),
        ok.alias("ok"),
        nm.alias("not_modified"),
        (fetched - ok - nm).alias("failed"),
        "last_ok_at",
        F.when(fetched > 0, ok / fetched).alias("success_rate"),
    )


def feed_freshness_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered feed: hours between successive successful fetches, and the share of fetches that found nothing new."""
    fetches = feed_fetches(spark, data_dir).select("source_id", "status", F.unix_micros("requested_at").alias("at"))
    in_order = Window.partitionBy("source_id").orderBy("at")
    gaps = fetches.where(F.col("status") == 200).select("source_id", (F.col("at") - F.lag("at").over(in_order)).alias("gap"))
    gaps = gaps.groupBy("source_id").agg(
        F.count("gap").alias("gaps"),
        (F.percentile("gap", 0.5) / 3.6e9).alias("median_gap_hours"),
        (F.max("gap") / 3.6e9).alias("max_gap_hours"),
    )
    answers = fetches.groupBy("source_id").agg(
        F.count("*").alias("fetches"), (F.count_if(F.col("status") == 304) / F.count("*")).alias("not_modified_share")
    )
    joined = feed_sources(spark, data_dir).select("source_id").join(answers, "source_id", "left").join(gaps, "source_id", "left")
    joined = joined.fillna(0, ["fetches", "gaps"])
    return joined.select("source_id", "fetches", "gaps", "median_gap_hours", "max_gap_hours", "not_modified_share")


def _value_type(variant_type: F.Column) -> F.Column:
    t = F.upper(variant_type)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, top-level key and JSON value type: lines carrying it, and whether it is expected.

    Keys are taken from each record with a per-row explode of its decoded
    object, so only small (key, type) rows are shuffled.
    """
    lines = feed_lines(spark, data_dir).withColumn("_clean", clean_line("value"))
    records = lines.where(line_class("_clean") == RECORD)
    entries = records.select(
        "source_id",
        *LINE_KEY,
        F.explode(F.map_entries(F.try_parse_json("_clean").cast("map<string,variant>"))).alias("e"),
    ).select(
        "source_id",
        *LINE_KEY,
        F.col("e.key").alias("json_key"),
        _value_type(F.schema_of_variant(F.col("e.value"))).alias("value_type"),
    )
    distinct_entries = entries.dropDuplicates([*LINE_KEY, "json_key"])
    counts = distinct_entries.groupBy("source_id", "json_key", "value_type").agg(
        F.count(F.lit(1)).alias("lines")
    )
    expected = F.col("json_key").isin(*RECIPE_FIELDS) & F.col("value_type").isin("string", "null")
    return counts.withColumn("expected", expected)


def recipe_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes (by url) seen in at least two records: versions, first and last fetch time.

    A version is the nine decoded fields; it is reduced to a SHA-256 digest
    before the shuffle, so long descriptions are not moved.
    """
    parsed = parse_records(feed_lines(spark, data_dir), keep=(*LINE_KEY, "fetched_at"))
    digest = F.sha2(F.to_json(F.struct(*[F.col(f) for f in RECIPE_FIELDS])), 256)
    slim = distinct_lines(parsed.select(*LINE_KEY, "fetched_at", "url", digest.alias("version")))
    slim = slim.where(F.col("url").isNotNull())
    per_version = slim.groupBy("url", "version").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")
    )
    per_url = per_version.groupBy("url").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )
    return per_url.where(F.col("records") >= 2)


def approx_distinct_recipes_per_source(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct recipe urls per feed.

    Repeated lines cannot raise a distinct estimate, so the archive is not
    de-duplicated first and no shuffle of lines is needed.
    """
    records = parse_records(feed_lines(spark, data_dir), keep=("source_id",), fields=("url",))
    return records.groupBy("source_id").agg(F.approx_count_distinct("url", rsd).alias("approx_recipes"))


def approx_total_minutes_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of total minutes per difficulty."""
    records = archive_recipes(spark, data_dir, keep=(), fields=("prepTime", "cookTime"))
    valued = records.where(F.col("total").isNotNull())
    return valued.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("total", 0.9, accuracy).cast("bigint").alias("p90"),
    )


def slowest_recipes_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` recipes with the longest total time, each by its latest fetched version.

    The latest version per url is a partial aggregate; the top ``k`` is taken
    per partition and merged (no global sort of all recipes).
    """
    records = parse_records(
        feed_lines(spark, data_dir), keep=("fetched_at", *LINE_KEY), fields=("url", "name", "prepTime", "cookTime")
    )
    latest = latest_per_key(records, key=["url"], order=["fetched_at", "fetch_id", "line_no"])
    valued = with_minutes(latest).where(F.col("total").isNotNull())
    top = valued.orderBy(F.col("total").desc(), F.col("url").asc()).limit(k)
    ranked = top.select("url", "name", F.col("total").alias("total_minutes")).withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.col("total_minutes").desc(), F.col("url").asc())).cast("int"),
    )
    return ranked.select("position", "url", "name", "total_minutes")


def export_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe urls only in exports, only in feeds, in both, and in both with differing cook minutes.

    Sets of cook minutes are compared by counting, not by collecting them:
    per (url, minutes) whether each side has it, then per url whether any
    value is on one side only.
    """
    cook = duration_minutes("cookTime", on_invalid="null").alias("m")
    exports = recipe_exports(spark, data_dir).select("url", cook, F.lit(True).alias("in_e"))
    feeds = parse_records(feed_lines(spark, data_dir), keep=(), fields=("url", "cookTime")).select(
        "url", cook, F.lit(False).alias("in_e")
    )
    both = exports.unionByName(feeds).where(F.col("url").isNotNull())
    per_value = both.groupBy("url", "m").agg(
        F.max(F.col("in_e").cast("int")).alias("e"), F.max((~F.col("in_e")).cast("int")).alias("f")
    )
    per_url = per_value.groupBy("url").agg(
        F.max("e").alias("e"), F.max("f").alias("f"), F.max((F.col("e") != F.col("f")).cast("int")).alias("d")
    )
    totals = per_url.agg(
        F.count(F.when((F.col("e") == 1) & (F.col("f") == 0), 1)).alias("exports_only"),
        F.count(F.when((F.col("e") == 0) & (F.col("f") == 1), 1)).alias("feeds_only"),
        F.count(F.when((F.col("e") == 1) & (F.col("f") == 1), 1)).alias("both"),
        F.count(F.when((F.col("e") == 1) & (F.col("f") == 1) & (F.col("d") == 1), 1)).alias("both_cook_differs"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("category"), F.col(name).alias("urls"))
                    for name in ("exports_only", "feeds_only", "both", "both_cook_differs")
                ]
            )
        ).alias("r")
    ).select("r.category", "r.urls")


# Reference SQL (DuckDB) stating the results of the reports above.
DIFFICULTY_SUMMARY_REFERENCE_SQL = f"""WITH {_R.RECIPES}
SELECT difficulty, count(*) AS recipes, CAST(sum(total) AS BIGINT) AS total_minutes FROM recipes GROUP BY difficulty"""
DIFFICULTY_SUMMARY_WRAPPED_REFERENCE_SQL = f"""WITH {_R.RECIPES_WRAPPED}
SELECT difficulty, count(*) AS recipes, CAST(sum(total) AS BIGINT) AS total_minutes FROM recipes GROUP BY difficulty"""
KEYWORD_DIFFICULTY_SUMMARY_REFERENCE_SQL = f"""WITH {_R.RECIPES}
SELECT difficulty, count(*) AS recipes, CAST(sum(total) AS BIGINT) AS total_minutes FROM recipes
WHERE contains(lower(ingredients), 'beef') GROUP BY difficulty"""
PUBLISH_YEAR_DIFFICULTY_REFERENCE_SQL = f"""WITH {_R.RECIPES}
SELECT CASE WHEN regexp_full_match("datePublished", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(year(try_strptime("datePublished", '%Y-%m-%d')) AS INTEGER) END AS pub_year,
       difficulty, count(*) AS recipes
FROM recipes GROUP BY 1, 2"""
DIFFICULTY_MIX_BY_SOURCE_REFERENCE_SQL = f"""WITH {_R.RECIPES}
SELECT source_id, difficulty, count(*) AS recipes,
       count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS share
FROM recipes GROUP BY source_id, difficulty"""
MALFORMED_LINE_REPORT_REFERENCE_SQL = f"""WITH {_R.CLASSIFIED_LINES}
SELECT source_id, count(*) AS lines, count(*) FILTER (WHERE k = 'record') AS records,
       count(*) FILTER (WHERE k = 'blank') AS blank,
       count(*) FILTER (WHERE k NOT IN ('record', 'blank')) AS malformed,
       count(*) FILTER (WHERE k NOT IN ('record', 'blank')) / count(*) AS malformed_share
FROM classified GROUP BY source_id"""
DUPLICATE_LINE_REPORT_REFERENCE_SQL = """
SELECT source_id, count(*) AS row_count, count(DISTINCT (fetch_id, line_no)) AS lines,
       count(*) - count(DISTINCT (fetch_id, line_no)) AS repeated, count(DISTINCT fetch_id) AS fetches
FROM feed_lines GROUP BY source_id"""
FEED_SOURCE_HEALTH_REFERENCE_SQL = """
SELECT s.source_id, s.url, s.active, count(f.fetch_id) AS fetches,
       count(*) FILTER (WHERE f.status = 200) AS ok,
       count(*) FILTER (WHERE f.status = 304) AS not_modified,
       count(f.fetch_id) - count(*) FILTER (WHERE f.status = 200) - count(*) FILTER (WHERE f.status = 304) AS failed,
       max(f.requested_at) FILTER (WHERE f.status = 200) AS last_ok_at,
       CASE WHEN count(f.fetch_id) > 0 THEN count(*) FILTER (WHERE f.status = 200) / count(f.fetch_id) END
         AS success_rate
FROM feed_sources s LEFT JOIN feed_fetches f ON s.source_id = f.source_id
GROUP BY s.source_id, s.url, s.active"""
FEED_FRESHNESS_BY_SOURCE_REFERENCE_SQL = """
WITH g AS (
  SELECT source_id, epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (PARTITION BY source_id ORDER BY requested_at) AS gap
  FROM feed_fetches WHERE status = 200),
m AS (SELECT source_id, count(gap) AS gaps, median(gap) / 3.6e9 AS median_gap_hours, max(gap) / 3.6e9 AS max_gap_hours FROM g GROUP BY 1),
a AS (SELECT source_id, count(*) AS fetches, count(*) FILTER (WHERE status = 304) / count(*) AS not_modified_share FROM feed_fetches GROUP BY 1)
SELECT s.source_id, coalesce(fetches, 0) AS fetches, coalesce(gaps, 0) AS gaps, median_gap_hours, max_gap_hours, not_modified_share
FROM feed_sources s LEFT JOIN a ON s.source_id = a.source_id LEFT JOIN m ON s.source_id = m.source_id"""
SCHEMA_DRIFT_REPORT_REFERENCE_SQL = f"""WITH {_R.CLASSIFIED_LINES},
keyed AS (
  SELECT source_id, c, unnest(json_keys(c)) AS json_key FROM classified WHERE k = 'record'
),
typed AS (
  SELECT source_id, json_key,
         CASE json_type(c, '$."' || replace(json_key, '"', '\\"') || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_type
  FROM keyed
)
SELECT source_id, json_key, value_type, count(*) AS lines,
       json_key IN ({", ".join("'" + f + "'" for f in _R.RECIPE_FIELDS)}) AND value_type IN ('string', 'null') AS expected
FROM typed GROUP BY 1, 2, 3"""
RECIPE_REFETCH_CHANGES_REFERENCE_SQL = f"""WITH {_R.RECORDS}
SELECT url, count(*) AS records,
       count(DISTINCT ({", ".join('"' + f + '"' for f in _R.RECIPE_FIELDS)})) AS versions,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM records WHERE url IS NOT NULL GROUP BY url HAVING count(*) >= 2"""
SLOWEST_RECIPES_TOP_K_REFERENCE_SQL = f"""WITH {_R.RECIPES},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC, line_no DESC) AS rn
  FROM recipes WHERE url IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, url ASC) AS INTEGER) AS position, url, name,
       total AS total_minutes
FROM latest WHERE rn = 1 AND total IS NOT NULL
ORDER BY total DESC, url ASC LIMIT 100"""
EXPORT_FEED_OVERLAP_REFERENCE_SQL = f"""WITH {_R.RECORDS},
e AS (SELECT DISTINCT url, {_R.duration_minutes('"cookTime"')} AS m FROM recipe_exports WHERE url IS NOT NULL),
f AS (SELECT DISTINCT url, {_R.duration_minutes('"cookTime"')} AS m FROM records WHERE url IS NOT NULL),
eu AS (SELECT DISTINCT url FROM e), fu AS (SELECT DISTINCT url FROM f),
differs AS (
  SELECT url FROM (SELECT * FROM e EXCEPT SELECT * FROM f)
  UNION SELECT url FROM (SELECT * FROM f EXCEPT SELECT * FROM e)
)
SELECT 'exports_only' AS category, (SELECT count(*) FROM eu WHERE url NOT IN (SELECT url FROM fu)) AS urls
UNION ALL SELECT 'feeds_only', (SELECT count(*) FROM fu WHERE url NOT IN (SELECT url FROM eu))
UNION ALL SELECT 'both', (SELECT count(*) FROM eu WHERE url IN (SELECT url FROM fu))
UNION ALL SELECT 'both_cook_differs',
  (SELECT count(*) FROM eu WHERE url IN (SELECT url FROM fu) AND url IN (SELECT url FROM differs))"""
