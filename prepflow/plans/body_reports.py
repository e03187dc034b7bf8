"""Checks and reports over whole feed answers, before they are archived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepflow.functions.json_lines import RECORD, clean_line, line_class
from prepflow.functions.text import ingredient_lines
from prepflow.operators.feed_lines import parse_records
from prepflow.operators.latest import latest_per_key
from prepflow.plans import reference_sql as _R
from prepflow.session import read_table, work_path
from prepflow.sinks.archive import archive_lines

#: A line held by more than this share of all recipes is common, which fewer lines can be than this divides their number.
COMMON_SHARE = 0.001


def record_count(body: Column) -> Column:
    """How many lines of a body are records; none for a null one."""
    lines = F.split(F.coalesce(body, F.lit("")), "\n")
    return F.size(F.filter(lines, lambda line: line_class(clean_line(line)) == RECORD)).cast("bigint")


def body_lines(bodies: DataFrame) -> DataFrame:
    """The lines of answers (source_id, body_id, requested_at, body), numbered from 1; a last line break ends a line."""
    pieces = F.split(F.regexp_replace("body", r"\n\z", ""), "\n")
    return bodies.select("source_id", "body_id", "requested_at", F.posexplode(pieces).alias("at", "value")).select(
        "source_id", "body_id", "requested_at", (F.col("at") + 1).alias("line_no"), "value"
    )


def shrunken_bodies(bodies: DataFrame, earlier: int = 10, share: float = 0.5) -> DataFrame:
    """Feeds whose newest successful answer has at most ``share`` of the records that are usual for them.

    Usual is the median of the ``earlier`` successful answers just before the newest.  Feeds
    with fewer of them, or usually without records, are not reported.  Only the last
    answers of a feed leave the tasks that read them, so a feed with a long history is no burden.
    """
    counted = bodies.where("status = 200").select("source_id", "body_id", "requested_at", record_count(F.col("body")).alias("records"))
    newest = Window.partitionBy("source_id").orderBy(F.desc("requested_at"), F.desc("body_id"))
    recent = counted.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= earlier + 1)
    per_feed = recent.groupBy("source_id").agg(
        F.max(F.when(F.col("age") == 1, F.struct("body_id", "requested_at", "records"))).alias("last"),
        F.expr("percentile(records, 0.5) FILTER (WHERE age > 1)").alias("usual_records"),
        F.count("*").alias("bodies"),
    )
    return per_feed.where(
        (F.col("bodies") > earlier) & (F.col("usual_records") > 0) & (F.col("last.records") <= share * F.col("usual_records"))
    ).select("source_id", "last.*", "usual_records")


def archive_sound_bodies(bodies: DataFrame, held_back: DataFrame, archive: str) -> None:
    """Store the lines of each feed's newest successful answer in place of its earlier ones.

    Feeds ``held_back`` (source_id) keep the copy that the archive has.
    """
    answered = bodies.where("status = 200").join(held_back, "source_id", "left_anti")
    newest = answered.groupBy("source_id").agg(F.max(F.struct("requested_at", "body_id")).alias("last")).select("last.body_id")
    lines = body_lines(answered.join(newest, "body_id", "left_semi")).withColumnRenamed("body_id", "fetch_id")
    archive_lines(lines, archive, answered.select("source_id"))


def feed_shrink_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeds whose newest answer shrank suspiciously; all others' newest answers are archived."""
    bodies = read_table(spark, data_dir, "feed_bodies")
    alerts = work_path(spark, "shrunken-bodies")
    shrunken_bodies(bodies).write.parquet(alerts)
    found = spark.read.parquet(alerts)
    archive_sound_bodies(bodies, found.select("source_id"), work_path(spark, "sound-bodies"))
    return found


def published_recipes(bodies: DataFrame) -> DataFrame:
    """The recipes of successful answers (source_id, url) with the set of ingredient lines of their last record, sorted."""
    lines = body_lines(bodies.where("status = 200"))
    records = parse_records(lines, keep=["source_id", "requested_at", "body_id", "line_no"], fields=["url", "ingredients"])
    latest = latest_per_key(records, ["source_id", "url"], ["requested_at", "body_id", "line_no"])
    return latest.select("source_id", "url", F.array_sort(F.array_distinct(ingredient_lines("ingredients"))).alias("lines"))


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs (a, b, shared, similarity) of distinct ``sets`` (key, lines) with that Jaccard similarity or more.

    Two sets that are so similar share one of the first few lines of each, in any order
    that all sets keep to.  Rare lines come first in it, so that few sets meet; only sets of
    fitting size are compared, once for each pair, at the first line that they share.
    """
    needed = lambda n: F.ceil(n * percent / 100)
    lines = sets.select("key", F.explode("lines").alias("line"))
    total = sets.count()
    common = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > total * COMMON_SHARE)
    ranked = lines.join(F.broadcast(common), "line", "left").select("key", F.struct(F.coalesce("n", F.lit(0)).alias("n"), F.xxhash64("line").alias("hash"), "line").alias("item"))
    ordered = ranked.groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items")).select("key", F.col("items.line").alias("lines"))
    ordered = ordered.withColumn("size", F.size("lines"))
    first = ordered.withColumn("first", F.slice("lines", F.lit(1), (F.col("size") - needed(F.col("size")) + 1).cast("int"))).select("key", "lines", "size", "first", F.explode("first").alias("line"))
    side = lambda name: first.select("line", *[F.col(c).alias(f"{c}_{name}") for c in ("key", "lines", "size", "first")])
    fits = (F.col("key_a") < F.col("key_b")) & (F.least("size_a", "size_b") >= needed(F.greatest("size_a", "size_b")))
    met = side("a").join(side("b"), "line").where(fits & (F.col("line") == F.array_intersect("first_a", "first_b")[0]))
    shared = F.size(F.array_intersect("lines_a", "lines_b")).cast("bigint")
    pairs = met.select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), shared.alias("shared"), (F.col("size_a") + F.col("size_b") - shared).alias("either"))
    return pairs.where(F.col("shared") * 100 >= F.col("either") * percent).select("a", "b", "shared", (F.col("shared") / F.col("either")).alias("similarity"))


def similar_recipes(recipes: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of ``recipes`` (source_id, url, lines) of different feeds and urls with nearly the same lines.

    Recipes with the same lines are compared once for all of them.  Recipes without lines are in no pair.
    """
    keyed = recipes.where(F.size("lines") > 0).withColumn("key", F.sha2(F.array_join("lines", "\n"), 256))
    members = keyed.select("key", "source_id", "url")
    sets = keyed.groupBy("key").agg(F.first("lines").alias("lines"))
    same = sets.select(F.col("key").alias("a"), F.col("key").alias("b"), F.size("lines").cast("bigint").alias("shared"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(sets, percent).union(same)
    left, right = (members.select(F.col("key").alias(k), F.struct("source_id", "url").alias(f"in_{k}")) for k in "ab")
    found = pairs.join(left, "a").join(right, "b").where(
        (F.col("in_a.source_id") != F.col("in_b.source_id")) & (F.col("in_a.url") != F.col("in_b.url")) & ((F.col("a") != F.col("b")) | (F.col("in_a.source_id") < F.col("in_b.source_id")))
    )
    low, high = F.least("in_a", "in_b"), F.greatest("in_a", "in_b")
    return found.select(
        low["source_id"].alias("source_id_a"), low["url"].alias("url_a"), high["source_id"].alias("source_id_b"), high["url"].alias("url_b"), F.col("shared").alias("shared_lines"), "similarity"
    )


def similar_recipes_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes that feeds seem to have taken over from each other."""
    return similar_recipes(published_recipes(read_table(spark, data_dir, "feed_bodies")))


# Reference SQL (DuckDB) stating the results of the reports above.
BODY_LINES_SQL = f"""
body_lines AS (
  SELECT source_id, body_id, requested_at, line_no, {_R.clean('value')} AS c FROM (
    SELECT source_id, body_id, requested_at, unnest(string_split(body, chr(10))) AS value, generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM feed_bodies WHERE status = 200)
)"""
FEED_SHRINK_ALERT_REFERENCE_SQL = f"""WITH {BODY_LINES_SQL},
counts AS (SELECT body_id, count(*) FILTER (WHERE {_R.line_class('c')} = 'record') AS records FROM body_lines GROUP BY 1),
aged AS (
  SELECT source_id, body_id, requested_at, coalesce(records, 0) AS records, row_number() OVER (PARTITION BY source_id ORDER BY requested_at DESC, body_id DESC) AS age
  FROM feed_bodies LEFT JOIN counts USING (body_id) WHERE status = 200
),
usual AS (SELECT source_id, median(records) AS usual_records FROM aged WHERE age BETWEEN 2 AND 11 GROUP BY 1 HAVING count(*) = 10)
SELECT source_id, body_id, requested_at, records, usual_records FROM aged JOIN usual USING (source_id)
WHERE age = 1 AND usual_records > 0 AND records <= usual_records / 2"""
SIMILAR_RECIPES_ACROSS_FEEDS_REFERENCE_SQL = f"""WITH {BODY_LINES_SQL},
decoded AS (
  SELECT *, CASE WHEN {_R.line_class('c')} = 'record' THEN {_R.field('c', 'url')} END AS url,
         CASE WHEN {_R.line_class('c')} = 'record' THEN {_R.field('c', 'ingredients')} END AS ingredients FROM body_lines
),
latest AS (
  SELECT source_id, url, ingredients FROM decoded WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_id, url ORDER BY requested_at DESC, body_id DESC, line_no DESC) = 1
),
lines AS (
  SELECT DISTINCT source_id, url, lower(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS line
  FROM (SELECT source_id, url, unnest(string_split(ingredients, chr(10))) AS line FROM latest)
),
kept AS (SELECT *, count(*) OVER (PARTITION BY source_id, url) AS n FROM lines WHERE line <> '')
SELECT a.source_id AS source_id_a, a.url AS url_a, b.source_id AS source_id_b, b.url AS url_b, count(*) AS shared_lines,
       count(*) / (any_value(a.n) + any_value(b.n) - count(*))::DOUBLE AS similarity
FROM kept a JOIN kept b ON a.line = b.line AND a.source_id < b.source_id AND a.url <> b.url GROUP BY ALL
HAVING count(*) * 5 >= (any_value(a.n) + any_value(b.n) - count(*)) * 4"""
