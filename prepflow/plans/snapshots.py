"""A current recipe table that mirrors what each feed publishes now.

Recipes that a feed adds, changes or drops are added, replaced and removed.  An answer that
lost most of its recipes is taken for a fault of the feed and skipped, so that it removes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from prepflow.functions.json_lines import RECIPE_FIELDS
from prepflow.operators.feed_lines import parse_records
from prepflow.operators.latest import latest_per_key
from prepflow.plans import reference_sql as _R
from prepflow.plans.body_reports import BODY_LINES_SQL, body_lines, record_count
from prepflow.plans.tables import HISTORY_SCHEMA, with_minutes
from prepflow.session import read_table, work_path
from prepflow.sinks.versions import read_units, replace_units

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("source_id", T.LongType()), *[f for f in HISTORY_SCHEMA.fields if f.name != "date_of_execution"]]
)
_KEY = ["source_id", "url"]
_CHANGE = "change_number"
_CHANGES_SCHEMA = T.StructType(
    [*SNAPSHOT_SCHEMA.fields, T.StructField("removed", T.BooleanType()), T.StructField(_CHANGE, T.IntegerType())]
)


def count_records(bodies: DataFrame) -> DataFrame:
    """The records of each successful answer: source_id, body_id, requested_at, records."""
    return bodies.where("status = 200").select("source_id", "body_id", "requested_at", record_count(F.col("body")).alias("records"))


def newest_sound_bodies(counted: DataFrame, earlier: int = 10, share: float = 0.5) -> DataFrame:
    """Each feed's newest answer that is not broken, by the counts of ``count_records``: source_id, body_id.

    An answer is broken if it has at most ``share`` (one half or less) of the median records of the
    ``earlier`` successful answers just before it, broken ones included; with fewer before it, it is sound.

    Only the last answers of a feed are compared, and they always suffice.  In an unbroken row of
    broken answers, the largest of each ``earlier`` ones is at most half the largest of those before.
    An array has fewer than 2^31 lines, so after 32 such groups the median is 0 and the next answer is sound.
    """
    enough = 34 * earlier
    newest = Window.partitionBy("source_id").orderBy(F.desc("requested_at"), F.desc("body_id"))
    before = newest.rowsBetween(1, earlier)
    judged = (
        counted.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= enough + earlier)
        .withColumn("usual", F.when(F.count("*").over(before) == earlier, F.percentile("records", 0.5).over(before)))
    )
    broken = F.coalesce((F.col("usual") > 0) & (F.col("records") <= share * F.col("usual")), F.lit(False))
    return judged.where(~broken).groupBy("source_id").agg(F.min_by("body_id", "age").alias("body_id"))


def body_recipes(bodies: DataFrame) -> DataFrame:
    """The recipes in ``bodies`` (one per feed), one row per url: its last record, with minutes and difficulty."""
    records = parse_records(body_lines(bodies), keep=["source_id", "line_no"], fields=RECIPE_FIELDS)
    last = latest_per_key(records, _KEY, ["line_no"]).drop("line_no")
    return with_minutes(last).select(*SNAPSHOT_SCHEMA.names)


def _changes(spark: SparkSession, path: str) -> DataFrame:
    return read_units(spark, path, _CHANGES_SCHEMA, _CHANGE)


def _newest(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, _KEY, [_CHANGE]).where("NOT removed").select(*SNAPSHOT_SCHEMA.names)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current recipes, one row per source_id and url."""
    return _newest(_changes(spark, path))


def sync_snapshot(spark: SparkSession, bodies: DataFrame, path: str) -> None:
    """Make the table at ``path`` mirror the newest sound answer of every feed in ``bodies``.

    Feeds without a successful answer there keep their recipes.  Only differences are stored, and they
    become visible together, so a stopped run leaves the table as it was and can be started
    again; a run without differences stores nothing.
    """
    work = work_path(spark, "snapshot-sync")
    # Each step is stored, which keeps the long expressions for records and minutes out of the plans after it.
    count_records(bodies).write.parquet(f"{work}/counts")
    counts = spark.read.schema("source_id bigint, body_id bigint, requested_at timestamp, records bigint").parquet(f"{work}/counts")
    newest_sound_bodies(counts).write.parquet(f"{work}/applied")
    applied = spark.read.schema("source_id bigint, body_id bigint").parquet(f"{work}/applied")
    body_recipes(bodies.join(applied.select("body_id"), "body_id", "left_semi")).write.parquet(f"{work}/wanted")
    wanted = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{work}/wanted")
    stored = _changes(spark, path)
    number = (stored.agg(F.max(_CHANGE)).first()[0] or 0) + 1
    fields = [c for c in SNAPSHOT_SCHEMA.names if c not in _KEY]
    side = lambda rows, name: rows.select(*_KEY, F.struct(*fields).alias(name))
    current = _newest(stored).join(applied.select("source_id"), "source_id", "left_semi")
    both = side(current, "old").join(side(wanted, "new"), _KEY, "full").where("NOT (old <=> new)")
    differences = both.select(*_KEY, "new.*", F.isnull("new").alias("removed")).select(*SNAPSHOT_SCHEMA.names, "removed")
    differences.write.parquet(f"{work}/differences")
    found = spark.read.schema(T.StructType(_CHANGES_SCHEMA.fields[:-1])).parquet(f"{work}/differences")
    if not found.isEmpty():
        replace_units(found.withColumn(_CHANGE, F.lit(number)), path, _CHANGE)


def feed_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with the answers of the first half of the time, then with all of them, and read the table."""
    bodies, table = read_table(spark, data_dir, "feed_bodies"), work_path(spark, "snapshot")
    half = bodies.agg(F.timestamp_micros(((F.unix_micros(F.min("requested_at")) + F.unix_micros(F.max("requested_at"))) / 2).cast("bigint"))).first()[0]
    sync_snapshot(spark, bodies.where(F.col("requested_at") <= F.lit(half)), table)
    sync_snapshot(spark, bodies, table)
    return read_snapshot(spark, table)


#: Reference SQL (DuckDB) stating the table after the sync.
FEED_SNAPSHOT_SYNC_REFERENCE_SQL = f"""WITH {BODY_LINES_SQL},
counts AS (SELECT body_id, count(*) FILTER (WHERE {_R.line_class('c')} = 'record') AS records FROM body_lines GROUP BY 1),
judged AS (
  SELECT source_id, body_id, requested_at, coalesce(records, 0) AS records, median(coalesce(records, 0)) OVER w AS usual, count(*) OVER w AS earlier
  FROM feed_bodies LEFT JOIN counts USING (body_id) WHERE status = 200
  WINDOW w AS (PARTITION BY source_id ORDER BY requested_at, body_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
applied AS (
  SELECT body_id FROM judged WHERE NOT (earlier = 10 AND usual > 0 AND records <= usual / 2)
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY requested_at DESC, body_id DESC) = 1
),
decoded AS (
  SELECT source_id, line_no, {", ".join(_R.field("record", f) + ' AS "' + f + '"' for f in _R.RECIPE_FIELDS)}
  FROM (SELECT *, CASE WHEN {_R.line_class('c')} = 'record' THEN c END AS record FROM body_lines WHERE body_id IN (SELECT body_id FROM applied))
),
latest AS (
  SELECT * EXCLUDE (line_no) REPLACE ({_R.duration_minutes('"prepTime"')} AS "prepTime", {_R.duration_minutes('"cookTime"')} AS "cookTime")
  FROM (SELECT * FROM decoded WHERE url IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source_id, url ORDER BY line_no DESC) = 1)
)
SELECT *, {_R.difficulty('CAST("prepTime" AS BIGINT) + CAST("cookTime" AS BIGINT)')} AS difficulty FROM latest"""
