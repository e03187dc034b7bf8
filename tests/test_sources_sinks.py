"""JSON Lines sources and Parquet / catalog sinks on small hand-made inputs, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from prepflow.functions.json_lines import RECIPE_SCHEMA
from prepflow.operators.transforms import filter_keyword, with_execution_date
from prepflow.plans import etl
from prepflow.plans.tables import HISTORY_SCHEMA
from prepflow.sinks.catalog import append_table, ensure_external_table
from prepflow.sinks.parquet import append_parquet, read_partitioned
from prepflow.sources.json_lines import infer_record_schema, read_json_lines, read_json_lines_inferred

# Made-up feed lines for the test; several are deliberately malformed
# (truncated, wrapped in an array) or carry a byte-order mark and a carriage return.
LINES = [
    '{"name": "a", "cookTime": "PT5M", "prepTime": "PT10M", "recipeYield": 4}',
    "",
    "   ",
    '﻿{"name": "bom", "cookTime": {"value": 3, "unit": "min"}}\r',
    '[{"name": "wrapped"}]',
    '{"name": "trunc", "ingredients": "1 c',
    '{"Name": "case", "name": null, "tags": ["x"], "nutrition": {"calories": 5, "fat": "1 g"}}',
    '{"name": "last", "description": "caf\\u00e9"}',
]


@pytest.fixture()
def jsonl(scratch):
    folder = os.path.join(scratch, "in", "nested")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES))
    return os.path.join(scratch, "in")


def test_declared_schema_scan(spark, jsonl):
    rows = read_json_lines(spark, jsonl).collect()
    names = sorted((r.name or "") for r in rows)
    assert names == ["", "a", "bom", "last"]
    by_name = {r.name: r for r in rows}
    assert by_name["a"].recipeYield == "4"
    assert by_name["bom"].cookTime == '{"value":3,"unit":"min"}'
    assert by_name["last"].description == "café"
    assert by_name[None].cookTime is None


def test_a_schema_is_inferred_in_one_pass(spark):
    made_up = ['{"it\'s":{"a":1},"tags":["x"],"n":1}', '{"it\'s":{"b":"y","a":null},"tags":null,"n":2.5}', '{"it\'s":null,"tags":[],"n":null}']
    read = spark.sparkContext.accumulator(0)

    def passed(text):
        read.add(1)
        return text

    lines = spark.createDataFrame([(x,) for x in made_up], "value string")
    records = lines.select(F.udf(passed, "string").asNondeterministic()("value").alias("_clean"))
    assert infer_record_schema(spark, records).simpleString() == "struct<it's:struct<a:bigint,b:string>,n:double,tags:array<string>>"
    assert read.value == len(made_up)


def test_schema_of_odd_names_and_mixed_values(spark):
    # Made-up records with awkward keys.
    made_up = [
        '{"A":true,"a":1,"k:<,`x (y":[1],"mixed":{"b":1},"none":null,"big":12345678901234567890,"in":{"w":1.5}}',
        '{"a":null,"k:<,`x (y":[null],"mixed":"s","none":null,"":"empty","in":{"w":2,"v,:":[]}}',
        "{}",
    ]
    records = spark.createDataFrame([(x,) for x in made_up], "_clean string")
    found = {f.name: f.dataType.simpleString() for f in infer_record_schema(spark, records)}
    assert found == {
        "": "string", "A": "boolean", "a": "bigint", "big": "double", "in": "struct<v,::array<string>,w:double>",
        "k:<,`x (y": "array<bigint>", "mixed": "string", "none": "string",
    }
    assert list(found) == sorted(found)
    assert infer_record_schema(spark, records.where("false")).fields == []


def test_inferred_scan_drops_blank_lines_without_parsing(spark, jsonl):
    plan = read_json_lines_inferred(spark, jsonl)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Filter ")
    assert "parseJson" in above and below and "parseJson" not in below


def test_inferred_scan_keeps_malformed_lines(spark, jsonl):
    df = read_json_lines_inferred(spark, jsonl)
    assert df.columns[-1] == "_corrupt_record"
    assert df.columns[:-1] == sorted(df.columns[:-1])
    rows = df.collect()
    assert len(rows) == 6
    corrupt = sorted(r._corrupt_record for r in rows if r._corrupt_record is not None)
    assert corrupt == sorted([LINES[4], LINES[5]])
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types["nutrition"] == "struct<calories:bigint,fat:string>"
    assert types["tags"] == "array<string>"
    assert types["cookTime"] == "string"
    assert types["recipeYield"] == "bigint"


def test_keyword_filter_rules(spark):
    df = spark.createDataFrame(
        [("Ground BEEF",), ("Beefsteak",), (None,), ("2% milk",), ("crème",), ("100% rye",)], "ingredients string"
    )
    assert filter_keyword(df, "beef").count() == 2
    assert filter_keyword(df, "BEEF").count() == 2
    assert filter_keyword(df, "%").count() == 2
    assert filter_keyword(df, "creme").count() == 0
    assert filter_keyword(df, "").count() == 5
    assert filter_keyword(df, None).count() == 0


def _history_rows(spark):
    rows = [
        ("n1", "i", "u1", "img", 10, "1", "2020-01-01", 5, "d", "easy", dt.date(2024, 1, 1)),
        ("n1", "i", "u1", "img", 10, "1", "2020-01-01", 5, "d", "easy", dt.date(2024, 1, 1)),
        ("", None, None, "", 70, "", "", 0, "", "hard", dt.date(2024, 2, 1)),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


@pytest.mark.parametrize("parts", [[], ["difficulty"], ["date_of_execution", "difficulty"]])
def test_append_keeps_every_row(spark, scratch, parts):
    df = _history_rows(spark)
    target = os.path.join(scratch, "out")
    append_parquet(df, target, parts)
    append_parquet(df, target, parts)
    append_parquet(df.limit(0), target, parts)
    back = read_partitioned(spark, target, HISTORY_SCHEMA)
    expected = sorted(list(map(tuple, df.collect())) * 2, key=repr)
    assert sorted(map(tuple, back.collect()), key=repr) == expected
    if parts == ["date_of_execution", "difficulty"]:
        assert os.path.isdir(os.path.join(target, "date_of_execution=2024-01-01", "difficulty=easy"))


def test_empty_target_reads_as_no_rows(spark, scratch):
    target = os.path.join(scratch, "empty")
    append_parquet(_history_rows(spark).limit(0), target, ["difficulty"])
    assert read_partitioned(spark, target, HISTORY_SCHEMA).count() == 0


def test_partition_filter_reaches_scan(spark, scratch):
    target = os.path.join(scratch, "hist")
    append_parquet(_history_rows(spark), target, ["difficulty", "date_of_execution"])
    df = read_partitioned(spark, target, HISTORY_SCHEMA).where(F.col("difficulty") == "hard")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(difficulty" in plan
    assert df.count() == 1


def test_catalog_table_create_append_and_reject(spark, scratch):
    df = _history_rows(spark)
    location = os.path.join(scratch, "tbl with 'quote")
    append_parquet(df, location, ["difficulty"])
    name = ensure_external_table(
        spark, "prepflow_test_db", "recipes", df.schema, location, ["difficulty"], os.path.join(scratch, "db")
    )
    ensure_external_table(spark, "prepflow_test_db", "recipes", df.schema, location, ["difficulty"])
    assert spark.table(name).count() == 3
    append_table(df.select(*reversed(df.columns)), "prepflow_test_db", "recipes")
    assert spark.table(name).count() == 6
    with pytest.raises(ValueError):
        append_table(df.withColumn("extra", F.lit(1)), "prepflow_test_db", "recipes")
    assert spark.table(name).count() == 6
    spark.sql(f"DROP TABLE {name}")
    assert os.path.isdir(location)


def test_catalog_table_takes_new_columns(spark, scratch):
    old = _history_rows(spark)
    name = etl.load_table(old, "prepflow_test_db", "grown", os.path.join(scratch, "grown"), database_location=os.path.join(scratch, "db"))
    extra = F.expr("CASE name WHEN '' THEN array() END").cast("array<string>")
    new = old.select(extra.alias("tags"), F.expr("named_struct('a key', CAST(NULL AS bigint))").alias("nutrition"), "*")
    for _ in range(2):
        etl.load_with_new_fields(new, "prepflow_test_db", "grown")
    append_table(old.drop("image"), "prepflow_test_db", "grown")
    rows = lambda df: sorted(map(repr, df.select(*sorted(new.columns)).collect()))
    without = old.withColumns({"tags": F.lit(None).cast("array<string>"), "nutrition": F.lit(None).cast(new.schema["nutrition"].dataType)})
    assert rows(spark.table(name)) == rows(without.union(without.withColumn("image", F.lit(None))).unionByName(new).unionByName(new))
    with pytest.raises(ValueError):
        etl.load_with_new_fields(old.select("*", F.lit(1).alias("tags"), F.lit(1).alias("more")), "prepflow_test_db", "grown")
    with pytest.raises(ValueError):
        append_table(old.drop("difficulty"), "prepflow_test_db", "grown")
    assert "more" not in spark.table(name).columns
    spark.sql(f"DROP TABLE {name}")


def test_run_date_defaults_to_one_session_date(spark):
    df = spark.range(3)
    stamped = with_execution_date(df).select("date_of_execution").distinct().collect()
    assert len(stamped) == 1
    assert stamped[0][0] == spark.sql("SELECT current_date()").first()[0]


def test_pipeline_errors_propagate_and_session_survives(spark, jsonl, scratch):
    with pytest.raises(Exception):
        etl.run_pipeline(spark, jsonl, os.path.join(scratch, "t"), run_date="2025-01-15", on_invalid="error")
    assert spark.range(1).count() == 1


def test_pipeline_and_stages_agree(spark, jsonl, scratch):
    whole = os.path.join(scratch, "whole")
    etl.run_pipeline(spark, jsonl, whole, run_date="2025-01-15", on_invalid="null")
    raw = os.path.join(scratch, "raw")
    etl.extract(spark, jsonl, output=raw)
    assert spark.sql("SELECT count(*) FROM recipes").first()[0] == 4
    staged = os.path.join(scratch, "staged")
    stored = spark.read.schema(RECIPE_SCHEMA).parquet(raw)
    etl.load(etl.transform(stored, "2025-01-15", "null"), staged)
    a = sorted(map(tuple, etl.read_output(spark, whole).collect()), key=repr)
    b = sorted(map(tuple, etl.read_output(spark, staged).collect()), key=repr)
    assert a == b and len(a) == 4
