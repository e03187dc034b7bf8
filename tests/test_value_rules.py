"""Rules for single values, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.functions.durations import duration_minutes, duration_minutes_sql
from prepflow.functions.json_lines import clean_line, decode_record, line_class
from prepflow.functions.text import contains_keyword
from prepflow.plans.export_reports import search_term_match_counts


def test_minutes_are_cut_not_rounded(spark):
    wanted = {"PT59.999999S": 0, "PT1M59.999999S": 1, "-PT59.999999S": 0, "-PT1M59.999999S": -1, "PT60S": 1, "PT1H": 60}
    rows = spark.createDataFrame([(k,) for k in wanted], "d string")
    found = rows.select("d", duration_minutes("d").alias("m"), F.expr(duration_minutes_sql("d")).alias("s")).collect()
    assert {r.d: r.m for r in found} == wanted == {r.d: r.s for r in found}


@pytest.mark.parametrize(
    ("line", "kind"),
    [
        ('{"name":"a"}', "record"),
        (' {"name":"a"}\t\r', "record"),
        ('{"name":"a"} {"name":"b"}', "not_json"),
        ('{"name":"a"}, {"name":"b"}', "not_json"),
        ('{"name":"a"}garbage}', "not_json"),
        ('{"name":"a"}]', "not_json"),
        ("12 abc", "not_json"),
        ("12", "not_object"),
        ("[{}]", "not_object"),
        ("null", "not_object"),
        ("  ", "blank"),
    ],
)
def test_a_record_is_one_object(spark, line, kind):
    rows = spark.createDataFrame([(line,)], "value string")
    assert rows.select(line_class(clean_line("value"))).first()[0] == kind


@pytest.mark.parametrize(
    ("value", "text"),
    [
        ("12.50", "12.50"),
        ("1e3", "1e3"),
        ("-0", "-0"),
        ("12", "12"),
        ("1234567890123456789012345.10", "1234567890123456789012345.10"),
        ('{"a": [1.0, -2.50E+1, "3.0"], "b": {"c": 0.10}}', '{"a":[1.0,-2.50E+1,"3.0"],"b":{"c":0.10}}'),
        ('"say \\"x: 1.0\\", 2.0"', 'say "x: 1.0", 2.0'),
        ("null", None),
        ("true", "true"),
    ],
)
def test_numbers_keep_their_text(spark, value, text):
    line = f'{{"Name": 7.0, "name" : {value}, "n": 1.50, "tags": ["a"], "more": "{"é" * 50_000}{chr(92)}u00e9"}}'
    rows = spark.createDataFrame([(line,)], "value string")
    found = rows.select(decode_record("value", T._parse_datatype_string("name string, n double, tags array<string>, absent string")).alias("r")).first().r
    assert (found.name, found.n, found.tags, found.absent) == (text, 1.5, ["a"], None)
    assert rows.select(decode_record("value").alias("r")).first().r.name == text


def test_keywords_are_lowered_by_character(spark):
    rows = spark.createDataFrame([("ΣΑΣΑ", "ΣΑΣ", True), ("DİLL", "dill", True), ("50% off", "0%", True), ("a", "b", False), (None, "a", None)], "t string, k string, want boolean")
    assert all(r.want == r.found for r in rows.select("want", contains_keyword("t", F.col("k")).alias("found")).collect())


def test_terms_match_texts_in_full(spark, scratch):
    texts = ["Tofu\nrice", "tofu\nrice", "TOFFEE", "", None, "ΣΑΣΑ 😀 x", "Tofu\nrice"]
    exports = [(t, f"u{i % 6}" if i != 1 else None) for i, t in enumerate(texts)]
    terms = ["tof", "TOFU", "t", "to", "", None, "ΣΑΣ", "😀 x", "\nr", "%", "tofu rice"]
    names = "name image cookTime recipeYield datePublished prepTime description".split()
    frame = spark.createDataFrame(exports, "ingredients string, url string")
    frame.select("*", *[F.lit(None).cast("string").alias(c) for c in names]).write.parquet(f"{scratch}/recipe_exports.parquet")
    spark.createDataFrame(list(enumerate(terms)), "term_id bigint, term string").write.parquet(f"{scratch}/search_terms.parquet")
    counts = search_term_match_counts(spark, scratch)
    lower = lambda t: "".join(c.lower() if c != "İ" else "i" for c in t)
    for r in counts.collect():
        hits = [u for t, u in exports if t is not None and r.term is not None and lower(r.term) in lower(t)]
        assert (r.records, r.recipes) == (len(hits), len(set(hits) - {None})), r.term
    assert "NestedLoop" not in counts._jdf.queryExecution().toString()
