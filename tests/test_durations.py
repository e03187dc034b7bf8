"""Duration conversion: fixed vectors, both modes, SQL function, strict mode, random components."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepflow.functions import difficulty, duration_minutes, register_sql_functions, total_minutes

# (text, elapsed minutes, minutes with whole days dropped); None means invalid.
VECTORS = [
    ("PT10M", 10, 10),
    ("PT1H20M", 80, 80),
    ("PT", 0, 0),
    ("PT120M", 120, 120),
    ("", 0, 0),
    ("PT3H", 180, 180),
    ("PT59S", 0, 0),
    ("PT90S", 1, 1),
    ("PT1.5H", 90, 90),
    ("PT0,5H", 30, 30),
    ("PT4.1H", 246, 246),
    ("P0Y0M0DT0H35M0.000S", 35, 35),
    ("PT23H59M", 1439, 1439),
    ("PT24H", 1440, 0),
    ("PT25H", 1500, 60),
    ("P1DT10M", 1450, 10),
    ("P1W", 10080, 0),
    ("P1M", None, 0),
    ("-PT10M", -10, 1430),
    ("-PT90S", -1, 1438),
    ("P", None, None),
    ("pt10m", None, None),
    ("20 min", None, None),
    ("PT5M1H", None, None),
    (None, None, None),
    (" PT15M", None, None),
    ("PT10M\n", None, None),
    ("P1DT", None, None),
    ("-PT", None, None),
    ("PT１M", None, None),
    ("PT999999999M", 999999999, 999999999 % 1440),
    ("P999999999W", None, 0),
    ("PT1.1234567H", None, None),
    ("PT1234567890M", None, None),
]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(v,) for v, _, _ in VECTORS], "d string")


def test_vectors_both_modes(vectors):
    out = vectors.select(
        "d",
        duration_minutes("d", on_invalid="null").alias("m"),
        duration_minutes("d", wrap_days=True, on_invalid="null").alias("w"),
    ).collect()
    got = {r.d: (r.m, r.w) for r in out}
    for text, elapsed, wrapped in VECTORS:
        assert got[text] == (elapsed, wrapped), text


def test_sql_function_equals_column_function(spark, vectors):
    register_sql_functions(spark)
    register_sql_functions(spark)
    vectors.createOrReplaceTempView("duration_vectors")
    rows = spark.sql(
        "SELECT d, duration_minutes(d) AS m, duration_minutes_wrapped(d) AS w FROM duration_vectors"
    ).collect()
    got = {r.d: (r.m, r.w) for r in rows}
    for text, elapsed, wrapped in VECTORS:
        assert got[text] == (elapsed, wrapped), text


def test_strict_mode_fails_and_names_value(spark):
    df = spark.createDataFrame([("PT5M",), ("20 min",)], "d string")
    with pytest.raises(Exception, match="20 min"):
        df.select(duration_minutes("d").alias("m")).collect()


def test_strict_mode_accepts_valid_text(spark):
    df = spark.createDataFrame([("PT5M",), ("",), ("PT1H2M3S",)], "d string")
    assert [r.m for r in df.select(duration_minutes("d").alias("m")).collect()] == [5, 0, 62]


def test_rejects_bad_on_invalid():
    with pytest.raises(ValueError):
        duration_minutes("d", on_invalid="skip")


DIFFICULTY_VECTORS = [
    ("", "", 0, "easy"),
    ("PT15M", "PT15M", 30, "easy"),
    ("PT15M45S", "PT15M45S", 30, "easy"),
    ("PT15M", "PT16M", 31, "medium"),
    ("PT", "PT1H", 60, "medium"),
    ("PT1M", "PT1H", 61, "hard"),
    ("PT10M", "PT24H", 1450, "hard"),
    (None, "PT5M", None, "unknown"),
    ("-PT40M", "PT5M", -35, "easy"),
]


def test_difficulty_bands(spark):
    df = spark.createDataFrame([(p, c) for p, c, _, _ in DIFFICULTY_VECTORS], "p string, c string")
    mins = df.select(
        duration_minutes("p", on_invalid="null").alias("p"), duration_minutes("c", on_invalid="null").alias("c")
    )
    out = mins.select(total_minutes("p", "c").alias("t"), difficulty(total_minutes("p", "c")).alias("d")).collect()
    assert [(r.t, r.d) for r in out] == [(t, d) for _, _, t, d in DIFFICULTY_VECTORS]


def test_total_is_bigint_and_cannot_overflow(spark):
    df = spark.createDataFrame([(2147483647, 2147483647)], "a int, b int")
    row = df.select(total_minutes("a", "b").alias("t")).first()
    assert row.t == 4294967294


def _expected(parts: dict, negative: bool, wrap: bool):
    secs = (
        parts.get("W", Decimal(0)) * 604800
        + parts.get("D", Decimal(0)) * 86400
        + parts.get("H", Decimal(0)) * 3600
        + parts.get("TM", Decimal(0)) * 60
        + parts.get("S", Decimal(0))
    )
    if negative:
        secs = -secs
    if wrap:
        secs = ((secs % 86400) + 86400) % 86400
        return int(secs // 60)
    minutes = int(secs / 60)
    return minutes if -(2**31) <= minutes < 2**31 else None


_number = st.tuples(st.integers(0, 999), st.one_of(st.none(), st.integers(0, 999999)), st.sampled_from([".", ","]))
_case = st.tuples(
    st.dictionaries(st.sampled_from(["W", "D", "H", "TM", "S"]), _number, min_size=1),
    st.booleans(),
)


def _render(comps: dict, negative: bool) -> tuple[str, dict]:
    text = "-P" if negative else "P"
    parts = {}

    def num(n):
        whole, frac, sep = n
        s = str(whole) + ("" if frac is None else sep + str(frac))
        return s, Decimal(str(whole) + ("" if frac is None else "." + str(frac)))

    for unit in ("W", "D"):
        if unit in comps:
            s, d = num(comps[unit])
            text += s + unit
            parts[unit] = d
    time_units = [u for u in ("H", "TM", "S") if u in comps]
    if time_units:
        text += "T"
        for unit in time_units:
            s, d = num(comps[unit])
            text += s + unit[-1]
            parts[unit] = d
    return text, parts


@settings(max_examples=3, deadline=None)
@given(st.lists(_case, min_size=60, max_size=80))
def test_random_components_match_exact_arithmetic(spark, cases):
    rendered = [(_render(c, neg), neg) for c, neg in cases]
    df = spark.createDataFrame([(text,) for (text, _), _ in rendered], "d string")
    rows = df.select(
        "d",
        duration_minutes("d", on_invalid="null").alias("m"),
        duration_minutes("d", wrap_days=True, on_invalid="null").alias("w"),
    ).collect()
    got = {r.d: (r.m, r.w) for r in rows}
    for (text, parts), negative in rendered:
        assert got[text] == (_expected(parts, negative, False), _expected(parts, negative, True)), text


def test_transform_plan_has_no_python(spark):
    df = spark.createDataFrame([("PT5M", "PT1H")], "prepTime string, cookTime string")
    plan = df.select(duration_minutes("prepTime", on_invalid="null")).select(F.col("*"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
