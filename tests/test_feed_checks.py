"""Checks over feed answers, outages and similar recipes; all answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations

from prepflow.plans import body_reports, daily_recipes, outages
from prepflow.plans.associations import frequent_keyword_sets
from tests.reference import duck_rows

BODIES = "source_id bigint, body_id bigint, requested_at timestamp, status int, body string"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def body(records: int) -> str:
    return "\n".join(['{"name":"r"}'] * records + ["<html>", ""])


def test_outages_with_an_open_one(spark):
    status = {1: [200, 500, 0, 304, 404, 200], 2: [503, 503], 3: [200, 304]}
    rows = [(10 * f + k, f, day(k), s) for f, all_of in status.items() for k, s in enumerate(all_of)]
    found = outages.outage_periods(spark.createDataFrame(rows, "fetch_id bigint, source_id bigint, requested_at timestamp, status int"))
    assert sorted((r.first_fetch_id, r.started_at, r.ended_at, r.failed_fetches, r.hours) for r in found.collect()) == [
        (11, day(1), day(3), 2, 48.0), (14, day(4), day(5), 1, 24.0), (20, day(0), None, 2, 120.0)
    ]


def test_similar_recipes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(body_reports, "COMMON_SHARE", 0.2)
    picks = random.Random(3)
    stock = [f"line {k}" for k in range(12)]
    recipes = [(picks.randint(1, 4), f"u{picks.randint(0, 150)}", sorted(picks.sample(stock, picks.choice([1, 4, 5, 9, 10])))) for _ in range(220)]
    recipes = list({r[:2]: r for r in recipes}.values()) + [(9, "none", [])]
    want = set()
    for a, b in combinations(recipes, 2):
        (s, u, x), (t, v, y) = sorted((a, b))
        shared = len(set(x) & set(y))
        if s != t and u != v and shared and shared * 5 >= len(set(x) | set(y)) * 4:
            want.add((s, u, t, v, shared, shared / len(set(x) | set(y))))
    found = body_reports.similar_recipes(spark.createDataFrame(recipes, "source_id bigint, url string, lines array<string>")).collect()
    assert len(found) == len(want) > 50 and {tuple(r) for r in found} == want


def test_no_recipes_have_no_associations(spark):
    recipes, terms = spark.createDataFrame([], "url string, ingredients string"), spark.createDataFrame([("a",)], "wanted string")
    assert frequent_keyword_sets(recipes, terms).count() == 0


def test_periods_are_estimated_within_five_percent(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    _, exact = duck_rows(sf_dir, daily_recipes.DISTINCT_RECIPES_EXACT_SQL)
    found = {(r.period_start, r.period_end): r.approx_recipes for r in daily_recipes.distinct_recipes_any_period(spark, sf_dir).collect()}
    assert len(found) == len(exact) == 17
    assert all(abs(found[start, end] - n) <= 0.05 * n for start, end, n in exact)
