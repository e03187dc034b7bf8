"""Feeds fetched by URL; all answers and recipes are made up for the tests."""

from __future__ import annotations

import io
import urllib.error

import pandas as pd
import pytest
from pyspark.sql import functions as F

from prepflow import cli
from prepflow.plans import etl
from prepflow.sources import urls as url_sources
from prepflow.sources.urls import _fetch_partition

URL = "http://feeds.example/recipes.json"


def _fetch(opener):
    return pd.concat(_fetch_partition("url", 5.0, opener)(iter([pd.DataFrame({"url": [URL]})])))


def test_body_lines_are_numbered_and_the_timeout_is_passed_on():
    asked = []

    def opener(url, timeout):
        asked.append((url, timeout))
        return io.BytesIO(b'{"name":"a"}\n\nx')

    assert _fetch(opener)[["line_no", "value"]].values.tolist() == [[1, '{"name":"a"}'], [2, ""], [3, "x"]]
    assert asked == [(URL, 5.0)]


def test_short_bodies_share_a_batch():
    frames = list(_fetch_partition("url", 5.0, lambda url, timeout: io.BytesIO(b"a\nb"))(iter([pd.DataFrame({"url": ["u", "v"]})])))
    assert [f.values.tolist() for f in frames] == [[["u", 1, "a"], ["u", 2, "b"], ["v", 1, "a"], ["v", 2, "b"]]]


def test_few_urls_are_spread_over_all_tasks(spark, tmp_path):
    for n in range(8):
        (tmp_path / f"{n}.json").write_text("{}\n")
    urls = spark.createDataFrame([(path.as_uri(),) for path in tmp_path.iterdir()], "url string")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = url_sources.fetch_lines(urls, num_tasks=tasks).select("feed_url", F.spark_partition_id().alias("task")).collect()
    assert len(lines) == len({line.task for line in lines}) == tasks == 8


@pytest.mark.parametrize("status", [304, 404])
def test_other_status_fails_with_url_and_status(status):
    def opener(url, timeout):
        raise urllib.error.HTTPError(url, status, "made up", None, None)

    with pytest.raises(RuntimeError, match=f"{URL} failed with status {status}"):
        _fetch(opener)


def test_timeouts_fail_with_the_url():
    class Stalled(io.BytesIO):
        def read(self, *_):
            raise TimeoutError("timed out")

    def silent(url, timeout):
        raise TimeoutError("timed out")

    with pytest.raises(RuntimeError, match=f"{URL} failed with status 0"):
        _fetch(silent)
    with pytest.raises(RuntimeError, match=f"{URL} stopped within its body"):
        _fetch(lambda url, timeout: Stalled())


def test_one_run_takes_urls_and_files(spark, tmp_path):
    (tmp_path / "feed.json").write_text('{"name":"from url","cookTime":"PT40M","prepTime":""}\nno json\n')
    (tmp_path / "partner.json").write_text('{"name":"from file","cookTime":"PT5M","prepTime":"PT5M"}\n')
    url, target = (tmp_path / "feed.json").as_uri(), str(tmp_path / "target")
    args = ["Pipeline", "--extract-path", url, "--extract-path", str(tmp_path / "partner.json"), "--load-path", target]
    args += ["--fetched-schemes", "file", "--raw-path", str(tmp_path / "raw"), "--run-date", "2024-05-01"]
    assert cli.main(args, spark=spark) == 0
    assert {(r.name, r.difficulty) for r in etl.read_output(spark, target).collect()} == {("from url", "medium"), ("from file", "easy")}
    assert {r.value for r in spark.read.parquet(str(tmp_path / "raw")).collect()} >= {"no json"}
    assert spark.table("recipes").count() == 2


def test_many_urls_are_told_from_files_without_comparing_them_with_each_other(monkeypatch):
    compared = 0

    class Path(str):
        __hash__ = str.__hash__

        def __eq__(self, other):
            nonlocal compared
            compared += 1
            return str.__eq__(self, other)

    class Session:
        def createDataFrame(self, rows, schema):
            return [url for url, in rows]

    class Records(list):
        select = lambda self, *names: self
        union = lambda self, other: (list(self), other)

    monkeypatch.setattr(url_sources, "read_json_urls", lambda spark, urls, *args, **options: Records(urls))
    monkeypatch.setattr(url_sources, "read_json_lines", lambda spark, files, schema: files)
    urls = [Path(f"HTTP://feeds.example/{i}") for i in range(300)]
    found = url_sources.read_sources(Session(), [*urls, Path("/partner"), Path("s3://partner/x")], raw_path="raw")
    assert compared <= 302
    assert found == (urls, ["/partner", "s3://partner/x"])


def test_a_missing_url_fails_the_run(spark, tmp_path):
    args = ["Pipeline", "--extract-path", (tmp_path / "gone.json").as_uri(), "--fetched-schemes", "file", "--load-path", str(tmp_path / "t")]
    assert cli.main(args, spark=spark) == 1
    assert not (tmp_path / "t").exists()
