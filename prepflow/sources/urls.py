"""Fetching JSON Lines bodies by URL on the executors.

The URLs are a DataFrame, spread over tasks; each task opens its URLs with a
timeout and streams every body line out in bounded Arrow batches, so no body
is ever held whole in memory and nothing passes through the driver.  A status
other than 200, or no answer within the timeout, fails the job with the URL
and the status.  ``file://`` URLs are read the same way (status 200 when the
file opens).

Each action on a DataFrame re-runs its fetches, so callers that use the
lines more than once write them to a table first (see :func:`fetch_to_table`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepflow.functions.json_lines import RECIPE_SCHEMA, RECORD, clean_line, decode_record, line_class
from prepflow.session import work_path
from prepflow.sources.json_lines import read_json_lines

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("feed_url", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

_BATCH_LINES = 4096
#: Schemes of paths that are fetched as URLs; Spark reads all other paths itself.
FETCHED_SCHEMES = ("http", "https", "ftp")


def _fetch_partition(url_col: str, timeout: float, opener: Callable | None = None):
    """The per-task fetch function, self-contained so executors need not import this package.

    ``opener(url, timeout=...)`` stands in for ``urllib.request.urlopen``.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import http.client
        import urllib.error
        import urllib.request

        import pandas

        def open_url(url: str):
            try:
                resp = (opener or urllib.request.urlopen)(url, timeout=timeout)
            except urllib.error.HTTPError as err:
                raise RuntimeError(f"fetch of {url} failed with status {err.code}") from None
            except (urllib.error.URLError, TimeoutError, OSError) as err:
                raise RuntimeError(f"fetch of {url} failed with status 0 (no answer: {err})") from None
            status = getattr(resp, "status", None) or 200
            if status != 200:
                resp.close()
                raise RuntimeError(f"fetch of {url} failed with status {status}")
            return resp

        def body_lines(url: str):
            # Lines split on line feeds only; numbering counts blank and malformed lines.
            resp = open_url(url)
            try:
                pending = b""
                line_no = 0
                while True:
                    try:
                        chunk = resp.read(1 << 20)
                    except (OSError, http.client.HTTPException) as err:
                        raise RuntimeError(f"fetch of {url} stopped within its body ({err!r})") from None
                    if not chunk:
                        break
                    pending += chunk
                    parts = pending.split(b"\n")
                    pending = parts.pop()
                    for part in parts:
                        line_no += 1
                        yield line_no, part.decode("utf-8", errors="replace")
                if pending:
                    line_no += 1
                    yield line_no, pending.decode("utf-8", errors="replace")
            finally:
                resp.close()

        # Short bodies share a batch, as each batch costs about as much as reading one of them.
        urls, nums, values = [], [], []
        for batch in batches:
            for url in batch[url_col]:
                for line_no, text in body_lines(url):
                    urls.append(url)
                    nums.append(line_no)
                    values.append(text)
                    if len(values) >= batch_lines:
                        yield pandas.DataFrame({"feed_url": urls, "line_no": nums, "value": values})
                        urls, nums, values = [], [], []
        if values:
            yield pandas.DataFrame({"feed_url": urls, "line_no": nums, "value": values})

    batch_lines = _BATCH_LINES
    return fetch


def fetch_lines(
    urls: DataFrame,
    url_col: str = "url",
    timeout: float = 30.0,
    num_tasks: int | None = None,
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Every line of every body: ``feed_url``, 1-based ``line_no``, ``value`` (plus ``extra_cols``).

    Blank and malformed lines are kept; numbering counts them.  URLs are
    spread evenly over ``num_tasks`` tasks (default: the cluster's parallelism).
    """
    spark = urls.sparkSession
    n = num_tasks or spark.sparkContext.defaultParallelism
    # Each distinct URL once; an explicit partition count keeps the fetches spread even though the URL
    # list is small in bytes.  Spread by URL, they would count as spread already and be put into one task.
    distinct_urls = urls.select(url_col).where(F.col(url_col).isNotNull()).dropDuplicates()
    spread = distinct_urls.repartition(n)
    lines = spread.mapInPandas(_fetch_partition(url_col, timeout), schema=FETCHED_SCHEMA)
    if extra_cols:
        # One row per URL on the right side; a plain (shuffle) join, as the URL list may be large.
        lines = lines.join(urls.select(F.col(url_col).alias("feed_url"), *extra_cols), "feed_url")
    return lines


def fetch_to_table(urls: DataFrame, path: str, url_col: str = "url", timeout: float = 30.0) -> DataFrame:
    """Fetch once into a Parquet table at ``path`` and return it read back."""
    spark = urls.sparkSession
    fetch_lines(urls, url_col=url_col, timeout=timeout).write.mode("errorifexists").parquet(path)
    return spark.read.schema(FETCHED_SCHEMA).parquet(path)


def parse_fetched(lines: DataFrame, schema: T.StructType = RECIPE_SCHEMA) -> DataFrame:
    """Record lines of fetched bodies: ``feed_url``, ``line_no`` and the decoded fields."""
    cleaned = lines.withColumn("_clean", clean_line("value"))
    records = cleaned.where(line_class("_clean") == RECORD)
    decoded = records.withColumn("_rec", decode_record("_clean", schema))
    return decoded.select("feed_url", "line_no", *[F.col("_rec")[f.name].alias(f.name) for f in schema.fields])


def read_json_urls(
    spark: SparkSession,
    urls: DataFrame,
    work_dir: str,
    url_col: str = "url",
    timeout: float = 30.0,
    schema: T.StructType = RECIPE_SCHEMA,
) -> DataFrame:
    """Fetch each URL once (into ``work_dir``) and parse its record lines."""
    return parse_fetched(fetch_to_table(urls, work_dir, url_col=url_col, timeout=timeout), schema)


def split_paths(paths: Sequence[str], fetched_schemes: Sequence[str] = FETCHED_SCHEMES) -> tuple[list[str], list[str]]:
    """The paths to fetch as URLs and those that Spark reads, each looked at by itself, as a run may list many."""
    urls, files = [], []
    for path in paths:
        scheme, found, _ = path.partition("://")
        (urls if found and scheme.lower() in fetched_schemes else files).append(path)
    return urls, files


def read_sources(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType = RECIPE_SCHEMA,
    raw_path: str | None = None,
    fetched_schemes: Sequence[str] = FETCHED_SCHEMES,
    timeout: float = 30.0,
) -> DataFrame:
    """Records of JSON Lines files, folders and URLs, told apart by their scheme.

    URLs are fetched once, even if listed twice, and the lines of their bodies
    are stored as received in ``raw_path`` (default: a new folder of the shared one).
    """
    urls, files = split_paths([path] if isinstance(path, str) else path, fetched_schemes)
    if not urls:
        return read_json_lines(spark, files, schema)
    listed = spark.createDataFrame([(u,) for u in urls], "url string")
    records = read_json_urls(spark, listed, raw_path or work_path(spark, "fetched"), timeout=timeout, schema=schema)
    records = records.select(*schema.names)
    return records.union(read_json_lines(spark, files, schema)) if files else records
