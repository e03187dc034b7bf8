"""DataFrame operators: transforms, feed-line parsing, latest-version selection."""

from prepflow.operators.feed_lines import (
    classify_lines,
    distinct_lines,
    feed_records,
    parse_records,
    quarantine_lines,
)
from prepflow.operators.latest import latest_per_key
from prepflow.operators.transforms import (
    filter_keyword,
    normalize_durations,
    transform_recipes,
    with_difficulty,
    with_execution_date,
)

__all__ = [
    "classify_lines",
    "distinct_lines",
    "feed_records",
    "filter_keyword",
    "latest_per_key",
    "normalize_durations",
    "parse_records",
    "quarantine_lines",
    "transform_recipes",
    "with_difficulty",
    "with_execution_date",
]
