"""Row-wise recipe transforms: durations, difficulty, run date and keyword filter.

Each function takes and returns a DataFrame and adds only projections or
filters, so a chain of them compiles into one whole-stage code-generated
stage with no shuffle and no Python.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepflow.functions.durations import difficulty, duration_minutes, total_minutes
from prepflow.functions.text import contains_keyword
from prepflow.session import resolve_run_date

DURATION_COLUMNS = ("prepTime", "cookTime")


def normalize_durations(
    df: DataFrame,
    cols: Sequence[str] = DURATION_COLUMNS,
    wrap_days: bool = False,
    on_invalid: str = "error",
) -> DataFrame:
    """Replace each duration text column in place with whole minutes (``int``).

    Column order and all other columns, nested ones included, are kept.
    """
    return df.withColumns(
        {c: duration_minutes(c, wrap_days=wrap_days, on_invalid=on_invalid) for c in cols}
    )


def with_difficulty(
    df: DataFrame,
    prep_col: str = "prepTime",
    cook_col: str = "cookTime",
    easy_max: int = 30,
    medium_max: int = 60,
    null_label: str = "unknown",
    out_col: str = "difficulty",
) -> DataFrame:
    """Add the difficulty label of prep plus cook minutes (already converted)."""
    total = total_minutes(prep_col, cook_col)
    return df.withColumn(out_col, difficulty(total, easy_max, medium_max, null_label))


def with_execution_date(
    df: DataFrame,
    run_date: _dt.date | str | None = None,
    out_col: str = "date_of_execution",
) -> DataFrame:
    """Stamp every row with the run date.

    Without a date the session's current date is read once, here, so that a
    run spanning midnight or several actions stamps one date throughout.
    """
    date = resolve_run_date(df.sparkSession, run_date)
    return df.withColumn(out_col, F.lit(date).cast("date"))


def filter_keyword(df: DataFrame, keyword: str | None, col: str = "ingredients") -> DataFrame:
    """Keep rows whose ``col`` contains ``keyword``, ignoring case, as a plain substring."""
    return df.where(contains_keyword(col, keyword))


def transform_recipes(
    df: DataFrame,
    run_date: _dt.date | str | None = None,
    on_invalid: str = "error",
    wrap_days: bool = False,
    null_label: str = "unknown",
) -> DataFrame:
    """The full transform: minutes for both durations, difficulty and run date."""
    out = normalize_durations(df, wrap_days=wrap_days, on_invalid=on_invalid)
    out = with_difficulty(out, null_label=null_label)
    return with_execution_date(out, run_date)
