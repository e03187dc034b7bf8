"""Latest version of each key, as an aggregate rather than a window.

``max`` over a struct whose first fields are the ordering columns picks the
newest row per key.  It is a partial (map-side) aggregate, so a key that holds
a large share of all rows is reduced inside each task before the shuffle and
never lands whole in one task, unlike ``row_number()`` over a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, then by all other columns.

    Struct comparison orders NULL lowest and strings by code point, which
    makes the choice deterministic even among exact ties.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    src = df
    if drop_null_keys:
        cond = None
        for k in key:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        src = src.where(cond)
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    best = src.groupBy(*key).agg(F.max(packed).alias("_best"))
    cols = []
    for c in df.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in order:
            cols.append(F.col("_best")[f"o{order.index(c)}"].alias(c))
        else:
            cols.append(F.col("_best")[c].alias(c))
    return best.select(*cols)
