"""Compare a Spark DataFrame with the rows of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (_dt.date,)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def compare(spark_df, sf_dir: str, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duck_rows(sf_dir, sql)
    index = {c.lower(): i for i, c in enumerate(dcols)}
    try:
        drows = [tuple(_norm(r[index[c.lower()]]) for c in cols) for r in drows]
    except KeyError as err:
        return False, f"column {err} missing in reference ({dcols})"
    def key(r):
        return tuple((x is None, repr(x)) for x in r)

    s = sorted(srows, key=key)
    d = sorted(drows, key=key)
    if s == d:
        return True, f"{len(s)} rows equal"
    from collections import Counter

    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:3]
    only_d = list((cd - cs).elements())[:3]
    return False, f"spark {len(s)} rows, reference {len(d)}; only spark: {only_s}; only reference: {only_d}"
