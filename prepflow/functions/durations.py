"""ISO 8601 durations to whole minutes, built from native Spark expressions.

Recipe feeds publish preparation and cooking times as ISO 8601 durations
(``PT1H20M``).  The conversion below stays inside the JVM (regular
expressions, decimal arithmetic and ``CASE``), so it keeps whole-stage code
generation and never ships rows to Python.

Grammar accepted (upper case, in this order, whole text):

    [-] P [nY] [nM] [nW] [nD] [T [nH] [nM] [nS]]

``n`` is 1 to 9 ASCII digits, optionally followed by ``.`` or ``,`` and 1 to
6 digits.  At least one component must follow ``P`` and, when present, ``T``.
The empty string and ``PT`` are accepted as zero.

Two modes:

* elapsed (default): the exact signed number of seconds, truncated toward
  zero to whole minutes.  Years and months have no fixed length, so a
  non-zero year or month is invalid.  A result outside ``int`` is invalid.
* ``wrap_days=True``: only the time of day is kept, as older loads did:
  seconds are reduced modulo one day into ``[0, 86400)`` before dividing by
  60, and years and months count as zero.

Invalid text (NULL included) either fails the job (``on_invalid='error'``) or
becomes NULL (``on_invalid='null'``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number of a component: 1-9 ASCII digits, optional fraction of 1-6 digits.
_NUM = r"[0-9]{1,9}(?:[.,][0-9]{1,6})?"

# Whole-text pattern; groups: 1 sign, 2 years, 3 months, 4 weeks, 5 days,
# 6 hours, 7 minutes, 8 seconds.  ``\z`` because Java's ``$`` also matches
# before a final line break.
DURATION_PATTERN = (
    r"^(-?)P(?!\z)"
    rf"(?:({_NUM})Y)?(?:({_NUM})M)?(?:({_NUM})W)?(?:({_NUM})D)?"
    rf"(?:T(?=[0-9])(?:({_NUM})H)?(?:({_NUM})M)?(?:({_NUM})S)?)?\z"
)

# Seconds per fixed-length component, by capture group: weeks, days, hours, minutes, seconds.
_UNIT_SECONDS = {4: 604800, 5: 86400, 6: 3600, 7: 60, 8: 1}

_DAY_SECONDS = 86400
_DAY_MINUTES = 1440

ON_INVALID = ("error", "null")


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _component(text: Column, group: int) -> Column:
    """Decimal value of one component; 0 when the component is absent.

    A leading '0' makes the empty capture a valid number, so the cast never
    fails, and the decimal comma becomes a point.
    """
    raw = F.regexp_extract(text, DURATION_PATTERN, group)
    return F.concat(F.lit("0"), F.translate(raw, ",", ".")).cast("decimal(16,6)")


def duration_seconds(col: Column | str, wrap_days: bool = False) -> Column:
    """Exact signed seconds (``decimal(38,6)``) of a duration text, NULL when invalid.

    With ``wrap_days`` the value is reduced into ``[0, 86400)`` and years and
    months count as zero; otherwise non-zero years or months give NULL.
    """
    text = _as_col(col)
    total = None
    for group, unit in _UNIT_SECONDS.items():
        term = _component(text, group) * F.lit(unit)
        total = term if total is None else total + term
    negative = F.regexp_extract(text, DURATION_PATTERN, 1) == "-"
    seconds = F.when(negative, -total).otherwise(total)
    matched = text.rlike(DURATION_PATTERN)
    if wrap_days:
        seconds = F.pmod(seconds, F.lit(_DAY_SECONDS))
    else:
        matched = matched & (_component(text, 2) == 0) & (_component(text, 3) == 0)
    return (
        F.when((text == "") | (text == "PT"), F.lit(0).cast("decimal(38,6)"))
        .when(matched, seconds.cast("decimal(38,6)"))
    )


def _invalid(text: Column, on_invalid: str) -> Column:
    if on_invalid == "error":
        message = F.concat(
            F.lit("invalid ISO 8601 duration: "),
            F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("NULL")),
        )
        return F.raise_error(message).cast("int")
    return F.lit(None).cast("int")


def duration_minutes(
    col: Column | str,
    wrap_days: bool = False,
    on_invalid: str = "error",
) -> Column:
    """Whole minutes (``int``) of an ISO 8601 duration column.

    ``on_invalid='error'`` fails the job on the first invalid value, naming
    it; ``on_invalid='null'`` gives NULL instead.  See the module docstring
    for the grammar and the two modes.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    text = _as_col(col)

    # Fast path for the dominant shape PT<n>M (n: 1-9 digits), without regex.
    length = F.length(text)
    middle = F.substring(text, F.lit(3), length - 3)
    simple = (
        text.startswith("PT")
        & text.endswith("M")
        & length.between(4, 12)
        & (F.translate(middle, "0123456789", "") == "")
    )
    simple_minutes = middle.cast("int")
    if wrap_days:
        simple_minutes = F.pmod(simple_minutes, F.lit(_DAY_MINUTES))

    # The seconds expression appears once: try_cast gives NULL outside int.
    seconds = duration_seconds(text, wrap_days=wrap_days)
    minutes = F.call_function("div", seconds.cast("bigint"), F.lit(60)).try_cast("int")
    if on_invalid == "error":
        minutes = F.coalesce(minutes, _invalid(text, on_invalid))
    return F.when(simple, simple_minutes).otherwise(minutes)


def is_valid_duration(col: Column | str, wrap_days: bool = False) -> Column:
    """True when the text converts without error; NULL text is invalid (False)."""
    minutes = duration_minutes(col, wrap_days=wrap_days, on_invalid="null")
    return minutes.isNotNull()


def total_minutes(*cols: Column | str) -> Column:
    """Sum of minute columns as ``bigint`` so that it cannot overflow; NULL if any is NULL."""
    if not cols:
        raise ValueError("total_minutes needs at least one column")
    total = None
    for c in cols:
        term = _as_col(c).cast("bigint")
        total = term if total is None else total + term
    return total


def difficulty(
    total: Column | str,
    easy_max: int = 30,
    medium_max: int = 60,
    null_label: str = "unknown",
) -> Column:
    """Label a total of minutes: above ``medium_max`` hard, above ``easy_max`` medium, else easy.

    0 and negative totals are easy; a NULL total gets ``null_label``.
    """
    t = _as_col(total)
    return (
        F.when(t > medium_max, F.lit("hard"))
        .when(t > easy_max, F.lit("medium"))
        .when(t.isNotNull(), F.lit("easy"))
        .otherwise(F.lit(null_label))
    )


def duration_minutes_sql(arg: str, wrap_days: bool = False, on_invalid: str = "null") -> str:
    """The same conversion as :func:`duration_minutes`, as Spark SQL text over ``arg``.

    Used as the body of a SQL function, which Spark inlines into the plan.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    pat = f"r'{DURATION_PATTERN}'"

    def comp(group: int) -> str:
        return (
            f"CAST(concat('0', translate(regexp_extract({arg}, {pat}, {group}), ',', '.'))"
            " AS DECIMAL(16,6))"
        )

    total = " + ".join(f"{comp(g)} * {unit}" for g, unit in _UNIT_SECONDS.items())
    signed = f"(CASE WHEN regexp_extract({arg}, {pat}, 1) = '-' THEN -({total}) ELSE ({total}) END)"
    matched = f"({arg} RLIKE {pat})"
    if wrap_days:
        signed = f"pmod({signed}, {_DAY_SECONDS})"
    else:
        matched = f"({matched} AND {comp(2)} = 0 AND {comp(3)} = 0)"
    seconds = (
        f"(CASE WHEN {arg} = '' OR {arg} = 'PT' THEN CAST(0 AS DECIMAL(38,6)) "
        f"WHEN {matched} THEN CAST({signed} AS DECIMAL(38,6)) END)"
    )
    minutes = f"TRY_CAST(CAST({seconds} AS BIGINT) div 60 AS INT)"
    if on_invalid == "error":
        invalid = (
            "CAST(raise_error(concat('invalid ISO 8601 duration: ', "
            f"coalesce(concat('''', {arg}, ''''), 'NULL'))) AS INT)"
        )
    else:
        invalid = "CAST(NULL AS INT)"
    middle = f"substring({arg}, 3, length({arg}) - 3)"
    simple_value = f"CAST({middle} AS INT)"
    if wrap_days:
        simple_value = f"pmod({simple_value}, {_DAY_MINUTES})"
    simple = (
        f"startswith({arg}, 'PT') AND endswith({arg}, 'M') AND length({arg}) BETWEEN 4 AND 12 "
        f"AND translate({middle}, '0123456789', '') = ''"
    )
    value = f"coalesce({minutes}, {invalid})" if on_invalid == "error" else minutes
    return f"CASE WHEN {simple} THEN {simple_value} ELSE {value} END"


def register_sql_functions(spark, on_invalid: str = "null") -> None:
    """Register ``duration_minutes(text)`` and ``duration_minutes_wrapped(text)`` for SQL.

    They are SQL functions, so Spark inlines their bodies and the plan keeps
    no Python.  Registering again replaces them and changes nothing.
    """
    for name, wrap in (("duration_minutes", False), ("duration_minutes_wrapped", True)):
        body = duration_minutes_sql("text", wrap_days=wrap, on_invalid=on_invalid)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS INT RETURN {body}")
