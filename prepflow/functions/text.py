"""Text predicates and splitting for ingredient lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# ASCII white space removed around ingredient lines: space, tab, LF, CR, FF, VT.
_WHITESPACE = " \t\n\r\f\u000b"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_characters(text: Column) -> Column:
    """``text`` lower-cased character by character.

    Spark's ``lower`` looks at the neighbours of a capital sigma and turns a dotted capital I into two characters.
    """
    return F.lower(F.translate(text, "Σİ", "σi"))


def contains_keyword(text: Column | str, keyword: Column | str | None) -> Column:
    """True when ``text`` lower-cased contains ``keyword`` lower-cased as a plain substring.

    No trimming and no accent folding; ``%``, ``_`` and line breaks are
    ordinary characters.  NULL text or a NULL keyword never match (NULL is
    treated as false by filters); the empty keyword matches any non-NULL text.
    A plain string is taken as a literal keyword, not a column name.
    """
    kw = keyword if isinstance(keyword, Column) else F.lit(keyword).cast("string")
    return F.contains(lower_characters(_as_col(text)), lower_characters(kw))


def ingredient_lines(ingredients: Column | str) -> Column:
    """Array of normalised ingredient lines.

    The text is split on line feeds; each piece loses one trailing carriage
    return and surrounding white space, is lower-cased, and empty pieces are
    dropped.
    """
    pieces = F.split(_as_col(ingredients), "\n", -1)
    normalised = F.transform(
        pieces,
        lambda p: F.lower(F.btrim(F.regexp_replace(p, "\r\\z", ""), F.lit(_WHITESPACE))),
    )
    return F.filter(normalised, lambda p: p != "")
