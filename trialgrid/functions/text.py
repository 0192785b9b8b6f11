"""Expressions over multi-valued text fields.

Registry fields such as conditions, interventions, collaborators and phases hold several items in one
string, separated by a literal ``|``.  Splitting keeps empty pieces; each operator then decides what to
drop and how to normalize, because the order of those two steps changes the counts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space (tabs, no-break spaces, ...), for canonical forms.
UNICODE_WHITE_SPACE_RUN = r"(?U)\s+"
UNICODE_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_items(col: Column | str, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty pieces; a null field gives a null array."""
    return F.split(_as_column(col), re.escape(sep), -1)


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_as_column(col))


def normalize_token(col: Column | str) -> Column:
    """The registry's condition normal form: lower case, outer spaces stripped."""
    return trim_spaces(F.lower(_as_column(col)))


def canonical_text(col: Column | str) -> Column:
    """Stricter normal form: white space runs made one space, outer white space removed, lower-cased.

    Each character is lower-cased by itself; ``lower`` alone would treat a final sigma and a dotted capital I
    by their surroundings.
    """
    folded = F.translate(F.regexp_replace(_as_column(col), UNICODE_WHITE_SPACE_RUN, " "), "Σİ", "σi")
    return F.lower(F.regexp_replace(folded, UNICODE_OUTER_WHITE_SPACE, ""))


def contains_ignore_case(col: Column | str, keyword: Column | str) -> Column:
    """Literal substring test ignoring case; ``%`` and ``_`` are plain characters."""
    kw = F.lit(keyword) if isinstance(keyword, str) else keyword
    return F.lower(_as_column(col)).contains(F.lower(kw))


def before_first(col: Column | str, marker: str) -> Column:
    """Text before the first ``marker``, or the whole text when it has none."""
    c = _as_column(col)
    pos = F.locate(marker, c)
    return F.when(pos > 0, F.substring_index(c, marker, 1)).otherwise(c)


def after_first(col: Column | str, marker: str) -> Column:
    """Text after the first ``marker``, or null when it has none."""
    c = _as_column(col)
    pos = F.locate(marker, c)
    return F.when(pos > 0, c.substr(pos + len(marker), F.lit(2**31 - 1)))
