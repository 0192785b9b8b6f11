"""The registry date rule and month arithmetic.

Registry exports carry dates as text: full dates, month-only dates and assorted junk.  A text value is
a date when, after removing outer white space, it reads ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` (four-digit
year, one- or two-digit month and day), optionally followed by a space or ``T`` and anything, and names
a real calendar day.  A missing month or day means the first.  Anything else is null, never an error,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The registry date rule as one anchored pattern over the untrimmed text.  Group 1 is the date part
# (year, optional month, optional day); outer white space and anything after a space or 'T' are
# allowed around it, which is the same as matching the trimmed text.
REGISTRY_DATE_PATTERN = r"(?s)^\s*([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[ T].*|\s*)$"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def registry_date_from_text(col: Column | str) -> Column:
    """Text -> date under the registry date rule; null when the text does not convert.

    One regular-expression pass extracts the date part; Spark's cast then reads ``yyyy``, ``yyyy-M``
    and ``yyyy-M-d`` (missing parts mean 1) and rejects days that do not exist.
    """
    part = F.regexp_extract(_as_column(col), REGISTRY_DATE_PATTERN, 1)
    return F.when(part != "", part.try_cast(T.DateType()))


def registry_date(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """Column of any loaded type -> date.

    Dates pass through, timestamps lose their time of day, and everything else is read as text under the
    registry date rule.  Passing the column's type keeps already standardized columns untouched.
    """
    c = _as_column(col)
    if isinstance(data_type, T.DateType):
        return c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    return registry_date_from_text(c.cast(T.StringType()))


def registry_date_of(df: DataFrame, name: str) -> Column:
    """registry_date for a named column of ``df``, choosing the conversion from its type."""
    return registry_date(F.col(f"`{name}`"), df.schema[name].dataType)


def months_between(end: Column | str, start: Column | str) -> Column:
    """Fractional months from ``start`` to ``end``.

    Whole months when both days are equal or both are month ends; otherwise calendar months plus the day
    difference over 31, rounded to 8 decimals.  This is Spark's own ``months_between`` on dates.
    """
    return F.months_between(_as_column(end), _as_column(start), roundOff=True)


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp (UTC for timestamps)."""
    return F.trunc(F.to_date(_as_column(col)), "month")


def registry_date_sql(expr: str) -> str:
    """The registry date rule as a DuckDB expression, for oracle queries over the same tables."""
    t = f"regexp_replace(CAST({expr} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    pat = r"'^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T].*)?$'"
    y = f"regexp_extract({t}, {pat}, 1)"
    m = f"coalesce(nullif(regexp_extract({t}, {pat}, 2), ''), '1')"
    d = f"coalesce(nullif(regexp_extract({t}, {pat}, 3), ''), '1')"
    iso = f"{y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0')"
    return f"(CASE WHEN regexp_matches({t}, {pat}, 's') THEN TRY_CAST({iso} AS DATE) END)"


def months_between_sql(end: str, start: str) -> str:
    """Spark's ``months_between`` on dates as a DuckDB expression."""
    return (
        f"round(date_diff('month', {start}, {end}) + CASE WHEN day({start}) = day({end}) "
        f"OR ({start} = last_day({start}) AND {end} = last_day({end})) THEN 0 "
        f"ELSE (day({end}) - day({start})) / 31.0 END, 8)"
    )
