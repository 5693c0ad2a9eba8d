"""Column expressions shared by every model.

All of them are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashed in place of a NULL part. Without it the parts ("a", NULL) and (NULL, "a")
# would join to the same text.
NULL_KEY_MARKER = "_dbt_null_"

# Characters removed from both ends of a status before upper-casing: the space,
# no-break space, Ogham space mark, the en quad to hair space range (U+2000 to
# U+200A), narrow no-break space, medium mathematical space and ideographic
# space. Tabs and other characters are kept.
STATUS_TRIM_CHARS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts marked."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(F.coalesce(col(c).cast("string"), F.lit(NULL_KEY_MARKER)))
    return F.md5(F.concat(*parts))


def pence_to_pounds(c: str | Column, decimal_places: int = 2) -> Column:
    """Whole pence as exact pounds, decimal(18, decimal_places); rounded halves up when fewer than 2."""
    pounds = col(c).cast("decimal(20,0)") / F.lit(100)
    if decimal_places < 2:
        pounds = F.round(pounds, decimal_places)
    return pounds.cast(f"decimal(18,{decimal_places})")


def pounds_to_pence(c: str | Column) -> Column:
    """Exact pounds (two decimals) as whole pence, long."""
    return (col(c) * F.lit(100)).cast("long")


def clean_status(c: str | Column) -> Column:
    """Remove leading and trailing blanks (see STATUS_TRIM_CHARS), then upper-case."""
    return F.upper(F.btrim(col(c), F.lit(STATUS_TRIM_CHARS)))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from start to end, negative when end precedes start."""
    return F.datediff(col(end), col(start))


def flight_length_days(start: str | Column, end: str | Column) -> Column:
    """Inclusive flight length: 1 for a one-day flight, 0 or less when reversed."""
    return (days_between(start, end) + F.lit(1)).cast("long")


def date_key(c: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def load_lag_days(event_date: str | Column, loaded_at: str | Column) -> Column:
    """Calendar days from the event to the date the row landed."""
    return F.datediff(F.to_date(col(loaded_at)), col(event_date)).cast("int")


def is_weekend(c: str | Column) -> Column:
    """True on Saturday and Sunday (weekday() counts Monday as 0)."""
    return F.weekday(col(c)) >= 5


def calendar_parts(c: str | Column) -> dict[str, Column]:
    """Calendar year, month, quarter and ISO week of a date, as longs."""
    d = col(c)
    return {"calendar_year": F.year(d).cast("long"), "calendar_month": F.month(d).cast("long"),
            "calendar_quarter": F.quarter(d).cast("long"), "iso_week": F.weekofyear(d).cast("long")}


def calendar_names(c: str | Column) -> dict[str, Column]:
    """Full English month and day names of a date."""
    d = col(c)
    return {"month_name": F.date_format(d, "MMMM"), "day_name": F.date_format(d, "EEEE")}


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def exact_round(num: Column, den: Column, decimals: int) -> Column:
    """num / den rounded to `decimals` places, halves away from zero, as a double.

    Both operands are integral Columns and the quotient is taken with integer
    division, so the result is exact whatever the partitioning; NULL when an
    operand is NULL or the divisor is 0.
    """
    scale = 10 ** decimals
    n = num.cast("long") * F.lit(scale)
    d = F.nullif(den.cast("long"), F.lit(0))
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / F.lit(float(scale))).cast("double")


def money_ratio(pence: Column, den: Column, factor: int, decimals: int) -> Column:
    """factor * pounds / den, rounded exactly; `pence` is the amount in whole pence.

    factor * (pence / 100) / den is rewritten over integers as
    (factor * pence) / (100 * den).
    """
    if factor % 100 == 0:
        return exact_round(pence * F.lit(factor // 100), den, decimals)
    return exact_round(pence * F.lit(factor), den * F.lit(100), decimals)


def to_date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def to_ts_lit(value: str | dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(value))
