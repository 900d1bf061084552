"""Date helpers for text dates and report months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; malformed or NULL text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.trim(c), F.lit("yyyy-MM-dd")).cast("date")


def month_start(month: str) -> Column:
    """The first day of a ``yyyy-MM`` report month, as a date literal."""
    return F.to_date(F.lit(f"{month}-01"))


def month_text(col: Column) -> Column:
    """A date as its ``yyyy-MM`` month."""
    return F.date_format(col, "yyyy-MM")


def months_between(end: Column, start: Column) -> Column:
    """Month difference: whole months plus day difference / 31, with no fraction when the
    days are equal or both are month ends.  This is Spark's ``months_between`` without
    rounding."""
    return F.months_between(end, start, False)


def policy_year(report_day: Column, start: Column) -> Column:
    """ceil(months_between(report_day, start) / 12): the policy year running on that day."""
    return F.ceil(months_between(report_day, start) / 12).cast("int")


def previous_month(month: str) -> str:
    """The ``yyyy-MM`` month before ``month``."""
    year, mon = int(month[:4]), int(month[5:7])
    year, mon = (year - 1, 12) if mon == 1 else (year, mon - 1)
    return f"{year:04d}-{mon:02d}"
