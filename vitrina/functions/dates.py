"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit day and month, four digit year, nothing around it.
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _checked(text: Column, pattern: str, fmt: str, day: int, month: int, year: int) -> Column:
    """Parse, then keep the date only if its parts equal the digits written in the text.

    The regular expression refuses signs, spaces and wrong digit counts; the parts check
    refuses impossible dates such as 31/02 even under a lenient parser setting.
    """
    parsed = F.try_to_date(text, fmt)
    parts = F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))
    same = ((F.dayofmonth(parsed) == F.try_element_at(parts, F.lit(day)).cast("int"))
            & (F.month(parsed) == F.try_element_at(parts, F.lit(month)).cast("int"))
            & (F.year(parsed) == F.try_element_at(parts, F.lit(year)).cast("int")))
    return F.when(text.rlike(pattern) & same, parsed)


def parse_day_first(text: Column) -> Column:
    """``d/M/yyyy`` text as a date; anything else (or an impossible date) is null."""
    return _checked(text, _DAY_FIRST, "d/M/yyyy", 1, 2, 3)


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, null unless the whole value is a real date."""
    return _checked(text, _ISO_DATE, "yyyy-MM-dd", 3, 2, 1)


def date_parts(d: Column) -> tuple[Column, Column, Column]:
    """Day of month, month and year."""
    return F.dayofmonth(d), F.month(d), F.year(d)


def weekday_name(d: Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(d, "EEEE")


def month_start(d: Column) -> Column:
    """First day of the calendar month of ``d``."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """English month name and four digit year, e.g. 'October 2023'."""
    return F.date_format(d, "MMMM yyyy")


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")
