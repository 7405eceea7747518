"""Date expressions: strict parsing of typed sheet dates and calendar attributes.

Sheet dates arrive as typed text. Three spellings are accepted, after trimming
surrounding whitespace:

    yyyy-MM-dd            2025-03-04
    yyyy-MM-dd HH:mm:ss   2025-03-04 17:45:00
    MM/dd/yyyy            03/04/2025   (month first)

The text must name a real day and time; anything else parses to null. The
value is assembled from its parts with `try_make_timestamp_ntz`, so the result
is a zone-less timestamp that does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One anchored pattern for the three accepted spellings (surrounding whitespace allowed).
SHEET_DATE = r"^\s*(\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?|\d{2}/\d{2}/\d{4})\s*$"
_WHITESPACE = " \t\n\r\f\u000b"


def parse_sheet_timestamp(text: Column) -> Column:
    """Typed sheet date -> timestamp_ntz, null when not one of the three forms.

    One regular-expression test checks the spelling (four-digit years, two-
    digit fields). Once the shape is known every field sits at a fixed
    position, so the parts are plain substrings, and `try_make_timestamp_ntz`
    rejects days that do not exist. No time zone is involved. The expression
    is kept small because the optimizer copies it into every filter it
    pushes down.
    """
    t = F.trim(text, F.lit(_WHITESPACE))

    def num(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    month_first = F.substring(t, 3, 1) == "/"
    timed = F.length(t) == 19
    year = F.when(month_first, num(7, 4)).otherwise(num(1, 4))
    month = F.when(month_first, num(1, 2)).otherwise(num(6, 2))
    day = F.when(month_first, num(4, 2)).otherwise(num(9, 2))
    hour = F.when(timed, num(12, 2)).otherwise(F.lit(0))
    minute = F.when(timed, num(15, 2)).otherwise(F.lit(0))
    second = F.when(timed, num(18, 2)).otherwise(F.lit(0))
    # make_timestamp rolls second 60 into the next minute; a typed :60 is not real.
    valid_clock = (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        text.rlike(SHEET_DATE) & valid_clock,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parse_sheet_date(text: Column) -> Column:
    """Typed sheet date -> date (time of day dropped), null when unparseable."""
    return parse_sheet_timestamp(text).cast("date")


def is_bad_date(text: Column) -> Column:
    """True when a non-null text fails to parse (nulls are missing, not bad)."""
    return text.isNotNull() & parse_sheet_timestamp(text).isNull()


def month_name(d: Column) -> Column:
    """Full English month name ('February')."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name ('Saturday')."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; `weekday` numbers Monday as 0."""
    return F.weekday(d) >= 5


def year_month(d: Column) -> Column:
    """yyyy-MM text of a date or timestamp."""
    return F.date_format(d, "yyyy-MM")


def calendar_attributes(date_col: str = "date_key") -> dict[str, Column]:
    """The eight calendar attributes of the warehouse date table."""
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "day": F.dayofmonth(d),
        "day_name": day_name(d),
        # ISO-8601 week, kept beside the calendar year (2024-12-30 is week 1).
        "week_of_year": F.weekofyear(d),
        "is_weekend": is_weekend(d),
    }


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return year * 12 + (month - 1)


def shift_keep_month_end(d: Column, months: int) -> Column:
    """add_months that keeps month ends as month ends (30 June - 3 = 31 March)."""
    shifted = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)
