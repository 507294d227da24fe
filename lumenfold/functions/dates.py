"""Date and time expressions.

Parsing never raises, even with ANSI mode on: every parse is ``try_to_date`` behind a regular
expression that demands the whole text fit the shape, so a trailing blank or an extra digit
fails instead of being half-read. Epoch arithmetic on zone-less timestamps is done against the
zone-less epoch, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of "MMM d yyyy": an English month abbreviation, a one- or two-digit day, a four-digit year.
MONTH_DAY_YEAR_SHAPE = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}\z"
# Shape of "d-MMM-yy", with the pieces captured.
DAY_MON_YY_SHAPE = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})\z"
# Shape of "yyyy-MM-dd".
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Shape of "MMMM d, yyyy", a full English month name.
LONG_MONTH_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"

# Two-digit years below this pivot are 20yy, the rest 19yy.
DEFAULT_CENTURY_PIVOT = 20

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_month_day_year(text: Column | str) -> Column:
    """Parse "Jan 1 2000"-style text (month case ignored) to a DATE; NULL when it does not fit."""
    c = _col(text)
    return F.when(c.rlike(MONTH_DAY_YEAR_SHAPE), F.try_to_date(c, "MMM d yyyy"))


def parse_day_mon_yy(text: Column | str, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """Parse "d-MMM-yy" with an explicit century pivot: yy < pivot is 20yy, otherwise 19yy."""
    c = _col(text)
    yy = F.regexp_extract(c, DAY_MON_YY_SHAPE, 3).cast("int")
    year = F.when(yy < pivot, yy + 2000).otherwise(yy + 1900)
    rebuilt = F.concat_ws(
        "-", F.regexp_extract(c, DAY_MON_YY_SHAPE, 1), F.regexp_extract(c, DAY_MON_YY_SHAPE, 2), year.cast("string")
    )
    return F.when(c.rlike(DAY_MON_YY_SHAPE), F.try_to_date(rebuilt, "d-MMM-yyyy"))


def parse_iso_date(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_long_month_date(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.rlike(LONG_MONTH_SHAPE), F.try_to_date(c, "MMMM d, yyyy"))


def parse_release_date(text: Column | str, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """First fit of d-MMM-yy, yyyy-MM-dd and MMMM d, yyyy; NULL when none fits a real date."""
    c = _col(text)
    return F.coalesce(parse_day_mon_yy(c, pivot), parse_iso_date(c), parse_long_month_date(c))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp, read as UTC."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), _col(ts))


def from_epoch_text(seconds: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render epoch seconds as UTC wall-clock text, independent of the session time zone."""
    return F.date_format(F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH_NTZ)), fmt)


def round_half_up(x: Column) -> Column:
    """Round to the nearest whole number, halves away from zero, as a BIGINT."""
    return F.round(x, 0).cast("bigint")


def ntz_literal(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal for a wall-clock ``moment``.

    ``F.lit(datetime)`` makes a zoned timestamp through the local and session time zones, so
    comparing it with a zone-less column would shift the bound; parsing the text does not.
    """
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def truncate_to_hour(ts: Column | str) -> Column:
    """A zone-less timestamp cut to the start of its hour, as TIMESTAMP_NTZ in any session zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
