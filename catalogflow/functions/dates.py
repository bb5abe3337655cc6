"""Date column expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogflow.constants import MAX_EPOCH_SECONDS


def epoch_seconds_to_day(seconds: Column) -> Column:
    """Epoch seconds (any numeric or numeric text) to the UTC calendar day.

    Rounds down, so -1 gives 1969-12-31.  Text that is not a number and values
    beyond about +-9223372036 seconds (which covers most millisecond values)
    give null.  Only integer arithmetic on days is used, so the result never
    moves with the session time zone.
    """
    s = seconds.try_cast("double")
    in_range = (s >= F.lit(-MAX_EPOCH_SECONDS)) & (s <= F.lit(MAX_EPOCH_SECONDS))
    day = F.floor(s / F.lit(86400)).cast("int")
    return F.when(in_range, F.date_from_unix_date(day))


def year_of(date_col: Column) -> Column:
    """Calendar year of a date, null for null."""
    return F.year(date_col)


def month_start(c: Column) -> Column:
    """First day of the month of a date or of a timestamp's UTC day."""
    return F.trunc(c, "month")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
