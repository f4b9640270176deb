"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: YYYY-MM-DD, a T or a space, HH:MM:SS, an optional fraction of
# up to six digits and an optional trailing Z. Anything else is not a timestamp.
TIMESTAMP_TEXT = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

_MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(col: Column | str) -> Column:
    """Parse timestamp text in the accepted format as UTC; NULL for anything else.

    The text is given an explicit ``Z`` so the result does not depend on the session zone;
    impossible dates such as 2025-02-30 give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    utc_text = F.concat(F.regexp_replace(c, "Z$", ""), F.lit("Z"))
    return F.when(c.rlike(TIMESTAMP_TEXT), utc_text.try_cast("timestamp"))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down, as bigint."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    micros = F.unix_micros(a) - F.unix_micros(b)
    # integer floor division, exact for negative spans too
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def utc_literal(value: datetime | date | str) -> Column:
    """A timestamp literal for a UTC instant; naive datetimes and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")
