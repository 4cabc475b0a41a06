"""Strict handling of times stored as ``yyyy-MM-dd HH:mm:ss`` text.

Every time in the flight tables is text read as UTC.  Parsing is strict and
never fails: empty strings, zero dates (``0000-00-00``), impossible dates,
fractions, padding and any other text become NULL, so junk never wins a
comparison or a maximum.  All results are independent of the session time
zone: the UTC offset is appended before parsing, and dates and text are
derived from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapflow.layouts import TIME_FORMAT

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str, fmt: str = TIME_FORMAT) -> Column:
    """TIMESTAMP for text in ``fmt`` read as UTC, NULL for anything else."""
    # The pattern alone would also accept a signed year of any length.
    text = F.when(F.length(_col(c)) == len(fmt), F.concat(_col(c), F.lit("+00:00")))
    return F.try_to_timestamp(text, F.lit(fmt + "XXX"))


def epoch_seconds(c: Column | str, fmt: str = TIME_FORMAT) -> Column:
    """Whole seconds since 1970-01-01 UTC of a text time, or NULL."""
    return F.unix_seconds(parse_time(c, fmt))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference ``later - earlier`` of two text times in whole seconds."""
    return epoch_seconds(later) - epoch_seconds(earlier)


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def format_epoch(seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text in UTC, calendar year."""
    day_seconds = seconds - F.floor(seconds / _SECONDS_PER_DAY) * _SECONDS_PER_DAY
    return F.when(seconds.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(seconds).cast("string"),
        F.floor(day_seconds / 3600).cast("int"),
        F.floor((day_seconds % 3600) / 60).cast("int"),
        (day_seconds % 60).cast("int"),
    ))


def shifted_time(c: Column | str, seconds: int) -> Column:
    """A text time moved by ``-seconds`` and written back as text (NULL if unparsable)."""
    return format_epoch(epoch_seconds(c) - F.lit(seconds))


def month_cutoff(c: Column | str, months: int) -> Column:
    """The date part of a text time minus calendar ``months``.

    The day number is kept, or clamped to the last day of a shorter month
    (2017-04-30 gives 2017-02-28).
    """
    return F.add_months(utc_date(epoch_seconds(c)), -months)


def date_start_seconds(d: Column) -> Column:
    """Epoch seconds of midnight UTC starting date ``d``."""
    return F.unix_date(d).cast("long") * _SECONDS_PER_DAY
