"""Time parsing, truncation and formatting as column expressions.

All of them assume the session zone is UTC (see ``pagestream.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No pattern takes the year 0: it cannot be written back in the same form.

# Text layout of report bounds and of buffer times.
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# ISO time as the feed sends it: whole seconds, optional fraction, 'Z'.
ISO_UTC_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"

# Buffer time: a space between date and time, optional fraction, no zone.
BUFFER_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# Request bounds: exactly date and time to the second.
REQUEST_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _whole_seconds(text: Column) -> Column:
    """Parse the first 19 characters of a text in a known form; null unless they name a real time.

    A cast reads them several times faster than a format pattern.
    """
    return F.substring(text, 1, 19).try_cast("timestamp")


def parse_iso_utc(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.f]Z`` to a timestamp, fraction dropped, else null."""
    return F.when(text.rlike(ISO_UTC_PATTERN), _whole_seconds(text))


def parse_buffer_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.f]`` to a timestamp, fraction dropped, else null."""
    return F.when(text.rlike(BUFFER_TIME_PATTERN), _whole_seconds(text))


def parse_request_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` exactly, else null."""
    return F.when(text.rlike(REQUEST_TIME_PATTERN), _whole_seconds(text))


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def as_text(ts: Column) -> Column:
    return F.date_format(ts, TEXT_FORMAT)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (also below 0)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def utc_hour_literal(as_of: str) -> Column:
    """The hour of a ``YYYY-MM-DD HH:MM:SS`` UTC text, as a timestamp literal."""
    return F.date_trunc("hour", F.to_timestamp(F.lit(as_of), TEXT_FORMAT))
