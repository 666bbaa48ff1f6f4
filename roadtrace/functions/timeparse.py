"""Fix-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(text: Column) -> Column:
    """ISO-8601 text as a UTC instant; ``Z`` and numeric offsets are honoured.

    Fractional seconds are kept to the microsecond. Null, blank or unreadable text gives null, as
    does a time without its date.
    """
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(t))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, microseconds kept."""
    return F.unix_micros(ts) / 1e6
