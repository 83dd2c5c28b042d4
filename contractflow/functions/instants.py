"""ISO-8601 instants: strict reading and canonical UTC writing.

``try_to_timestamp`` alone accepts far too much (even ``2024``), so text must
first have the exact shape; the parser then rejects impossible dates and hours
such as ``2026-02-30`` or ``24:00``.  Fractions beyond microseconds are
truncated, which is Spark's timestamp precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an instant with a zone: date, 'T', time, 1-9 fraction digits, Z or offset.
INSTANT_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# The same shape with the zone optional (a missing zone is read as UTC).
INSTANT_ZONE_OPTIONAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Unix-seconds range of the years 0001-9999, outside which no instant exists.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def parse_instant(text: Column, zone_required: bool = True) -> Column:
    """The instant named by ISO-8601 ``text``, or null when it is not one."""
    if zone_required:
        return F.when(text.rlike(INSTANT_WITH_ZONE), F.try_to_timestamp(text, F.lit(_PARSE_FORMAT)))
    with_zone = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(INSTANT_ZONE_OPTIONAL), F.try_to_timestamp(with_zone, F.lit(_PARSE_FORMAT)))


def instant_from_epoch_seconds(seconds: Column) -> Column:
    """Unix seconds (possibly fractional) as an instant; null outside years 1-9999."""
    in_range = (seconds >= _MIN_EPOCH_SECONDS) & (seconds <= _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_micros(F.floor(seconds * F.lit(1_000_000)).cast("bigint")))


def canonical_instant(ts: Column) -> Column:
    """The instant in UTC as ``YYYY-MM-DDTHH:MM:SS[.fff|.ffffff]Z``.

    Uses the fewest of 0, 3 or 6 fraction digits that keep the value.  The
    session time zone must be UTC (``configure_session`` sets it).
    """
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    trimmed = F.regexp_replace(F.regexp_replace(full, r"\.000000$", ""), r"(\.\d{3})000$", "$1")
    return F.when(ts.isNotNull(), F.concat(trimmed, F.lit("Z")))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds, fractional."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
