"""Time expressions over epoch-millisecond event times.

Event times arrive as ``bigint`` epoch milliseconds in UTC.  All conversions go
through ``TIMESTAMP_NTZ`` arithmetic, so results never depend on the session
time zone (``timestamp_millis`` would produce a zone-aware value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms) -> Column:
    """Exact ``TIMESTAMP_NTZ`` for epoch milliseconds (milliseconds kept)."""
    secs = _col(ms).cast("decimal(20,0)") / F.lit(1000)
    return F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def epoch_second_start(ms) -> Column:
    """Start of the second holding ``ms``: the epoch plus ``floor(ms / 1000)``
    seconds.  Plays in the same second collapse to one value."""
    secs = F.floor(_col(ms) / F.lit(1000)).cast("decimal(18,0)")
    return F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def weekday_number(ts) -> Column:
    """Day of week as an integer, 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_col(ts)) - F.lit(1)


def iso_year(ts) -> Column:
    """ISO-8601 week-numbering year (2018-12-31 belongs to 2019)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def week_monday(ts) -> Column:
    """Date of the Monday that starts the ISO week of ``ts``."""
    return F.to_date(F.date_trunc("week", _col(ts)))
