"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from encore.functions.time import (
    epoch_ms_to_timestamp,
    epoch_second_start,
    utc_date,
    weekday_number,
    iso_year,
    week_monday,
)
from encore.functions.text import (
    utf8_prefix,
    utf8_width_ok,
    value_text,
    normalize_text,
    strip_outer_quotes,
)

__all__ = [
    "epoch_ms_to_timestamp",
    "epoch_second_start",
    "utc_date",
    "weekday_number",
    "iso_year",
    "week_monday",
    "utf8_prefix",
    "utf8_width_ok",
    "value_text",
    "normalize_text",
    "strip_outer_quotes",
]
