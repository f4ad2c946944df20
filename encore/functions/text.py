"""Text expressions: UTF-8 widths, value rendering and normal forms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_prefix(c, max_bytes: int) -> Column:
    """Longest prefix of ``c`` with at most ``max_bytes`` UTF-8 bytes that ends
    on a whole character.

    A character takes at most four bytes, so the byte prefix of length n, n-1,
    n-2 or n-3 that is valid UTF-8 is the answer.  Values that fit are returned
    unchanged without being re-encoded.
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    candidates = []
    for n in range(max_bytes, max(max_bytes - 4, 0), -1):
        cut = F.substring(raw, 1, n).cast("string")
        candidates.append(F.when(F.is_valid_utf8(cut), cut))
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*candidates))


def utf8_width_ok(c, max_bytes: int) -> Column:
    """True when ``c`` is NULL or fits in ``max_bytes`` UTF-8 bytes."""
    c = _col(c)
    return c.isNull() | (F.octet_length(c) <= max_bytes)


def value_text(c, data_type: str) -> Column:
    """Render a value as plain text for length profiling.

    Strings stay as they are; integers print in decimal; fractional numbers
    print in plain decimal without exponent, with trailing fractional zeros and
    a trailing point removed (``1540919166796.0`` gives ``1540919166796``).
    """
    c = _col(c)
    dt = data_type.lower()
    if dt in ("double", "float") or dt.startswith("decimal"):
        plain = c.cast("decimal(38,18)").cast("string")
        return F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
    return c.cast("string")


def _normal_form(values: pd.Series) -> pd.Series:
    out = values.str.normalize("NFC").str.casefold()
    return out.str.replace(r"\s+", " ", regex=True).str.strip()


_normal_form_udf = F.pandas_udf(_normal_form, T.StringType())


def normalize_text(c) -> Column:
    """Normal form used to find near matches: Unicode NFC, case-folded, outer
    white space removed and inner white-space runs collapsed to one space.

    Spark has no Unicode normalization or full case folding built in, so this
    one expression runs as an Arrow-batched pandas UDF.
    """
    return _normal_form_udf(_col(c))


def strip_outer_quotes(c) -> Column:
    """Remove one pair of surrounding double quotes when both ends have one."""
    c = _col(c)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)
