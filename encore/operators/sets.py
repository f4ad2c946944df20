"""Whole-row comparison of DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_without(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows that no row of ``known`` equals in all columns of ``rows``, NULLs being
    equal.  Repeated rows stay repeated."""
    known = known.select([known[c].alias(f"known_{c}") for c in rows.columns])
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(known[f"known_{c}"]) for c in rows.columns])
    return rows.join(known, same, "left_anti")


def row_key(rows: DataFrame) -> list[Column]:
    """A 128-bit key of whole rows, in two columns: rows with equal values have the same
    key, NULLs being equal.  Grouping by it keeps long texts out of shuffles and of the
    memory of tasks."""
    values = [v for c in rows.columns for v in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(i), *values).alias(f"_row_{i}") for i in (0, 1)]


def distinct_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each distinct row; what is equal only in these columns stays repeated."""
    key = row_key(rows)
    return rows.select(*columns, *key).distinct().select(*columns)
