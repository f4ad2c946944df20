"""Declared-constraint checks for star and staging tables.

Plain Parquet tables do not enforce NOT NULL or text widths, so the checks
are expressed as plan operators: a violation report (one aggregate per table)
and a write guard that fails the job on the first violating row.  The guard is
a filter, so it is kept even when later steps prune columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import TableSpec


def _rules(spec: TableSpec, df: DataFrame, widths: bool) -> list[tuple[str, str, Column]]:
    present = set(df.columns)
    rules = []
    for c in spec.columns:
        if c.name not in present:
            continue
        if c.not_null:
            rules.append((c.name, "not_null", F.col(c.name).isNull()))
        if widths and c.spark_type == "string" and c.width:
            rules.append((c.name, "width", F.coalesce(F.octet_length(c.name) > F.lit(c.width), F.lit(False))))
    return rules


def violations(df: DataFrame, spec: TableSpec, widths: bool = True) -> DataFrame:
    """(table_name, column_name, rule, violations) for each rule with at least
    one violating row, from one aggregate over ``df``."""
    rules = _rules(spec, df, widths)
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, violations bigint")
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"_{i}") for i, (_, _, cond) in enumerate(rules)])
    stacked = F.array(
        *[F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violations")) for i, (col, rule, _) in enumerate(rules)]
    )
    return (
        counts.select(F.explode(stacked).alias("_r"))
        .select(F.lit(spec.name).alias("table_name"), "_r.column_name", "_r.rule", "_r.violations")
        .where(F.col("violations") > 0)
    )


def enforce(df: DataFrame, spec: TableSpec, widths: bool = True) -> DataFrame:
    """``df`` unchanged, or a job failure at the first row that breaks a
    declared NOT NULL rule (or, with ``widths``, a text width)."""
    rules = _rules(spec, df, widths)
    if not rules:
        return df
    msg = F.lit(f"constraint violated in {spec.name}: ")
    broken = None
    for col, rule, cond in rules:
        label = F.when(cond, F.lit(f"{col} {rule}"))
        broken = label if broken is None else F.coalesce(broken, label)
    return df.where(F.when(broken.isNotNull(), F.raise_error(F.concat(msg, broken))).otherwise(F.lit(True)))


def keeps_rules(df: DataFrame, spec: TableSpec) -> Column:
    """Whether a row of ``df`` keeps every NOT NULL rule and text width."""
    return reduce(lambda kept, rule: kept & ~rule[2], _rules(spec, df, widths=True), F.lit(True))
