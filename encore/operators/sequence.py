"""Neighbouring rows in a per-key order, safe against hot keys.

``lag``/``lead`` over ``Window.partitionBy(key)`` puts every row of a key in
one task.  With a listener who produces a tenth of all events, that task
holds a tenth of the data.  ``with_neighbors`` instead cuts the order into
buckets of fixed width (a day, by default) and partitions by key and bucket, so
a busy key is spread over as many tasks as it has buckets.  Neighbours inside a
bucket come from a window; bucket edges are stitched together from one summary
row per bucket.  Only the summaries of one key meet in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prev: bool = True,
    following: bool = False,
    width: int = DAY_MS,
) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for each ``c`` in ``carry``.

    Rows are ordered within ``keys`` by ``order`` ascending (the first order
    column must be a non-NULL number, such as epoch milliseconds), then by the
    carried columns as tie-breakers so the order is total.  The first row of a
    key has NULL ``prev_*``; the last has NULL ``next_*``.  ``width`` is the
    extent of a bucket in units of the first order column.
    """
    keys, order, carry = list(keys), list(order), [c for c in carry if c not in order]
    sort_cols = order + carry
    rows = df.withColumn("__nb_bucket", F.floor(F.col(order[0]) / width).cast("bigint"))

    inside = Window.partitionBy(*keys, "__nb_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in sort_cols])
    row_struct = F.struct(*[F.col(c).alias(c) for c in sort_cols])
    rows = rows.withColumn("__nb_first", F.lag(F.lit(True)).over(inside).isNull())
    rows = rows.withColumn("__nb_last", F.lead(F.lit(True)).over(inside).isNull())
    for c in sort_cols:
        if prev:
            rows = rows.withColumn(f"__nb_p_{c}", F.lag(c).over(inside))
        if following:
            rows = rows.withColumn(f"__nb_n_{c}", F.lead(c).over(inside))

    summary = rows.groupBy(*keys, "__nb_bucket").agg(F.min(row_struct).alias("__nb_bfirst"), F.max(row_struct).alias("__nb_blast"))
    across = Window.partitionBy(*keys).orderBy("__nb_bucket")
    edge_cols = []
    if prev:
        summary = summary.withColumn("__nb_prev_last", F.lag("__nb_blast").over(across))
        edge_cols.append("__nb_prev_last")
    if following:
        summary = summary.withColumn("__nb_next_first", F.lead("__nb_bfirst").over(across))
        edge_cols.append("__nb_next_first")
    rows = rows.join(summary.select(*keys, "__nb_bucket", *edge_cols), keys + ["__nb_bucket"])

    for c in sort_cols:
        if prev:
            rows = rows.withColumn(
                f"prev_{c}", F.when(F.col("__nb_first"), F.col("__nb_prev_last")[c]).otherwise(F.col(f"__nb_p_{c}"))
            )
        if following:
            rows = rows.withColumn(
                f"next_{c}", F.when(F.col("__nb_last"), F.col("__nb_next_first")[c]).otherwise(F.col(f"__nb_n_{c}"))
            )
    helper = [c for c in rows.columns if c.startswith("__nb_")]
    return rows.drop(*helper)


def count_before(events: DataFrame, moments: DataFrame, name: str) -> DataFrame:
    """``userId, <name>``: the ``events(userId, ts)`` of each listener before
    their moment in ``moments(userId, at)``; listeners without any are left out.

    Events are counted by listener and day before they meet the moments.  Only
    those of the moment's own day are compared one by one, so a busy listener's
    events never gather in one task.
    """
    day = lambda c: F.floor(F.col(c) / DAY_MS)
    rows = events.select("userId", "ts", day("ts").alias("day"))
    moments = moments.select("userId", "at", day("at").alias("last_day"))
    earlier = rows.groupBy("userId", "day").agg(F.count(F.lit(1)).alias("n")).join(moments, "userId").where("day < last_day").select("userId", "n")
    same = rows.join(moments.withColumnRenamed("last_day", "day"), ["userId", "day"]).where("ts < at").select("userId", F.lit(1).cast("bigint").alias("n"))
    return earlier.union(same).groupBy("userId").agg(F.sum("n").alias(name))
