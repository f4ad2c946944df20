"""How many listen at once, and how listeners become subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp
from encore.sources import tables

HOUR_MS = 3_600_000


def peak_concurrent_listeners(events: DataFrame) -> DataFrame:
    """``day, peak_listeners, peak_at``: each UTC day's most listeners with a play
    running in the same millisecond, and the first such millisecond.

    Plays are cut at full hours, and every hour is counted for itself: neither a busy
    listener nor a busy day ends up in one task.  Of a listener's overlapping plays only
    the stretch that no earlier one covers counts.
    """
    length = F.col("length")
    plays = events.where((F.col("page") == "NextSong") & F.col("userId").isNotNull() & F.col("ts").isNotNull() & (length < float("inf")))
    plays = plays.select("userId", F.col("ts").alias("low"), (F.col("ts") + F.floor(length * 1000).cast("bigint")).alias("high")).where("high > low").distinct()
    hours = F.sequence(F.floor(F.col("low") / HOUR_MS), F.floor((F.col("high") - 1) / HOUR_MS))
    begin = F.col("hour") * HOUR_MS
    parts = plays.withColumn("hour", F.explode(hours)).select(
        "userId", "hour", F.greatest("low", begin).alias("low"), F.least("high", begin + HOUR_MS).alias("high")
    )
    earlier = Window.partitionBy("userId", "hour").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("covered", F.coalesce(F.max("high").over(earlier), "low")).where("high > covered")
    steps = F.array(F.struct(F.greatest("low", "covered").alias("at"), F.lit(1).alias("step")), F.struct(F.col("high").alias("at"), F.lit(-1).alias("step")))
    steps = parts.select("hour", F.inline(steps)).groupBy("hour", "at").agg(F.sum("step").alias("step"))
    active = steps.select("hour", "at", F.sum("step").over(Window.partitionBy("hour").orderBy("at")).alias("active"))
    # An hour's last step, at its end, belongs to the next hour.
    peak = active.where(F.col("at") < begin + HOUR_MS).groupBy(F.floor(F.col("hour") / 24).cast("int").alias("day"))
    peak = peak.agg(F.max(F.struct("active", (-F.col("at")).alias("before"))).alias("peak"))
    return peak.select(F.date_from_unix_date("day").alias("day"), F.col("peak.active").alias("peak_listeners"), epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_at"))


FUNNEL = ("free", "upgrade", "submit", "paid")


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """``step, step_name, listeners, share`` of the four steps from a free event over the
    pages "Upgrade" and "Submit Upgrade" to a paid event, each later than the one before.

    Taking the earliest event for each step reaches as many steps as any other choice.
    The first and last step need one time per listener, found by partial aggregates; only
    views of the two pages are joined.
    """
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    rows = rows.select("userId", "level", "page", F.struct("ts", "itemInSession").alias("at"))
    reached = rows.where("level = 'free'").groupBy("userId").agg(F.min("at").alias("free"))
    for before, step, page in (("free", "upgrade", "Upgrade"), ("upgrade", "submit", "Submit Upgrade")):
        views = rows.where(F.col("page") == page).select(F.col("userId").alias("viewer"), F.col("at").alias(step)).distinct()
        later = (F.col("userId") == F.col("viewer")) & (F.col(step) > F.col(before))
        known = [c for c in reached.columns]
        reached = reached.join(views, later, "left").groupBy(*known).agg(F.min(step).alias(step))
    last = rows.where("level = 'paid'").groupBy("userId").agg(F.max("at").alias("last"))
    reached = reached.join(last, "userId", "left").withColumn("paid", F.when(F.col("last") > F.col("submit"), F.col("last")))
    counts = reached.agg(*(F.count(step).alias(step) for step in FUNNEL))
    steps = F.array(*(F.struct(F.lit(i).alias("step"), F.lit(s).alias("step_name"), F.col(s).alias("listeners")) for i, s in enumerate(FUNNEL, 1)))
    return counts.select(F.inline(steps), F.col("free").alias("first")).select(
        "step", "step_name", "listeners", F.try_divide(F.col("listeners").cast("double"), "first").alias("share")
    )


def peak_concurrent_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_concurrent_listeners(tables.log_events(spark, source_dir))


def upgrade_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return upgrade_funnel(tables.log_events(spark, source_dir))


# Counts the listeners at every moment at which a play or a day starts.
PEAK_CONCURRENT_LISTENERS_SQL = """
WITH p AS (SELECT DISTINCT userId, ts AS low, ts + CAST(floor(length * 1000) AS BIGINT) AS high FROM log_events
           WHERE page = 'NextSong' AND userId IS NOT NULL AND ts IS NOT NULL AND isfinite(length) AND length >= 0.001),
moments AS (SELECT low AS t FROM p UNION SELECT (high - 1) // 86400000 * 86400000 FROM p WHERE (high - 1) // 86400000 > low // 86400000),
counts AS (SELECT t, count(DISTINCT userId) AS n FROM moments JOIN p ON low <= t AND high > t GROUP BY t)
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS day, n AS peak_listeners, make_timestamp(t * 1000) AS peak_at
FROM counts QUALIFY row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) = 1"""

UPGRADE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT userId AS u, ts * 100000 + itemInSession AS t, level, page FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
a AS (SELECT u, min(t) AS t FROM e WHERE level = 'free' GROUP BY u),
b AS (SELECT u, min(e.t) AS t FROM e JOIN a USING (u) WHERE page = 'Upgrade' AND e.t > a.t GROUP BY u),
c AS (SELECT u, min(e.t) AS t FROM e JOIN b USING (u) WHERE page = 'Submit Upgrade' AND e.t > b.t GROUP BY u),
d AS (SELECT u, min(e.t) AS t FROM e JOIN c USING (u) WHERE level = 'paid' AND e.t > c.t GROUP BY u),
n AS (SELECT 1 AS step, 'free' AS step_name, count(*) AS listeners FROM a UNION ALL SELECT 2, 'upgrade', count(*) FROM b
      UNION ALL SELECT 3, 'submit', count(*) FROM c UNION ALL SELECT 4, 'paid', count(*) FROM d)
SELECT step, step_name, listeners, listeners / nullif((SELECT listeners FROM n WHERE step = 1), 0) AS share FROM n"""
