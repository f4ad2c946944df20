"""Forecast how much is played in each hour of a week, to plan capacity.

The model is a table of 168 rows, one for each hour of the week: the average plays in
that hour over all past weeks, where a week counts half as much as the one four weeks
later.  The average of the same hour on all days counts like one more week, which steadies
hours with few plays and fills in for weekdays not seen yet.  It is learned from one row
per past hour, and stored, so that later processes can ask it for any week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp
from encore.session import fresh_location
from encore.sources import tables

HOUR_MS = 3_600_000
WEEK = 168
#: What a week counts compared with the next.
FADING = 0.5 ** (1 / 4)


def hourly_plays(events: DataFrame) -> DataFrame:
    """``hour`` (since 1970), ``plays``; repeated rows count once.  Only a digest of each
    row is shuffled."""
    plays = events.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    digest = F.unhex(F.md5(F.to_json(F.struct(*events.columns)).cast("binary")))
    rows = plays.select(F.floor(F.col("ts") / HOUR_MS).alias("hour"), digest.alias("row")).distinct()
    return rows.groupBy("hour").agg(F.count("row").alias("plays"))


def train(hourly: DataFrame, first: int, until: int) -> DataFrame:
    """``slot, expected`` for the 168 hours of the week, the hour ``until`` being in slot 0.

    Learns from the hours from ``first`` up to ``until``, at least a day; hours without a
    row had no plays.
    """
    past = hourly.where((F.col("hour") >= first) & (F.col("hour") < until))
    slot = F.pmod(F.col("hour") - until, F.lit(WEEK))
    weeks_ago = F.floor((F.lit(until - 1) - F.col("hour")) / WEEK)
    sums = past.groupBy(slot.alias("slot")).agg(F.sum(F.col("plays") * F.pow(F.lit(FADING), weeks_ago)).alias("plays"))
    seen = F.floor((F.col("id") + until - first) / WEEK)
    slots = hourly.sparkSession.range(WEEK).select(F.col("id").alias("slot"), ((1 - F.pow(F.lit(FADING), seen)) / (1 - FADING)).alias("weight"))
    slots = slots.join(sums, "slot", "left").fillna(0.0, ["plays"])
    same_hour = Window.partitionBy(F.col("slot") % 24)
    daily = F.sum("plays").over(same_hour) / F.sum("weight").over(same_hour)
    return slots.select("slot", ((F.col("plays") + daily) / (F.col("weight") + 1)).alias("expected"))


def forecast(model: DataFrame, trained_until: int, start: int) -> DataFrame:
    """``hour, forecast`` for the 168 hours from ``start`` on."""
    ahead = F.pmod(F.col("slot") - (start - trained_until), F.lit(WEEK))
    return model.select((ahead + start).alias("hour"), F.col("expected").alias("forecast"))


def forecast_hourly_plays(events: DataFrame, model_path: str) -> DataFrame:
    """``hour_start, plays, forecast`` of the last seven full UTC days, forecast from the
    plays before them.

    The day of the latest play may be incomplete and is left out.  The model is stored in
    ``model_path``, which must be new.  Without earlier plays nothing can be learned; the
    result has no rows then, and nothing is stored.
    """
    spark = events.sparkSession
    counts_path = fresh_location(spark, "hourly-plays")
    hourly_plays(events).write.parquet(counts_path)
    hourly = spark.read.parquet(counts_path)
    low, high = hourly.agg(F.min("hour"), F.max("hour")).first()
    start = None if high is None else (high // 24 - 7) * 24
    if start is None or low >= start:
        return spark.createDataFrame([], "hour_start timestamp_ntz, plays bigint, forecast double")
    train(hourly, low // 24 * 24, start).coalesce(1).write.parquet(model_path)
    week = forecast(spark.read.parquet(model_path), start, start).join(hourly, "hour", "left")
    return week.select(epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"), F.coalesce("plays", F.lit(0)).alias("plays"), "forecast")


def forecast_hourly_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_hourly_plays(tables.log_events(spark, source_dir), fresh_location(spark, "hourly-model"))
