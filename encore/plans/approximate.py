"""Approximate aggregates with stated error bounds.

* Distinct listeners per artist use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, so the 5% bound holds with a wide
  margin.  Sketches merge by register maximum, so the result does not depend
  on row order or partitioning.
* Play-length quantiles use ``percentile_approx`` with accuracy 10,000: the
  returned values are rows of the input whose rank is within n/10,000 of the
  exact rank.
* Heavy hitters count plays per (song, artist) with map-side partial
  aggregation; the total N comes from the same aggregated rows (one shuffle of
  the raw plays, reused), so the estimate equals the exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources import tables

LISTENER_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.001


def _plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == "NextSong")


def approx_listeners_per_artist(events: DataFrame, rsd: float = LISTENER_RSD) -> DataFrame:
    rows = _plays(events).where(F.col("artist").isNotNull() & F.col("userId").isNotNull())
    return rows.groupBy("artist").agg(
        F.greatest(F.approx_count_distinct("userId", rsd), F.lit(1)).cast("bigint").alias("listeners_estimate"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_play_length_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = _plays(events).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("level").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("level", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_songs(events: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    rows = _plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    counts = rows.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_estimate"))
    total = counts.agg(F.sum("plays_estimate").alias("_n"))
    joined = counts.crossJoin(F.broadcast(total))
    return joined.where(F.col("plays_estimate") >= F.col("_n") * F.lit(share)).select(
        "song", "artist", "plays_estimate", (F.col("plays_estimate") / F.col("_n")).alias("share")
    )


def approx_listeners_per_artist_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_listeners_per_artist(tables.log_events(spark, source_dir))


def approx_play_length_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_play_length_quantiles(tables.log_events(spark, source_dir))


def approx_heavy_hitter_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_heavy_hitter_songs(tables.log_events(spark, source_dir))
