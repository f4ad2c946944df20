"""Graph reports over listening sessions.

* ``artist_transition_rank``: PageRank over the graph of artist-to-artist
  transitions between consecutive plays of a session.
* ``artist_session_components``: groups of artists connected by being played
  in the same session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.graph import connected_components, pagerank
from encore.operators.sets import row_key
from encore.session import ensure_checkpoint_dir
from encore.sources import tables


def _plays(events: DataFrame) -> DataFrame:
    return events.where(
        (F.col("page") == "NextSong") & F.col("userId").isNotNull() & F.col("artist").isNotNull()
    )


def artist_transition_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    ensure_checkpoint_dir(events.sparkSession)
    plays = _plays(events).where(F.col("ts").isNotNull())
    # Repeats of a row are in its session, so one exchange serves both steps.
    session = ["userId", "sessionId"]
    once = plays.select(*session, "ts", "itemInSession", "artist", "song", *row_key(plays)).repartition(*session).distinct()
    w = Window.partitionBy(*session).orderBy("ts", "itemInSession", "artist", "song")
    moves = once.select(F.col("artist").alias("src"), F.lead("artist").over(w).alias("dst")).where(
        F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    edges = moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")).checkpoint()
    vertices = plays.select(F.col("artist").alias("id")).distinct()
    ranks = pagerank(vertices, edges, damping)
    in_weight = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("in_weight"))
    return ranks.join(in_weight, "id", "left").select(
        F.col("id").alias("artist"), "rank", F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight")
    )


def artist_session_components(events: DataFrame) -> DataFrame:
    plays = _plays(events)
    memberships = plays.select(
        F.col("artist").alias("member"), F.concat_ws("\u0000", F.col("userId").cast("string"), F.col("sessionId")).alias("grp")
    )
    comps = connected_components(memberships)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("member").alias("artist"), "component", "component_size")


def artist_transition_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_transition_rank(tables.log_events(spark, source_dir))


def artist_session_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_session_components(tables.log_events(spark, source_dir))
