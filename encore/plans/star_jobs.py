"""Build jobs for the star tables and the staging-table views they read.

``staging_events`` is the parsed activity log without its delivering file;
``staging_songs`` is the parsed song catalog.  The build jobs return the star
table rows; the ETL job (``encore.plans.etl``) stores them with their layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.schemas import SPECS
from encore.sources import tables

FACT_SONGPLAY_SQL = star.FACT_SONGPLAY_SQL
DIM_USER_SQL = star.DIM_USER_SQL
DIM_SONG_SQL = star.DIM_SONG_SQL
DIM_ARTIST_SQL = star.DIM_ARTIST_SQL
DIM_TIME_SQL = star.DIM_TIME_SQL


def staging(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(staging_events, staging_songs) from a data folder's parsed tables."""
    events = tables.staging_events_from_log(tables.log_events(spark, source_dir))
    songs = tables.song_catalog(spark, source_dir)
    return events, songs


def store(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Write a star table with its layout to a new warehouse under the shared
    root and return the stored rows."""
    from encore.plans.etl import fresh_warehouse

    wh = fresh_warehouse(spark, f"build_{table}")
    wh.write(rows, SPECS[table])
    return wh.read(table)


def build_fact_songplay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return store(spark, "fact_songplay", star.fact_songplay(events, songs))


def build_dim_user_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staging(spark, source_dir)
    return store(spark, "dim_user", star.dim_user(events))


def build_dim_song_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, songs = staging(spark, source_dir)
    return store(spark, "dim_song", star.dim_song(songs))


def build_dim_artist_job(spark: SparkSession, source_dir: str) -> DataFrame:
    _, songs = staging(spark, source_dir)
    return store(spark, "dim_artist", star.dim_artist(songs))


def build_dim_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staging(spark, source_dir)
    return store(spark, "dim_time", star.dim_time(events))


def star_tables(events: DataFrame, songs: DataFrame, check: bool = True) -> dict[str, DataFrame]:
    """All five star tables from the two staging tables."""
    return {
        "fact_songplay": star.fact_songplay(events, songs, check=check),
        "dim_user": star.dim_user(events, check=check),
        "dim_song": star.dim_song(songs, check=check),
        "dim_artist": star.dim_artist(songs, check=check),
        "dim_time": star.dim_time(events),
    }


def table_row_counts(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Row counts of the two staging tables and the five star tables, one row
    each, all rows counted (repeats included).  The fact is counted without its
    surrogate key, which does not change its number of rows."""
    counts = [
        ("staging_events", staging_events),
        ("staging_songs", staging_songs),
        ("fact_songplay", star.fact_rows(staging_events, staging_songs)),
        ("dim_user", star.dim_user(staging_events, check=False)),
        ("dim_song", star.dim_song(staging_songs, check=False)),
        ("dim_artist", star.dim_artist(staging_songs, check=False)),
        ("dim_time", star.dim_time(staging_events).select("start_time")),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return table_row_counts(events, songs)


TABLE_ROW_COUNTS_SQL = f"""
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM log_events
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'fact_songplay', count(*) FROM ({star.FACT_ROWS_SQL})
UNION ALL SELECT 'dim_user', count(*) FROM ({star.DIM_USER_SQL})
UNION ALL SELECT 'dim_song', count(*) FROM ({star.DIM_SONG_SQL})
UNION ALL SELECT 'dim_artist', count(*) FROM ({star.DIM_ARTIST_SQL})
UNION ALL SELECT 'dim_time', count(*) FROM ({star.DIM_TIME_SQL})"""
