"""Read the source tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``: ``log_events`` (parsed activity log rows with the log file
that delivered them), ``log_lines`` (raw JSON Lines records), ``song_files``
(raw song documents) and ``song_catalog`` (parsed song records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def log_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "log_events")


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "log_lines")


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "song_files")


def song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "song_catalog")


def staging_events_from_log(events: DataFrame) -> DataFrame:
    """The 18 staging columns of parsed log rows (drops the delivering file)."""
    from encore.schemas import STAGING_EVENTS

    return events.select(*STAGING_EVENTS.column_names)
