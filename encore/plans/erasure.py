"""Erase listeners from the stored tables.

A listener who cancelled their account disappears from every table that names them: the
staging and fact rows, the profiles, and the quarantined star rows.  The time table keeps
only seconds in which somebody else did something.  One publication changes all tables,
so that a stopped erasure has erased nothing and can be repeated.

Older versions of the tables still name the listeners.  Those written by the same run are
deleted.  Those of earlier runs are listed by ``Warehouse.old_versions`` for the owner of
the storage to delete: the library never deletes what another run wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import etl
from encore.schemas import SPECS
from encore.sources import tables
from encore.sources.warehouse import Warehouse

CANCELLED = "Cancellation Confirmation"
REPORTED = ("staging_events", "fact_songplay", "dim_user", "dim_time")


def erase_cancelled_listeners(wh: Warehouse) -> DataFrame:
    """Erase everybody with a cancellation among the staged events; ``table_name,
    rows_before, rows_after``.  Rows without a listener stay, and facts keep their
    numbers.  Erasing again changes nothing."""
    stored, spark = wh.publications, wh.spark
    wh.create_database()
    now = stored.current(look_again=True).folders
    before = {t: wh.read(t).count() for t in REPORTED}
    cancelled = wh.read("staging_events").where((F.col("page") == CANCELLED) & F.col("userId").isNotNull())
    # Written first, so that the joins know its size.
    leaving = spark.read.parquet(stored.write("leaving_listeners", cancelled.select(F.col("userId").cast("bigint").alias("leaving")).distinct()))
    if not leaving.isEmpty():

        def others(table: str, listener: Column) -> DataFrame:
            return wh.read(table).join(leaving, listener == F.col("leaving"), "left_anti")

        if wh.exists(etl.LATEST_USERS_TABLE):
            wh.write_plain(others(etl.LATEST_USERS_TABLE, F.col("user_id")), etl.LATEST_USERS_TABLE, mode="overwrite")
        folders = {"staging_events": wh.stage(others("staging_events", F.col("userId")), SPECS["staging_events"])}
        remaining = spark.read.schema(SPECS["staging_events"].ddl()).parquet(folders["staging_events"])
        for table in ("fact_songplay", "dim_user"):
            folders[table] = wh.stage(others(table, F.col("user_id")), SPECS[table])
        seconds = star.dim_time(remaining).select("start_time")
        folders["dim_time"] = wh.stage(wh.read("dim_time").join(seconds, "start_time", "left_semi"), SPECS["dim_time"])
        if now.get(etl.STAR_QUARANTINE_TABLE):
            listener = F.get_json_object("row", "$.user_id").cast("bigint")
            folders[etl.STAR_QUARANTINE_TABLE] = stored.write(etl.STAR_QUARANTINE_TABLE, others(etl.STAR_QUARANTINE_TABLE, listener))
        stored.publish({table: [folder] for table, folder in folders.items()})
    wh.follow()
    wh.delete_own_old_versions()
    return spark.createDataFrame([(t, n, wh.read(t).count()) for t, n in before.items()], "table_name string, rows_before bigint, rows_after bigint")


def store_listening_tables(wh: Warehouse, events: DataFrame, songs: DataFrame) -> None:
    """Store parsed events and the star tables that name listeners or their times."""
    stored = wh.publications
    wh.create_database()
    folders = {"staging_events": [wh.stage(events, SPECS["staging_events"])]}
    events = wh.spark.read.schema(SPECS["staging_events"].ddl()).parquet(*folders["staging_events"])
    rejected = []
    for table, rows in (("fact_songplay", star.fact_rows(events, songs)), ("dim_user", star.dim_user(events, check=False)), ("dim_time", star.dim_time(events))):
        valid, bad = etl.split_star_rows(stored, table, rows)
        folders[table] = [wh.stage(star.number_fact_rows(valid) if table == "fact_songplay" else valid, SPECS[table])]
        rejected.append(stored.write(etl.STAR_QUARANTINE_TABLE, bad))
    stored.publish({**folders, etl.STAR_QUARANTINE_TABLE: rejected}, buckets=wh.buckets)


def erase_cancelled_listeners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the tables of a data folder, then erase from them."""
    wh = etl.fresh_warehouse(spark, "erasure")
    store_listening_tables(wh, tables.staging_events_from_log(tables.log_events(spark, source_dir)), tables.song_catalog(spark, source_dir))
    return erase_cancelled_listeners(wh)


def _erasure_sql() -> str:
    """The rows of each table, from all events and from those of the others."""
    rules = {t: f"SELECT count(*) FROM ({q}) WHERE NOT ({bad})" for t, q, bad in etl.STAR_RULES}
    rules["staging_events"] = "SELECT count(*) FROM log_events"
    others = f"""SELECT * FROM log_events WHERE userId IS NULL OR userId NOT IN
  (SELECT userId FROM log_events WHERE page = '{CANCELLED}' AND userId IS NOT NULL)"""
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, ({rules[t]}) AS rows_before, (WITH log_events AS ({others}) {rules[t]}) AS rows_after" for t in REPORTED
    )


ERASE_CANCELLED_LISTENERS_SQL = _erasure_sql()
