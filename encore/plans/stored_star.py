"""Use and refresh the star tables that an earlier run stored.

``report_from_stored_star`` answers the four analytic questions from the stored star
tables alone.  ``refresh_star`` adds a delivery of raw files to all stored tables:

* new plays are matched with all songs, and old plays with new songs only;
* dimension rows are added if no earlier record gave the same row;
* one publication shows all changes at once, so a stopped delivery has changed nothing.

Any grouping, order and repetition of deliveries ends in the tables of one full run,
and stored plays keep their numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import star
from encore.operators.sets import rows_without
from encore.plans import etl, loads, star_queries
from encore.schemas import SPECS, STAR_TABLES
from encore.session import fresh_location
from encore.sources import tables
from encore.sources.publications import Publications
from encore.sources.warehouse import Warehouse

#: A table in more folders than this is written again as one.
MOST_FOLDERS = 24
_SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
_ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]


def database_location(spark: SparkSession, database: str, root: str | None = None) -> str:
    """Where a database's tables lie: by default in the session's warehouse folder."""
    return f"{(root or spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/{database}"


def report_from_stored_star(spark: SparkSession, database: str, root: str | None = None) -> DataFrame:
    """``report, rank, label, detail, value``: the five first rows of each of the four
    star reports.  Raises ``LookupError`` if a star table was never stored."""
    stored = Publications(spark, database_location(spark, database, root))
    fact, users, songs, artists, times = (stored.read(spec.name) for spec in STAR_TABLES)
    nothing = F.lit(None).cast("string")
    reports = [
        ("top_artists", star_queries.top_artists(fact, artists), "artist_name", F.col("artist_id"), "plays"),
        ("top_songs", star_queries.top_songs(fact, songs, artists), "title", F.col("artist_name"), "plays"),
        ("hour_sum_by_level_gender", star_queries.hour_sum_by_level_gender(fact, users, times), "level", F.col("gender"), "hour_sum"),
        ("avg_weekly_plays", star_queries.avg_weekly_plays(fact, times), "user_id", nothing, "avg_weekly_plays"),
    ]
    parts = []
    for name, rows, label, detail, value in reports:
        # The listener with the smaller number comes first, not the smaller text.
        order = Window.orderBy(F.col(value).desc(), F.col(label).asc_nulls_last(), detail.asc_nulls_last())
        parts.append(rows.select(F.lit(name).alias("report"), F.row_number().over(order).alias("rank"), F.col(label).cast("string").alias("label"), detail.alias("detail"), F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def refresh_star(stored: Publications, log_lines: DataFrame, song_files: DataFrame) -> None:
    """Add the raw files that were not loaded before to all stored tables.

    ``log_lines`` has (log_file, line_no, line) of whole files, ``song_files`` (path,
    body); either may be empty.  Works on an empty location and after ``run_star_etl``.
    """
    now = stored.current(look_again=True).folders
    folders = {table: stored.paths(found) for table, found in now.items()}

    def old(table: str) -> DataFrame | None:
        return stored.read(table) if now.get(table) else None

    def added(table: str, folder: str) -> None:
        folders[table] = [*folders.get(table, []), folder]

    new = {}
    offers = (
        ("staging_events", log_lines, "log_file", etl.LOG_QUARANTINE_TABLE, etl.LOADED_FILES_TABLE),
        ("staging_songs", song_files, "path", etl.SONG_QUARANTINE_TABLE, etl.LOADED_SONGS_TABLE),
    )
    for staging, offered, key, quarantine, record in offers:
        if now.get(record):
            offered = offered.join(stored.read(record).select(key), key, "left_anti")
        parts = etl.load_files(stored, offered) if staging == "staging_events" else etl.load_files(stored, files=offered)
        for table, folder in zip((staging, quarantine, record), parts, strict=True):
            added(table, folder)
        new[staging] = stored.spark.read.schema(SPECS[staging].ddl()).parquet(parts[0])
    events, songs, old_events, old_songs = new["staging_events"], new["staging_songs"], old("staging_events"), old("staging_songs")

    def new_rows(rows: DataFrame, table: str) -> DataFrame:
        return rows_without(rows, old(table)) if now.get(table) else rows

    def unseen(columns: list[str]) -> DataFrame:
        """New song records that differ from all old ones in these columns."""
        rows = songs.select(*columns)
        return rows if old_songs is None else rows.subtract(old_songs.select(*columns))

    plays = star.match_plays(events, star.song_keys(songs if old_songs is None else old_songs.unionByName(songs))).select(*star.FACT_COLUMNS)
    if old_events is not None:
        keys = unseen(["title", "artist_name", "song_id", "artist_id"])
        plays = plays.unionByName(star.match_plays(old_events, star.song_keys(keys)).select(*star.FACT_COLUMNS))
    rows = {
        "fact_songplay": new_rows(plays.repartition("start_time").distinct(), "fact_songplay"),
        "dim_user": new_rows(star.dim_user(events, check=False), "dim_user"),
        "dim_song": star.dim_song(unseen(_SONG_COLUMNS), check=False),
        "dim_artist": star.dim_artist(unseen(_ARTIST_COLUMNS), check=False),
        "dim_time": new_rows(star.dim_time(events), "dim_time"),
    }
    for table, found in rows.items():
        valid, bad = etl.split_star_rows(stored, table, found)
        if table == "fact_songplay":
            last = old(table).agg(F.max("songplay_id")).first()[0] if now.get(table) else None
            valid = star.number_fact_rows(valid, 0 if last is None else last + 1)
        added(table, stored.write(table, valid))
        if table not in ("dim_song", "dim_artist"):  # rows of new records are new, rejected or not
            bad = new_rows(bad, etl.STAR_QUARANTINE_TABLE)
        added(etl.STAR_QUARANTINE_TABLE, stored.write(etl.STAR_QUARANTINE_TABLE, bad))
    for table, found in folders.items():
        if len(found) > MOST_FOLDERS:
            reader = stored.spark.read.schema(SPECS[table].ddl()) if table in SPECS else stored.spark.read
            folders[table] = [stored.write(table, reader.parquet(*found))]
    stored.publish(folders)


def report_from_stored_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the star tables, then answer the reports from them by database name."""
    root = fresh_location(spark, "stored_star")
    wh = Warehouse(spark, f"stored_{root.rsplit('-', 1)[-1]}", f"{root}/music")
    etl.run_star_etl(wh, tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir))
    return report_from_stored_star(spark, "music", root)


def _report_sql() -> str:
    """The four reports over the rows that the star rules keep."""
    with_tables, rules = [], {t: (q, bad) for t, q, bad in etl.STAR_RULES}
    for table, (query, bad) in rules.items():
        with_tables.append(f"{table} AS (SELECT * FROM ({query}) WHERE NOT ({bad}))")
    parts = []
    for name, sql, label, detail, value in (
        ("top_artists", star_queries.TOP_ARTISTS_SQL, "artist_name", "artist_id", "plays"),
        ("top_songs", star_queries.TOP_SONGS_SQL, "title", "artist_name", "plays"),
        ("hour_sum_by_level_gender", star_queries.HOUR_SUM_BY_LEVEL_GENDER_SQL, "level", "gender", "hour_sum"),
        ("avg_weekly_plays", star_queries.AVG_WEEKLY_PLAYS_SQL, "user_id", "NULL", "avg_weekly_plays"),
    ):
        for table, (query, _) in rules.items():
            sql = sql.replace(f"({query})", table)
        order = f"{value} DESC, {label} NULLS LAST" + (f", {detail} NULLS LAST" if detail != "NULL" else "")
        parts.append(f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS INT) AS rank, CAST({label} AS VARCHAR) AS label, {detail} AS detail, CAST({value} AS BIGINT) AS value FROM ({sql})")
    return f"""WITH log_events AS ({loads.LOAD_STAGING_EVENTS_SQL}), song_catalog AS ({loads.LOAD_STAGING_SONGS_SQL}),
{', '.join(with_tables)}
{' UNION ALL '.join(parts)}"""


REPORT_FROM_STORED_STAR_SQL = _report_sql()
