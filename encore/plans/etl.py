"""The load-and-build job and the table-maintenance jobs around it.

``run_star_etl`` loads both raw sources, builds the five star tables from them,
and publishes all seven tables and the quarantine by one small write at the end, so a
failed or stopped run changes none.  Finished steps are recorded next to the tables: a
run started again with the same run id, also by a new process, skips them, and the
result equals one uninterrupted run.

Other jobs: resetting the seven tables, loading log files incrementally
(each file once, however often it is offered), exporting the fact partitioned
by play date, and merging the latest listener profile into a user table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp
from encore.operators import constraints, star
from encore.plans import loads
from encore.schemas import ALL_TABLES, SPECS
from encore.session import fresh_location
from encore.sources import raw_json, tables
from encore.sources.publications import Publications
from encore.sources.warehouse import Warehouse

STEPS = ("staging_events", "staging_songs", "fact_songplay", "dim_user", "dim_song", "dim_artist", "dim_time")
LOG_QUARANTINE_TABLE = "quarantine_log_lines"
SONG_QUARANTINE_TABLE = "quarantine_song_files"
LOADED_FILES_TABLE = "loaded_log_files"
LOADED_SONGS_TABLE = "loaded_song_files"
STAR_QUARANTINE_TABLE = "quarantine_star_rows"
LATEST_USERS_TABLE = "dim_user_latest"


class RejectedRows(ValueError):
    """A strict run met rows that may not be stored; ``counts`` has them by table."""

    def __init__(self, counts: dict[str, int]):
        super().__init__("nothing stored; rejected rows: " + ", ".join(f"{t} {n}" for t, n in counts.items() if n))
        self.counts = counts


def load_files(stored: Publications, lines: DataFrame | None = None, files: DataFrame | None = None) -> list[str]:
    """Parse log lines or song files once and write them to new folders: the staging
    rows, the rejected records, and a record of all files with their rows."""
    if lines is not None:
        step, parsed, key, place = "staging_events", raw_json.parse_log_lines(lines), "log_file", ["log_file", "line_no"]
    else:
        step, parsed, key, place = "staging_songs", raw_json.parse_song_files(files), "path", ["path"]
    valid, rejected = stored.write_split(step, parsed, F.col("reason").isNull())
    schema = parsed.select(*place, "reason").schema
    bad = stored.spark.read.schema(schema).parquet(rejected)
    good = stored.spark.read.schema(parsed.select(key).schema).parquet(valid)
    ones = good.select(key, F.lit(1).alias("ok")).unionByName(bad.select(key, F.lit(0).alias("ok")))
    counts = ones.groupBy(key).agg(F.sum("ok").cast("bigint").alias("rows_loaded"), F.sum(1 - F.col("ok")).cast("bigint").alias("rows_rejected"))
    return [valid, stored.write(f"{step}_rejected", bad), stored.write(f"{step}_files", counts)]


def split_star_rows(stored: Publications, table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of a star table that keep its NOT NULL rules and widths, and the others as
    quarantine rows (table_name, row).  The fact is written first, so that its join runs
    once; dimensions are cheaper to build twice than to write twice."""
    keeps = constraints.keeps_rules(rows, SPECS[table])
    if table == "fact_songplay":
        good, bad = (stored.spark.read.schema(rows.schema).parquet(part) for part in stored.write_split(table, rows, keeps))
    else:
        good, bad = rows.where(keeps), rows.where(~keeps)
    return good, bad.select(F.lit(table).alias("table_name"), F.to_json(F.struct(*rows.columns)).alias("row"))


def _build(wh: Warehouse, step: str, log_lines: DataFrame, song_files: DataFrame, built: dict[str, list[str]], mode: str) -> list[str]:
    """Build one table's new rows in a folder of their own.  Returns the folders
    of the rows and of the rejected ones; no stored table changes."""
    stored = wh.publications
    if step in ("staging_events", "staging_songs"):
        folder, *others = load_files(stored, log_lines) if step == "staging_events" else load_files(stored, files=song_files)
        if mode == "append":
            folder = wh.stage(wh.read(step).unionByName(wh.spark.read.schema(SPECS[step].ddl()).parquet(folder)), SPECS[step])
        return [folder, *others]

    def staged(name: str) -> DataFrame:
        return wh.spark.read.schema(SPECS[name].ddl()).parquet(built[name][0])

    if step in ("dim_song", "dim_artist"):
        rows = getattr(star, step)(staged("staging_songs"), check=False)
    elif step == "dim_user":
        rows = star.dim_user(staged("staging_events"), check=False)
    elif step == "dim_time":
        rows = star.dim_time(staged("staging_events"))
    else:
        rows = star.fact_rows(staged("staging_events"), staged("staging_songs"))
    valid, bad = split_star_rows(stored, step, rows)
    rejected = stored.write(STAR_QUARANTINE_TABLE, bad)
    if step == "fact_songplay":
        last = wh.read(step).agg(F.max("songplay_id")).first()[0] if mode == "append" else None
        valid = star.number_fact_rows(valid, 0 if last is None else last + 1)
    return [wh.stage(wh.read(step).unionByName(valid) if mode == "append" else valid, SPECS[step]), rejected]


def run_star_etl(
    wh: Warehouse,
    log_lines: DataFrame,
    song_files: DataFrame,
    mode: str = "overwrite",
    run_id: str | None = None,
    max_steps: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load, build and store all seven tables; return their row counts.

    ``log_lines`` has (log_file, line_no, line); ``song_files`` has (path,
    body).  All tables are built and validated in new folders first, and only
    then published, so a run that fails leaves every table as it was.

    Raw records that cannot be loaded, and star rows that break a NOT NULL or
    width rule, go to quarantine tables; with ``strict`` they raise
    ``RejectedRows`` instead and nothing is stored.  ``mode`` is ``overwrite``
    (repeatable) or ``append`` (a rerun adds the rows again, and songplay_id
    continues from the stored maximum; this writes the old rows again, so that all
    tables still change at once).  ``run_id`` names the run for restarts:
    a later call with the same one goes on where the first stopped.
    ``max_steps`` builds at most that many further tables and returns.
    """
    restartable, run_id = run_id is not None, run_id or uuid.uuid4().hex
    wh.create_tables(ALL_TABLES)
    wh.follow()
    stored = wh.publications
    if stored.current().run == run_id:
        return wh.row_counts(ALL_TABLES)
    built = stored.steps(run_id)
    missing = [step for step in STEPS if step not in built]
    for step in missing[:max_steps]:
        built[step] = _build(wh, step, log_lines, song_files, built, mode)
        if restartable:
            stored.note_step(run_id, step, built[step])
    if max_steps is not None and len(missing) > max_steps:
        return wh.row_counts(ALL_TABLES)
    if strict:
        counts = {step: wh.spark.read.parquet(built[step][1]).count() for step in STEPS}
        if any(counts.values()):
            raise RejectedRows(counts)
    folders = {step: [built[step][0]] for step in STEPS}
    beside = {LOG_QUARANTINE_TABLE: built[STEPS[0]][1:2], SONG_QUARANTINE_TABLE: built[STEPS[1]][1:2], STAR_QUARANTINE_TABLE: [built[step][1] for step in STEPS[2:]]}
    beside |= {LOADED_FILES_TABLE: built[STEPS[0]][2:], LOADED_SONGS_TABLE: built[STEPS[1]][2:]}
    for table, parts in beside.items():
        before = stored.current().folders.get(table, []) if mode == "append" else []
        folders[table] = [*stored.paths(before), *parts]
        if len(folders[table]) > 1:  # the catalog knows one folder for each table
            folders[table] = [stored.write(table, wh.spark.read.parquet(*folders[table]).coalesce(1 + len(before)))]
    stored.publish(folders, run_id, wh.buckets)
    wh.follow()
    return wh.row_counts(ALL_TABLES)


def strict_star_etl(wh: Warehouse, log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Run the job so that one rejected record or row stops it from storing
    anything: ``table_name, rejected, stored`` for each of the seven tables."""
    try:
        run_star_etl(wh, log_lines, song_files, strict=True)
        counts = dict.fromkeys(STEPS, 0)
    except RejectedRows as e:
        counts = e.counts
    stored = not any(counts.values())
    return wh.spark.createDataFrame([(t, n, stored) for t, n in counts.items()], "table_name string, rejected bigint, stored boolean")


def run_star_etl_from_files(
    spark: SparkSession, log_prefix: str, song_prefix: str, database: str, location: str, mode: str = "overwrite", run_id: str | None = None, strict: bool = False
) -> DataFrame:
    """The job's command-line form: raw files under two path prefixes, loaded
    into a target database stored under ``location``."""
    wh = Warehouse(spark, database, location)
    return run_star_etl(wh, raw_json.read_log_lines(spark, log_prefix), raw_json.read_song_files(spark, song_prefix), mode, run_id, strict=strict)


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new database in a new folder under the shared root."""
    location = fresh_location(spark, label)
    return Warehouse(spark, f"{label}_{location.rsplit('-', 1)[-1]}", location)


def run_star_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job over a data folder's raw tables."""
    wh = fresh_warehouse(spark, "star_etl")
    return run_star_etl(wh, tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir))


def strict_star_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return strict_star_etl(fresh_warehouse(spark, "star_strict"), tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir))


def resume_etl_after_stop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the job for its first three steps, stop, and finish it with a
    second call under the same run id."""
    wh = fresh_warehouse(spark, "star_resume")
    lines, files = tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir)
    run_star_etl(wh, lines, files, run_id="resume", max_steps=3)
    return run_star_etl(wh, lines, files, run_id="resume")


def reset_star_tables(wh: Warehouse) -> DataFrame:
    """Drop and recreate all seven tables empty; (table_name, column_count,
    row_count) afterwards."""
    wh.reset(ALL_TABLES)
    counts = wh.row_counts(ALL_TABLES)
    widths = wh.spark.createDataFrame([(s.name, len(s.columns)) for s in ALL_TABLES], "table_name string, column_count int")
    return widths.join(counts, "table_name").select("table_name", "column_count", "row_count")


def reset_star_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load part of the job (some tables filled, the rest missing), then reset
    twice."""
    wh = fresh_warehouse(spark, "star_reset")
    wh.create_database()
    lines, files = tables.log_lines(spark, source_dir), tables.song_files(spark, source_dir)
    wh.write(raw_json.load_staging_events(lines), SPECS["staging_events"])
    wh.write(raw_json.load_staging_songs(files), SPECS["staging_songs"])
    reset_star_tables(wh)
    return reset_star_tables(wh)


# Incremental log loading ---------------------------------------------------


def offer_log_files(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load the complete log files in ``lines`` that were not loaded before.

    Files already in the loaded-files record are skipped (an anti-join on
    ``log_file``), so offering a file again adds nothing.  One publication adds the
    valid lines to staging_events, invalid ones to the quarantine table, and the
    per-file counts to the record, which is returned.
    """
    stored = wh.publications
    now = stored.current(look_again=True).folders
    if now.get(LOADED_FILES_TABLE):
        lines = lines.join(stored.read(LOADED_FILES_TABLE).select("log_file"), "log_file", "left_anti")
    added = zip(("staging_events", LOG_QUARANTINE_TABLE, LOADED_FILES_TABLE), load_files(stored, lines), strict=True)
    stored.publish({table: [*stored.paths(now.get(table, [])), folder] for table, folder in added})
    return stored.read(LOADED_FILES_TABLE)


def incremental_log_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "incremental")
    return offer_log_files(wh, tables.log_lines(spark, source_dir))


# Fact export partitioned by play date --------------------------------------


def export_fact_by_day(fact: DataFrame, path: str) -> None:
    """Write the fact with one folder per play_date; only the dates present
    in ``fact`` are replaced (dynamic partition overwrite).  A date with very many
    plays is written by several tasks."""
    (
        fact.withColumn("play_date", F.to_date("start_time"))
        .hint("rebalance", "play_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("play_date")
        .parquet(path)
    )


def read_fact_export(spark: SparkSession, path: str) -> DataFrame:
    cols = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent", "play_date"]
    return spark.read.parquet(path).select(*cols)


def export_fact_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events = tables.staging_events_from_log(tables.log_events(spark, source_dir))
    fact = star.fact_songplay(events, tables.song_catalog(spark, source_dir))
    path = fresh_location(spark, "fact_by_day")
    export_fact_by_day(fact, path)
    return read_fact_export(spark, path)


EXPORT_FACT_BY_DAY_SQL = f"SELECT *, CAST(start_time AS DATE) AS play_date FROM ({star.FACT_SONGPLAY_SQL})"


# Latest listener profile, merged by user ------------------------------------

_USER_LATEST_COLS = ["user_id", "first_name", "last_name", "gender", "level", "last_seen"]


def latest_profiles(events: DataFrame) -> DataFrame:
    """One row per listener from their latest event: greatest ts, then
    greatest itemInSession, then the smallest (level, first name, last name,
    gender), NULLs last.  A partial aggregate, so a busy listener never
    concentrates in one task."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    key = F.struct(
        (-F.col("ts")).alias("k1"), (-F.coalesce(F.col("itemInSession").cast("bigint"), F.lit(-(2**31)))).alias("k2"),
        F.col("level").isNull().alias("k3"), F.col("level").alias("level"),
        F.col("firstName").isNull().alias("k4"), F.col("firstName").alias("first_name"),
        F.col("lastName").isNull().alias("k5"), F.col("lastName").alias("last_name"),
        F.col("gender").isNull().alias("k6"), F.col("gender").alias("gender"),
        F.col("ts").alias("ts"), F.col("itemInSession").alias("item"),
    )
    best = rows.groupBy(F.col("userId").cast("bigint").alias("user_id")).agg(F.min(key).alias("_b"))
    return best.select(
        "user_id", F.col("_b.first_name").alias("first_name"), F.col("_b.last_name").alias("last_name"),
        F.col("_b.gender").alias("gender"), F.col("_b.level").alias("level"),
        F.col("_b.ts").alias("last_ts"), F.col("_b.item").alias("last_item"),
    )


def merge_latest_users(current: DataFrame | None, batch_events: DataFrame) -> DataFrame:
    """Merge a batch into the stored profile rows by user_id: new listeners
    are inserted, and a stored row is replaced only by a later event.  Merging
    batches in any order gives the same table."""
    incoming = latest_profiles(batch_events)
    if current is None:
        return incoming
    both = current.unionByName(incoming)
    order = [F.col("last_ts").desc(), F.col("last_item").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("level", "first_name", "last_name", "gender")
    ]
    w = Window.partitionBy("user_id").orderBy(*order)
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert_dim_user_latest(wh: Warehouse, batch_events: DataFrame, table: str = LATEST_USERS_TABLE) -> DataFrame:
    current = wh.read(table) if wh.exists(table) else None
    merged = merge_latest_users(current, batch_events)
    wh.write_plain(merged, table, mode="overwrite")
    return user_latest_view(wh.read(table))


def user_latest_view(stored: DataFrame) -> DataFrame:
    return stored.select(
        "user_id", "first_name", "last_name", "gender", "level", epoch_ms_to_timestamp("last_ts").alias("last_seen")
    )


def upsert_dim_user_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "user_latest")
    return upsert_dim_user_latest(wh, tables.log_events(spark, source_dir))


UPSERT_DIM_USER_LATEST_SQL = """
SELECT user_id, first_name, last_name, gender, level, last_seen FROM (
  SELECT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         make_timestamp(ts * 1000) AS last_seen,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC, itemInSession DESC NULLS LAST, level NULLS LAST,
                            firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST) AS rn
  FROM log_events WHERE userId IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1"""


# Constraint report -----------------------------------------------------------


def enforce_star_constraints(staging_events: DataFrame, staging_songs: DataFrame) -> DataFrame:
    """Violations of the declared NOT NULL rules and text widths in the five
    star tables, built without failing.  No row means the tables may be
    written; ``Warehouse.write`` after ``constraints.enforce`` refuses any
    table with a violation."""
    built = {
        "fact_songplay": star.fact_rows(staging_events, staging_songs),
        "dim_user": star.dim_user(staging_events, check=False),
        "dim_song": star.dim_song(staging_songs, check=False),
        "dim_artist": star.dim_artist(staging_songs, check=False),
        "dim_time": star.dim_time(staging_events),
    }
    out = None
    for name, df in built.items():
        part = constraints.violations(df, SPECS[name], widths=True)
        out = part if out is None else out.unionByName(part)
    return out


def enforce_star_constraints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events = tables.staging_events_from_log(tables.log_events(spark, source_dir))
    return enforce_star_constraints(events, tables.song_catalog(spark, source_dir))


def _violations_sql(table: str, source: str, cols: list[tuple[str, bool, int | None]]) -> str:
    parts = []
    for c, nn, width in cols:
        if nn:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM ({source})")
        if width:
            parts.append(f"SELECT '{table}', '{c}', 'width', count(*) FILTER (WHERE strlen({c}) > {width}) FROM ({source})")
    return "\nUNION ALL ".join(parts)


ENFORCE_STAR_CONSTRAINTS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    [
        _violations_sql("fact_songplay", star.FACT_ROWS_SQL, [("start_time", True, None), ("user_id", True, None), ("level", True, 256), ("song_id", False, 256), ("artist_id", False, 256), ("session_id", True, 256), ("location", False, 256), ("user_agent", False, 256)]),
        _violations_sql("dim_user", star.DIM_USER_SQL, [("user_id", True, None), ("first_name", False, 256), ("last_name", False, 256), ("gender", False, 1), ("level", True, 256)]),
        _violations_sql("dim_song", star.DIM_SONG_SQL, [("song_id", True, 256), ("title", True, 256), ("artist_id", True, 256)]),
        _violations_sql("dim_artist", star.DIM_ARTIST_SQL, [("artist_id", True, 256), ("name", True, 256), ("location", False, 256)]),
        _violations_sql("dim_time", star.DIM_TIME_SQL, [("start_time", True, None), ("weekday", False, 256)]),
    ]
) + ") WHERE violations > 0"


def _broken(required: str, texts: str) -> str:
    """SQL condition: a required column is NULL or a text has over 256 bytes."""
    return " OR ".join([f"{c} IS NULL" for c in required.split()] + [f"coalesce(strlen({c}) > 256, false)" for c in texts.split()])


STAR_RULES = (
    ("fact_songplay", star.FACT_ROWS_SQL, _broken("start_time user_id level session_id", "level song_id artist_id session_id location user_agent")),
    ("dim_user", star.DIM_USER_SQL, _broken("user_id level", "first_name last_name level") + " OR coalesce(strlen(gender) > 1, false)"),
    ("dim_song", star.DIM_SONG_SQL, _broken("song_id title artist_id", "song_id title artist_id")),
    ("dim_artist", star.DIM_ARTIST_SQL, _broken("artist_id name", "artist_id name location")),
    ("dim_time", star.DIM_TIME_SQL, _broken("start_time", "weekday")),
)


def _staged_sql(select: str) -> str:
    return f"WITH log_events AS ({loads.LOAD_STAGING_EVENTS_SQL}), song_catalog AS ({loads.LOAD_STAGING_SONGS_SQL})\n{select}"


RUN_STAR_ETL_SQL = _staged_sql(
    "SELECT 'staging_events' AS table_name, count(*) AS row_count FROM log_events UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog"
    + "".join(f"\nUNION ALL SELECT '{t}', count(*) FROM ({q}) WHERE NOT ({bad})" for t, q, bad in STAR_RULES)
)
STRICT_STAR_ETL_SQL = _staged_sql(
    f"SELECT *, sum(rejected) OVER () = 0 AS stored FROM (SELECT 'staging_events' AS table_name, count(*) AS rejected FROM ({loads.QUARANTINE_BAD_LOG_LINES_SQL})"
    + f"\nUNION ALL SELECT 'staging_songs', count(*) FROM ({loads.QUARANTINE_BAD_SONG_FILES_SQL})"
    + "".join(f"\nUNION ALL SELECT '{t}', count(*) FROM ({q}) WHERE {bad}" for t, q, bad in STAR_RULES)
    + ")"
)
RESUME_ETL_AFTER_STOP_SQL = RUN_STAR_ETL_SQL

RESET_STAR_TABLES_SQL = """
SELECT * FROM (VALUES ('staging_events', 18, CAST(0 AS BIGINT)), ('staging_songs', 10, 0), ('fact_songplay', 9, 0),
  ('dim_user', 5, 0), ('dim_song', 5, 0), ('dim_artist', 5, 0), ('dim_time', 7, 0)) t(table_name, column_count, row_count)"""


def _incremental_sql() -> str:
    return f"""
SELECT log_file, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
FROM (SELECT l.log_file, q.reason FROM log_lines l LEFT JOIN ({loads.QUARANTINE_BAD_LOG_LINES_SQL}) q
      ON l.log_file = q.log_file AND l.line_no = q.line_no) GROUP BY 1"""


INCREMENTAL_LOG_LOAD_SQL = _incremental_sql()
