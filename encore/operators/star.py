"""Star-schema transforms: the song-play fact and the four dimensions.

Each builder is a pure ``DataFrame -> DataFrame`` function over the staging
tables (``staging_events`` with the 18 log columns, ``staging_songs`` with the
10 song columns).  Semantics:

* The fact matches a play to every song record with ``song = title`` and
  ``artist = artist_name``, compared exactly; there is no page filter.  Rows are
  distinct over the eight fact columns, so repeated events and repeated song
  loads collapse, and one event matching two song ids gives two rows.
* ``start_time`` is the epoch plus ``floor(ts / 1000)`` seconds, as
  ``TIMESTAMP_NTZ``; events in one second collapse.
* Dimensions de-duplicate whole rows; declared keys are not enforced, so a
  listener seen at both levels has two ``dim_user`` rows.
* Song strings are cut to 256 UTF-8 bytes on a character boundary before use.
* NOT NULL columns fail the job through ``raise_error`` when a kept row breaks
  them; the check is part of the plan and costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import utf8_prefix
from encore.functions.time import epoch_second_start, weekday_number

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
SONG_TEXT_WIDTH = 256


def require_not_null(
    df: DataFrame, cols: list[str], table: str, context: list[str] | None = None, kept_when: Column | None = None
) -> DataFrame:
    """``df`` unchanged, or a job failure at the first row holding NULL in one
    of ``cols``.  The check is a filter, so it stays in the plan even when a
    later step prunes the checked columns (a ``count()`` still validates).

    ``context`` columns are quoted in the error.  Naming a column that comes
    from the other side of a join also keeps the optimizer from pushing the
    check below that join, where it would see rows the join drops.
    ``kept_when`` restates the condition that keeps a row in the table, so
    the check holds wherever the optimizer places it.
    """
    broken = None
    for c in cols:
        bad = F.col(c).isNull() if kept_when is None else (kept_when & F.col(c).isNull())
        label = F.when(bad, F.lit(f"NOT NULL violated: {table}.{c}"))
        broken = label if broken is None else F.coalesce(broken, label)
    message = broken
    for c in context or []:
        message = F.concat(message, F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
    return df.where(F.when(broken.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def cut_song_strings(songs: DataFrame, width: int = SONG_TEXT_WIDTH) -> DataFrame:
    """Song records with every string column cut to ``width`` UTF-8 bytes."""
    cols = []
    for name, dtype in songs.dtypes:
        cols.append(utf8_prefix(F.col(name), width).alias(name) if dtype == "string" else F.col(name))
    return songs.select(*cols)


def song_keys(songs: DataFrame) -> DataFrame:
    """Distinct (title, artist_name, song_id, artist_id) of the song records that can
    match a play: repeated loads would otherwise multiply event rows."""
    named = F.col("title").isNotNull() & F.col("artist_name").isNotNull()
    return cut_song_strings(songs.select("title", "artist_name", "song_id", "artist_id").where(named)).distinct()


def match_plays(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Every pair of an event and one of the ``song_keys`` with equal title and artist name.

    The join is an equi-join on two string keys; Spark picks broadcast or
    sort-merge from the measured size of the song side, and adaptive execution
    splits skewed keys (hit songs).
    """
    plays = events.select(
        epoch_second_start("ts").alias("start_time"),
        F.col("userId").cast("bigint").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
    )
    return plays.join(keys, (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]), "inner")


def fact_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct fact rows (the eight fact columns, no surrogate key).

    The matched plays are hash-partitioned on ``start_time`` once: equal rows
    share a start_time, so that partitioning already satisfies the
    ``distinct``, and the per-second numbering of ``number_fact_rows`` reuses
    it without another shuffle.
    """
    return match_plays(events, song_keys(songs)).select(*FACT_COLUMNS).repartition("start_time").distinct()


def number_fact_rows(fact: DataFrame, start: Column | int = 0) -> DataFrame:
    """Add ``songplay_id``: 0, 1, 2, ... (plus ``start``) in ascending order of
    the eight fact columns, strings by code point, NULLs last.

    A global ``row_number`` would send every row to one task.  Instead rows are
    numbered within their second (the leading sort column), each second gets
    the running count of earlier seconds of its day (a window per day over at
    most 86,400 per-second counts), and each day gets the running count of
    earlier days (one row per calendar day, broadcast).  Every window works on
    a bounded partition, whatever the data size.

    Rows and counts read the same exchange of ``fact_rows``, so the fact is
    shuffled once.  For that, the counts carry their second as an aggregate:
    a join on the grouping column itself would let the optimizer filter NULLs
    below the exchange, which makes it another one.
    """
    order = [F.col(c).asc_nulls_last() for c in FACT_COLUMNS[1:]]
    numbered = fact.withColumn("_rn", F.row_number().over(Window.partitionBy("start_time").orderBy(*order)) - 1)
    counts = fact.groupBy("start_time").agg(F.max("start_time").alias("_second"), F.count(F.lit(1)).alias("_n"))
    counts = counts.select("_second", "_n", F.to_date("_second").alias("_day"))
    in_day = Window.partitionBy("_day").orderBy("_second")
    per_second = counts.select("_second", (F.sum("_n").over(in_day) - F.col("_n")).alias("_sec_off"))
    # Rows without a start_time sort after every timed row: their day is the last one.
    all_days = Window.orderBy(F.col("_day").asc_nulls_last())
    per_day = counts.groupBy("_day").agg(F.sum("_n").alias("_day_n"))
    per_day = per_day.select("_day", (F.sum("_day_n").over(all_days) - F.col("_day_n")).alias("_day_off"))
    joined = numbered.join(per_second, F.col("start_time") == F.col("_second"), "left")
    joined = joined.join(F.broadcast(per_day), F.to_date("start_time").eqNullSafe(F.col("_day")))
    base = start if isinstance(start, Column) else F.lit(start)
    songplay_id = (base + F.col("_day_off") + F.coalesce(F.col("_sec_off"), F.lit(0)) + F.col("_rn")).cast("bigint")
    return joined.select(songplay_id.alias("songplay_id"), *FACT_COLUMNS)


def fact_songplay(events: DataFrame, songs: DataFrame, start: Column | int = 0, check: bool = True) -> DataFrame:
    """The song-play fact with dense ``songplay_id`` and NOT NULL checks."""
    rows = fact_rows(events, songs)
    if check:
        rows = require_not_null(rows, ["start_time", "user_id", "level", "session_id"], "fact_songplay", ["song_id", "artist_id"])
    return number_fact_rows(rows, start)


def dim_user(events: DataFrame, check: bool = True) -> DataFrame:
    """Distinct listener profiles (user, names, gender and level)."""
    users = (
        events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").cast("bigint").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )
    return require_not_null(users, ["level"], "dim_user", kept_when=F.col("user_id").isNotNull()) if check else users


def dim_song(songs: DataFrame, check: bool = True) -> DataFrame:
    """Distinct song rows; duration is rounded to decimal(18,0) after the
    de-duplication, so rows that then agree are both kept."""
    rows = (
        cut_song_strings(songs.select("song_id", "title", "artist_id", "year", "duration").where(F.col("song_id").isNotNull()))
        .distinct()
        .select("song_id", "title", "artist_id", "year", F.col("duration").cast("decimal(18,0)").alias("duration"))
    )
    return require_not_null(rows, ["title", "artist_id"], "dim_song", kept_when=F.col("song_id").isNotNull()) if check else rows


def dim_artist(songs: DataFrame, check: bool = True) -> DataFrame:
    """Distinct (artist, name, place, coordinates); each name or place variant
    of an artist is its own row."""
    rows = (
        cut_song_strings(
            songs.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude").where(
                F.col("artist_id").isNotNull()
            )
        )
        .distinct()
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").cast("decimal(18,0)").alias("latitude"),
            F.col("artist_longitude").cast("decimal(18,0)").alias("longitude"),
        )
    )
    return require_not_null(rows, ["name"], "dim_artist", kept_when=F.col("artist_id").isNotNull()) if check else rows


def time_parts(start_time: Column) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday text ("0" = Sunday)."""
    return [
        F.hour(start_time).alias("hour"),
        F.dayofmonth(start_time).alias("day"),
        F.weekofyear(start_time).alias("week"),
        F.month(start_time).alias("month"),
        F.year(start_time).alias("year"),
        weekday_number(start_time).cast("string").alias("weekday"),
    ]


def dim_time(events: DataFrame) -> DataFrame:
    """Every second in which any event happened, with its calendar parts."""
    seconds = events.where(F.col("ts").isNotNull()).select(epoch_second_start("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *time_parts(F.col("start_time")))


# DuckDB reference SQL for the star tables, over views ``log_events`` and
# ``song_catalog``.  Song strings are cut to 256 UTF-8 bytes: the longest
# character prefix whose byte length fits.
def _cut256(c: str) -> str:
    return (
        f"CASE WHEN strlen({c}) <= 256 THEN {c} ELSE left({c}, "
        f"list_max(list_filter(range(0, length({c}) + 1), lambda k: strlen(left({c}, k)) <= 256))) END"
    )


SONGS_CUT_SQL = f"""
SELECT num_songs, {_cut256('artist_id')} AS artist_id, artist_latitude, artist_longitude,
       {_cut256('artist_location')} AS artist_location, {_cut256('artist_name')} AS artist_name,
       {_cut256('song_id')} AS song_id, {_cut256('title')} AS title, duration, year
FROM song_catalog"""

START_TIME_SQL = "make_timestamp((ts // 1000) * 1000000)"

FACT_ROWS_SQL = f"""
SELECT DISTINCT {START_TIME_SQL.replace('ts', 'e.ts')} AS start_time, CAST(e.userId AS BIGINT) AS user_id,
       e.level, s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM log_events e JOIN ({SONGS_CUT_SQL}) s ON e.song = s.title AND e.artist = s.artist_name"""

FACT_SONGPLAY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST, level NULLS LAST,
       song_id NULLS LAST, artist_id NULLS LAST, session_id NULLS LAST, location NULLS LAST,
       user_agent NULLS LAST) - 1 AS BIGINT) AS songplay_id, *
FROM ({FACT_ROWS_SQL}) f"""

DIM_USER_SQL = """
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_events WHERE userId IS NOT NULL"""

DIM_SONG_SQL = f"""
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM ({SONGS_CUT_SQL}) WHERE song_id IS NOT NULL)"""

DIM_ARTIST_SQL = f"""
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,0)) AS latitude, CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
      FROM ({SONGS_CUT_SQL}) WHERE artist_id IS NOT NULL)"""

DIM_TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT {START_TIME_SQL} AS start_time FROM log_events WHERE ts IS NOT NULL)"""
