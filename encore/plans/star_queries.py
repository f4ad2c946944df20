"""Analytic queries over the star schema.

Each query joins the fact to one or two dimensions.  The fact is the large
side, so each query first aggregates the fact down to the join key and only
then joins the (much smaller) aggregated rows to the dimensions; the result
equals joining first, because a fact row joined to m dimension rows
contributes m times to its group.  Top-k uses an explicit total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import week_monday
from encore.operators import star
from encore.operators.topk import top_k
from encore.plans.star_jobs import staging


def top_artists(fact: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The k most-played (artist name variant, artist_id) groups.  Every name
    variant of an artist gets the artist's full play count."""
    per_artist = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_fact"))
    variants = artists.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("n_dim"))
    plays = per_artist.join(variants, "artist_id").select(
        F.col("name").alias("artist_name"), "artist_id", (F.col("n_fact") * F.col("n_dim")).alias("plays")
    )
    order = [F.col("plays").desc(), F.col("artist_name").asc_nulls_last(), F.col("artist_id").asc_nulls_last()]
    return top_k(plays, order, k)


def top_songs(fact: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The k most-played (title, artist name) groups.  The fact row's own
    artist_id picks the artist; song ids sharing title and name merge."""
    per_pair = (
        fact.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy("song_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("n_fact"))
    )
    titles = songs.groupBy("song_id", "title").agg(F.count(F.lit(1)).alias("n_song"))
    names = artists.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("n_artist"))
    joined = per_pair.join(titles, "song_id").join(names, "artist_id")
    plays = joined.groupBy("title", F.col("name").alias("artist_name")).agg(
        F.sum(F.col("n_fact") * F.col("n_song") * F.col("n_artist")).alias("plays")
    )
    order = [F.col("plays").desc(), F.col("title").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    return top_k(plays, order, k)


def hour_sum_by_level_gender(fact: DataFrame, users: DataFrame, times: DataFrame, k: int = 5) -> DataFrame:
    """Sum of the hour of day of plays per fact level and listener gender.  A
    listener with two dim_user rows counts twice.  This is a sum of hours of
    day, not listening time."""
    per_second = fact.groupBy("start_time", "user_id", "level").agg(F.count(F.lit(1)).alias("n"))
    with_hour = per_second.join(times.select("start_time", "hour"), "start_time")
    per_user = with_hour.groupBy("user_id", "level").agg(F.sum(F.col("hour") * F.col("n")).alias("hours"))
    genders = users.groupBy("user_id", "gender").agg(F.count(F.lit(1)).alias("n_user"))
    joined = per_user.join(genders, "user_id")
    sums = joined.groupBy("level", "gender").agg(F.sum(F.col("hours") * F.col("n_user")).cast("bigint").alias("hour_sum"))
    order = [F.col("hour_sum").desc(), F.col("level").asc_nulls_last(), F.col("gender").asc_nulls_last()]
    return top_k(sums, order, k)


def avg_weekly_plays(fact: DataFrame, times: DataFrame, k: int = 5, exact: bool = False) -> DataFrame:
    """The k listeners with the highest average plays per active week.  Weeks
    are ISO week numbers alone, so equal numbers of different years merge.  The
    average is truncated to an integer unless ``exact``."""
    per_second = fact.groupBy("start_time", "user_id").agg(F.count(F.lit(1)).alias("n"))
    weekly = (
        per_second.join(times.select("start_time", "week"), "start_time")
        .groupBy("week", "user_id")
        .agg(F.sum("n").alias("plays"))
    )
    per_user = weekly.groupBy("user_id").agg(F.sum("plays").alias("total"), F.count(F.lit(1)).alias("weeks"))
    avg = F.col("total") / F.col("weeks") if exact else (F.col("total") / F.col("weeks")).cast("bigint")
    result = per_user.select("user_id", avg.alias("avg_weekly_plays"))
    order = [F.col("avg_weekly_plays").desc(), F.col("user_id").asc_nulls_last()]
    return top_k(result, order, k)


def fact_enriched_plays(fact: DataFrame, songs: DataFrame, times: DataFrame) -> DataFrame:
    """A wide table of plays: fact columns, song title and calendar parts.  A
    song id with two dim_song rows gives two rows; NULL song ids drop out."""
    times = times.where(F.col("start_time").isNotNull()).select(F.struct("start_time").alias("second"), "hour", "weekday", "week", "year")
    # A struct is never NULL, so this join filters nothing below the exchange that
    # numbers the fact, and that exchange is made once.
    joined = fact.join(songs.select("song_id", "title"), "song_id").join(times, F.struct("start_time") == F.col("second"))
    return joined.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "title", "artist_id", "session_id",
        "hour", "weekday", "week", "year",
    )


def star_referential_check(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, times: DataFrame) -> DataFrame:
    """Orphan counts of the fact's four foreign keys, always four rows.

    Each check is a left-anti join of the fact to the distinct dimension keys,
    so the fact is never multiplied by dimension variants.
    """
    f = fact.select("start_time", "user_id", "song_id", "artist_id")
    checks = {
        "time": f.join(times.select("start_time").distinct(), "start_time", "left_anti"),
        "user": f.join(users.select("user_id").distinct(), "user_id", "left_anti"),
        "song": f.where(F.col("song_id").isNotNull()).join(songs.select("song_id").distinct(), "song_id", "left_anti"),
        "artist": f.where(F.col("artist_id").isNotNull()).join(
            artists.select("artist_id").distinct(), "artist_id", "left_anti"
        ),
    }
    total = f.agg(F.count(F.lit(1)).alias("fact_rows"))
    parts = [df.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("check_name"), "orphans") for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.crossJoin(total)


def plays_per_artist_week(fact: DataFrame) -> DataFrame:
    """Weekly plays and distinct listeners per matched artist; weeks start on
    Monday."""
    return (
        fact.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id", week_monday(F.col("start_time")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )


def top_artists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return top_artists(star.fact_rows(events, songs), star.dim_artist(songs))


def top_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return top_songs(star.fact_rows(events, songs), star.dim_song(songs), star.dim_artist(songs))


def hour_sum_by_level_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return hour_sum_by_level_gender(star.fact_rows(events, songs), star.dim_user(events), star.dim_time(events))


def avg_weekly_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return avg_weekly_plays(star.fact_rows(events, songs), star.dim_time(events))


def fact_enriched_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return fact_enriched_plays(star.fact_songplay(events, songs), star.dim_song(songs), star.dim_time(events))


def star_referential_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return star_referential_check(
        star.fact_rows(events, songs), star.dim_user(events, check=False), star.dim_song(songs, check=False),
        star.dim_artist(songs, check=False), star.dim_time(events),
    )


def plays_per_artist_week_job(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staging(spark, source_dir)
    return plays_per_artist_week(star.fact_rows(events, songs))


TOP_ARTISTS_SQL = f"""
SELECT a.name AS artist_name, f.artist_id, count(*) AS plays
FROM ({star.FACT_ROWS_SQL}) f JOIN ({star.DIM_ARTIST_SQL}) a ON f.artist_id = a.artist_id
GROUP BY 1, 2 ORDER BY plays DESC, artist_name, artist_id LIMIT 5"""

TOP_SONGS_SQL = f"""
SELECT s.title, a.name AS artist_name, count(*) AS plays
FROM ({star.FACT_ROWS_SQL}) f JOIN ({star.DIM_SONG_SQL}) s ON f.song_id = s.song_id
JOIN ({star.DIM_ARTIST_SQL}) a ON f.artist_id = a.artist_id
GROUP BY 1, 2 ORDER BY plays DESC, title, artist_name LIMIT 5"""

HOUR_SUM_BY_LEVEL_GENDER_SQL = f"""
SELECT f.level, u.gender, CAST(sum(t.hour) AS BIGINT) AS hour_sum
FROM ({star.FACT_ROWS_SQL}) f JOIN ({star.DIM_USER_SQL}) u ON f.user_id = u.user_id
JOIN ({star.DIM_TIME_SQL}) t ON f.start_time = t.start_time
GROUP BY 1, 2 ORDER BY hour_sum DESC, level NULLS LAST, gender NULLS LAST LIMIT 5"""

AVG_WEEKLY_PLAYS_SQL = f"""
SELECT user_id, CAST(sum(n) // count(*) AS BIGINT) AS avg_weekly_plays
FROM (SELECT t.week, f.user_id, count(*) AS n
      FROM ({star.FACT_ROWS_SQL}) f JOIN ({star.DIM_TIME_SQL}) t ON f.start_time = t.start_time GROUP BY 1, 2)
GROUP BY user_id ORDER BY avg_weekly_plays DESC, user_id LIMIT 5"""

FACT_ENRICHED_PLAYS_SQL = f"""
SELECT f.songplay_id, f.start_time, f.user_id, f.level, f.song_id, s.title, f.artist_id, f.session_id,
       t.hour, t.weekday, t.week, t.year
FROM ({star.FACT_SONGPLAY_SQL}) f JOIN ({star.DIM_SONG_SQL}) s ON f.song_id = s.song_id
JOIN ({star.DIM_TIME_SQL}) t ON f.start_time = t.start_time"""

STAR_REFERENTIAL_CHECK_SQL = f"""
WITH f AS ({star.FACT_ROWS_SQL}), n AS (SELECT count(*) AS fact_rows FROM f)
SELECT 'time' AS check_name, (SELECT count(*) FROM f WHERE start_time NOT IN (SELECT start_time FROM ({star.DIM_TIME_SQL}))) AS orphans, fact_rows FROM n
UNION ALL SELECT 'user', (SELECT count(*) FROM f WHERE user_id NOT IN (SELECT user_id FROM ({star.DIM_USER_SQL}))), fact_rows FROM n
UNION ALL SELECT 'song', (SELECT count(*) FROM f WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM ({star.DIM_SONG_SQL}))), fact_rows FROM n
UNION ALL SELECT 'artist', (SELECT count(*) FROM f WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM ({star.DIM_ARTIST_SQL}))), fact_rows FROM n"""

PLAYS_PER_ARTIST_WEEK_SQL = f"""
SELECT artist_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM ({star.FACT_ROWS_SQL}) WHERE artist_id IS NOT NULL GROUP BY 1, 2"""
