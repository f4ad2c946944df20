"""Song-catalog quality reports and play-to-catalog matching reports.

The catalog was loaded several times, so song records repeat; artists appear
under several names and places; titles repeat across artists.  These reports
size those problems and measure how well logged plays match the catalog.
Matching reports aggregate plays per logged (song, artist) first, so the join
against the catalog touches one row per distinct song rather than per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import normalize_text
from encore.functions.time import epoch_ms_to_timestamp
from encore.operators.star import SONGS_CUT_SQL, cut_song_strings
from encore.sources import tables


def _one():
    return F.lit(1)


def catalog_duplicates(songs: DataFrame) -> DataFrame:
    """Song ids with more than one record: records, and variants (distinct
    whole rows; 1 means identical repeated loads)."""
    copies = songs.where(F.col("song_id").isNotNull()).groupBy(*songs.columns).agg(F.count(_one()).alias("_n"))
    per_id = copies.groupBy("song_id").agg(F.sum("_n").alias("records"), F.count(_one()).alias("variants"))
    return per_id.where(F.col("records") > 1)


CATALOG_DUPLICATES_SQL = """
SELECT song_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS variants
FROM (SELECT song_id, count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL
      GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title,
               duration, year) GROUP BY song_id HAVING sum(n) > 1"""


def artist_name_variants(songs: DataFrame) -> DataFrame:
    """Artists with several (name, location, coordinates) combinations."""
    combos = (
        songs.where(F.col("artist_id").isNotNull())
        .select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude")
        .distinct()
    )
    shortest = F.min(F.when(F.col("artist_name").isNotNull(), F.struct(F.length("artist_name").alias("l"), F.col("artist_name").alias("n"))))
    agg = combos.groupBy("artist_id").agg(
        F.count_distinct("artist_name").alias("names"),
        (F.count_distinct("artist_location") + F.max(F.col("artist_location").isNull().cast("int"))).alias("locations"),
        F.count(_one()).alias("variants"),
        shortest.alias("_s"),
    )
    return agg.where(F.col("variants") > 1).select(
        "artist_id", "names", F.col("locations").cast("bigint").alias("locations"), "variants", F.col("_s.n").alias("shortest_name")
    )


ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, count(DISTINCT artist_name) AS names,
       count(DISTINCT artist_location) + max(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS locations,
       count(*) AS variants, arg_min(artist_name, (length(artist_name), artist_name)) FILTER (WHERE artist_name IS NOT NULL) AS shortest_name
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
      WHERE artist_id IS NOT NULL) GROUP BY artist_id HAVING count(*) > 1"""


def song_year_distribution(songs: DataFrame) -> DataFrame:
    rows = songs.where(F.col("song_id").isNotNull()).distinct()
    decade = F.when((F.col("year").isNull()) | (F.col("year") == 0), F.lit(None)).otherwise(F.floor(F.col("year") / 10) * 10)
    return rows.groupBy(decade.cast("int").alias("decade")).agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("artist_id").alias("artists"),
        F.avg("duration").alias("avg_duration"),
    )


SONG_YEAR_DISTRIBUTION_SQL = """
SELECT CAST(CASE WHEN year IS NULL OR year = 0 THEN NULL ELSE floor(year / 10) * 10 END AS INT) AS decade,
       count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists, avg(duration) AS avg_duration
FROM (SELECT DISTINCT * FROM song_catalog WHERE song_id IS NOT NULL) GROUP BY 1"""


def artist_geo_grid(songs: DataFrame) -> DataFrame:
    rows = songs.where(
        F.col("artist_id").isNotNull() & F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()
    )
    lat = (F.floor(F.col("artist_latitude") / 10) * 10).cast("int")
    lon = (F.floor(F.col("artist_longitude") / 10) * 10).cast("int")
    return rows.groupBy(lat.alias("lat_cell"), lon.alias("lon_cell")).agg(F.count_distinct("artist_id").alias("artists"))


ARTIST_GEO_GRID_SQL = """
SELECT CAST(floor(artist_latitude / 10) * 10 AS INT) AS lat_cell, CAST(floor(artist_longitude / 10) * 10 AS INT) AS lon_cell,
       count(DISTINCT artist_id) AS artists
FROM song_catalog WHERE artist_id IS NOT NULL AND artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2"""


def _plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == "NextSong")


def title_collisions(songs: DataFrame, events: DataFrame) -> DataFrame:
    """Titles credited to several artists, with the plays naming the title."""
    titles = (
        songs.where(F.col("title").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy("title")
        .agg(F.count_distinct("artist_id").alias("artists"), F.count_distinct("song_id").alias("songs"))
        .where(F.col("artists") > 1)
    )
    plays = _plays(events).where(F.col("song").isNotNull()).groupBy(F.col("song").alias("title")).agg(F.count(_one()).alias("plays"))
    return titles.join(plays, "title", "left").select(
        "title", "artists", "songs", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays")
    )


TITLE_COLLISIONS_SQL = """
SELECT t.title, t.artists, t.songs, coalesce(p.plays, 0) AS plays
FROM (SELECT title, count(DISTINCT artist_id) AS artists, count(DISTINCT song_id) AS songs FROM song_catalog
      WHERE title IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT artist_id) > 1) t
LEFT JOIN (SELECT song, count(*) AS plays FROM log_events WHERE page = 'NextSong' GROUP BY 1) p ON p.song = t.title"""


def _catalog_keys(songs: DataFrame) -> DataFrame:
    raw = songs.select("title", "artist_name").where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    return cut_song_strings(raw).distinct()


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Logged songs that no catalog record matches exactly."""
    per_song = (
        _plays(events)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist")
        .agg(
            F.count(_one()).alias("plays"),
            F.count_distinct("userId").alias("listeners"),
            F.min("ts").alias("_lo"),
            F.max("ts").alias("_hi"),
        )
    )
    keys = _catalog_keys(songs)
    cond = (per_song["song"] == keys["title"]) & (per_song["artist"] == keys["artist_name"])
    missing = per_song.join(keys, cond, "left_anti")
    return missing.select(
        "song", "artist", "plays", "listeners",
        epoch_ms_to_timestamp("_lo").alias("first_played"), epoch_ms_to_timestamp("_hi").alias("last_played"),
    )


UNMATCHED_PLAYS_SQL = f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners,
       make_timestamp(min(ts) * 1000) AS first_played, make_timestamp(max(ts) * 1000) AS last_played
FROM log_events e WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM ({SONGS_CUT_SQL}) s WHERE s.title = e.song AND s.artist_name = e.artist)
GROUP BY song, artist"""


def play_match_quality(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Classify plays as matched exactly, matched after text normalization
    (NFC, case folding, white space), or unmatched."""
    per_song = _plays(events).groupBy("song", "artist").agg(F.count(_one()).alias("plays"))
    keys = _catalog_keys(songs)
    exact_keys = keys.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.lit(True).alias("_exact"))
    norm_keys = (
        keys.select(normalize_text("title").alias("_ns"), normalize_text("artist_name").alias("_na"))
        .distinct()
        .withColumn("_norm", F.lit(True))
    )
    classified = per_song.join(exact_keys, ["song", "artist"], "left")
    classified = classified.withColumn("_ns", normalize_text("song")).withColumn("_na", normalize_text("artist"))
    classified = classified.join(norm_keys, ["_ns", "_na"], "left")
    cls = (
        F.when(F.col("song").isNull() | F.col("artist").isNull(), "none")
        .when(F.col("_exact"), "exact")
        .when(F.col("_norm"), "normalized")
        .otherwise("none")
    )
    return classified.groupBy(cls.alias("match_class")).agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count(_one()).alias("distinct_songs")
    )


def _norm_sql(c: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({c})), '\\s+', ' ', 'g'))"


PLAY_MATCH_QUALITY_SQL = f"""
WITH p AS (SELECT song, artist, count(*) AS plays FROM log_events WHERE page = 'NextSong' GROUP BY 1, 2),
k AS (SELECT DISTINCT title, artist_name FROM ({SONGS_CUT_SQL}) WHERE title IS NOT NULL AND artist_name IS NOT NULL),
n AS (SELECT DISTINCT {_norm_sql('title')} AS ns, {_norm_sql('artist_name')} AS na FROM k)
SELECT match_class, CAST(sum(plays) AS BIGINT) AS plays, count(*) AS distinct_songs FROM (
  SELECT plays, CASE WHEN song IS NULL OR artist IS NULL THEN 'none'
                     WHEN EXISTS (SELECT 1 FROM k WHERE k.title = p.song AND k.artist_name = p.artist) THEN 'exact'
                     WHEN EXISTS (SELECT 1 FROM n WHERE n.ns = {_norm_sql('p.song')} AND n.na = {_norm_sql('p.artist')}) THEN 'normalized'
                     ELSE 'none' END AS match_class FROM p) GROUP BY 1"""


def catalog_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_duplicates(tables.song_catalog(spark, source_dir))


def artist_name_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_name_variants(tables.song_catalog(spark, source_dir))


def song_year_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return song_year_distribution(tables.song_catalog(spark, source_dir))


def artist_geo_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_geo_grid(tables.song_catalog(spark, source_dir))


def title_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return title_collisions(tables.song_catalog(spark, source_dir), tables.log_events(spark, source_dir))


def unmatched_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_plays(tables.log_events(spark, source_dir), tables.song_catalog(spark, source_dir))


def play_match_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_match_quality(tables.log_events(spark, source_dir), tables.song_catalog(spark, source_dir))


def catalog_coverage_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per UTC day of play: plays naming a song and artist, how many match a
    song record exactly, and the matched share, to watch catalog gaps over
    time.  Plays are aggregated per (day, song, artist) before the match, so
    the catalog join sees one row per distinct logged song and day."""
    from encore.functions.time import utc_date

    plays = _plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("ts").isNotNull())
    per_song = plays.groupBy(utc_date("ts").alias("day"), "song", "artist").agg(F.count(_one()).alias("_n"))
    keys = _catalog_keys(songs).withColumn("_hit", F.lit(True))
    cond = (per_song["song"] == keys["title"]) & (per_song["artist"] == keys["artist_name"])
    matched = per_song.join(keys, cond, "left")
    daily = matched.groupBy("day").agg(
        F.sum("_n").alias("plays"), F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).alias("matched_plays")
    )
    return daily.select(
        "day", F.col("plays").cast("bigint").alias("plays"), F.col("matched_plays").cast("bigint").alias("matched_plays"),
        (F.col("matched_plays") / F.col("plays")).alias("matched_share"),
    )


def catalog_coverage_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_coverage_by_day(tables.log_events(spark, source_dir), tables.song_catalog(spark, source_dir))


CATALOG_COVERAGE_BY_DAY_SQL = f"""
WITH k AS (SELECT DISTINCT title, artist_name FROM ({SONGS_CUT_SQL}) WHERE title IS NOT NULL AND artist_name IS NOT NULL)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched_plays, count(*) FILTER (WHERE hit) / count(*) AS matched_share
FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
             EXISTS (SELECT 1 FROM k WHERE k.title = e.song AND k.artist_name = e.artist) AS hit
      FROM log_events e WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL)
GROUP BY day"""
