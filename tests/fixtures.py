"""Small hand-built staging rows with the odd cases the star build must get
right (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import STAGING_EVENTS, STAGING_SONGS

SONG_ROWS = [
    # song_id, title, artist_id, artist_name
    ("S1", "Blue", "A1", "Ana"),
    ("S1", "Blue", "A1", "Ana"),  # loaded twice
    ("S2", "Red", "A1", "Ana feat. Bo"),  # second name for one artist
    ("S3", "Blue", "A2", "Cy"),  # same title, other artist
    ("S4", "Blue", "A2", "Cy"),  # second id for one title and artist
    (None, "Lost", "A3", "Di"),  # in dim_artist, not dim_song
]

EVENT_ROWS = [
    # ts, userId, gender, level, sessionId, song, artist
    (1541325600100, 1, "F", "free", "10", "Blue", "Ana"),  # Sunday 2018-11-04 10:00:00
    (1541325600900, 1, "F", "free", "10", "Blue", "Ana"),  # same second: collapses
    (1541415600000, 1, "F", "paid", "11", "Blue", "Cy"),  # new level; matches two songs
    (1541419200000, 2, "M", "free", "20", "Red", "Ana feat. Bo"),  # name variant
    (1541422800000, 2, "M", "free", "20", "blue", "Ana"),  # case differs: no match
    (1546214400000, None, None, "free", "30", None, None),  # anonymous, 2018-12-31
    (None, 2, "M", "free", "20", None, None),  # no ts: not in dim_time
]


def golden_songs(spark: SparkSession) -> DataFrame:
    rows = [(1, aid, None, None, None, name, sid, title, None, None) for sid, title, aid, name in SONG_ROWS]
    return spark.createDataFrame(rows, STAGING_SONGS.struct())


def golden_events(spark: SparkSession) -> DataFrame:
    rows = []
    for ts, uid, gender, level, sess, song, artist in EVENT_ROWS:
        rows.append((artist, "Logged In", None, gender, 0, None, None, level, None, "PUT", "NextSong", None, sess, song, 200, ts, None, uid))
    return spark.createDataFrame(rows, STAGING_EVENTS.struct())
