"""Streaming jobs run to the end over arrival files equal the batch answer;
a stopped ingestion resumes exactly once."""

import datetime

import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.session import fresh_location
from encore.sources import tables
from encore.streaming import jobs
from encore.streaming.core import new_rows_sink, stored_keys


def _land(spark, df):
    landing = fresh_location(spark, "t_landing")
    for i, day in enumerate(sorted(r.log_file for r in df.select("log_file").distinct().collect())):
        df.where(F.col("log_file") == day).coalesce(1).write.parquet(f"{landing}/{i:04d}")
    return landing


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return tables.log_events(spark, sf0001).where(F.col("log_file") < "log_data/2018/11/2018-11-20")


@pytest.fixture(scope="module")
def landing(spark, events):
    return _land(spark, events)


def test_dedup_stream_equals_distinct(spark, events, landing):
    got = jobs.run_dedup_events(spark, landing, fresh_location(spark, "t_dedup"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, events.select(*jobs.LOG_EVENT_COLUMNS).distinct().collect()))


def test_fact_stream_equals_batch_facts(spark, events, landing, sf0001):
    songs = tables.song_catalog(spark, sf0001)
    got = jobs.run_stream_facts(spark, landing, songs, fresh_location(spark, "t_facts"))
    want = star.fact_rows(tables.staging_events_from_log(events), songs)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_plays_per_minute_equals_batch(spark, events, landing):
    got = jobs.run_plays_per_minute(spark, landing, fresh_location(spark, "t_ppm"))
    plays = events.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    want = plays.groupBy((F.floor(F.col("ts") / 60000)).alias("m")).agg(F.count("*").alias("plays"), F.count_distinct("userId").alias("listeners"))
    got_rows = sorted((r.plays, r.listeners) for r in got.collect())
    assert got_rows == sorted((r.plays, r.listeners) for r in want.collect())


def test_ingest_resumes_exactly_once(spark, sf0001):
    lines = tables.log_lines(spark, sf0001)
    landing = _land(spark, lines)
    out = fresh_location(spark, "t_ingest")
    jobs.ingest_log_lines(spark, landing, out, files_per_trigger=2, max_batches=2)
    stopped = sum(r[1] + r[2] for r in jobs.ingest_counts(spark, out).collect())
    assert 0 < stopped < lines.count()
    jobs.ingest_log_lines(spark, landing, out, files_per_trigger=2)
    resumed = sorted(map(tuple, jobs.ingest_counts(spark, out).collect()))
    out2 = fresh_location(spark, "t_ingest_whole")
    jobs.ingest_log_lines(spark, landing, out2)
    assert resumed == sorted(map(tuple, jobs.ingest_counts(spark, out2).collect()))
    assert sum(r[1] + r[2] for r in resumed) == lines.count()


def test_rows_four_days_late_count_in_every_result(spark):
    """One listener's play, then five days of other plays, then a play of the first hour
    and a repeat of the first row.  The rows are made up for the test."""
    day, columns = 86_400_000, "log_file string, artist string, level string, page string, sessionId string, song string, ts bigint, userId int"
    first = ("d0", "Ana", "free", "NextSong", "1", "Blue", 1000, 1)
    late = ("d6", "Ana", "paid", "NextSong", "2", "Blue", 2000, 2)
    rows = [first, *[(f"d{i}", "Eve", "free", "NextSong", "3", "Red", i * day, 3) for i in range(1, 6)], late]
    events = spark.createDataFrame(rows, columns)
    missing = [f for f in jobs.LOG_EVENT_COLUMNS if f not in events.columns]
    events = events.select("*", *[F.lit(None).cast(t).alias(c) for c, t in spark.createDataFrame([], jobs.LOG_EVENTS_DDL).dtypes if c in missing])
    landing = fresh_location(spark, "t_late")
    for i, rows in enumerate([events.where("ts = 1000"), *[events.where(f"log_file = 'd{i}'") for i in range(1, 7)], events.where("ts = 1000")]):
        rows.coalesce(1).write.parquet(f"{landing}/{i}")
    songs = spark.createDataFrame([("Blue", "Ana", "SO1", "AR1")], "title string, artist_name string, song_id string, artist_id string")
    out = lambda: fresh_location(spark, "t_late_out")
    minute = jobs.run_plays_per_minute(spark, landing, out()).orderBy("window_start").first()
    assert (minute.plays, minute.listeners) == (3, 2)
    hour = jobs.run_active_users_hourly(spark, landing, out()).orderBy("hour_start").first()
    assert (hour.active_users, hour.paid_users) == (2, 1)
    assert jobs.run_top_songs_hourly(spark, landing, out()).orderBy("hour_start").first().plays == 3
    assert jobs.run_dedup_events(spark, landing, out()).count() == 7
    assert sorted(r.user_id for r in jobs.run_stream_facts(spark, landing, songs, out()).collect()) == [1, 2]


def test_a_late_event_joins_sessions_over_midnight(spark):
    """Two sessions an hour apart, on both sides of midnight, and six days later the event
    half-way between them.  The rows are made up for the test."""
    half, midnight = jobs.SESSION_GAP_MS, jobs.DAY_MS
    landing = fresh_location(spark, "t_bridge")
    batches = [[(1, midnight - half, "NextSong"), (1, midnight + half, "Home"), (2, midnight + half + 1, "Home"), (2, midnight, "Home")]]
    batches += [[(3, day * jobs.DAY_MS, "Home")] for day in range(2, 7)] + [[(1, midnight, "NextSong"), (None, midnight, "Home"), (1, None, "Home")]]
    for i, rows in enumerate(batches):
        events = spark.createDataFrame(rows, "userId int, ts bigint, page string")
        events.coalesce(1).write.parquet(f"{landing}/{i}")
    got = jobs.run_activity_sessions(spark, landing, fresh_location(spark, "t_bridge_out")).where("user_id < 3")
    got = got.select("user_id", F.date_format("session_start", "dd HH:mm"), F.date_format("session_end", "dd HH:mm"), "events", "plays")
    assert sorted(map(tuple, got.collect())) == [(1, "01 23:30", "02 01:00", 3, 2), (2, "02 00:00", "02 00:30", 1, 0), (2, "02 00:30", "02 01:00", 1, 0)]


def test_late_repeats_are_found_among_rows_of_their_day(spark):
    path = fresh_location(spark, "new-rows")
    write = new_rows_sink(path, F.to_date("at"))

    def batch(*rows):
        return spark.createDataFrame(rows, "at string, name string").withColumn("at", F.col("at").cast("timestamp_ntz"))

    write(batch(("2018-11-01 10:00:00", None), ("2018-11-01 10:00:00", None), (None, "a")), 0)
    write(batch(("2018-11-01 10:00:00", None), ("2018-11-01 10:00:00", "b"), (None, "a")), 1)
    stored = spark.read.parquet(path).select(F.date_format("at", "HH").alias("hour"), "name", "_batch").collect()
    assert sorted(map(str, map(tuple, stored))) == ["('10', 'b', 1)", "('10', None, 0)", "(None, 'a', 0)"]


def _rows_scanned(df):
    """How many rows the file scan of ``df`` puts out."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_repeats_are_sought_only_in_files_with_their_part(spark):
    path, part = fresh_location(spark, "parts"), F.col("log_file")
    write = new_rows_sink(path, part)

    def batch(*rows):
        return spark.createDataFrame(rows, "log_file string, n int").coalesce(1)

    days = [batch(*[(f"day {i}", n) for n in range(10)]) for i in range(4)]
    for i, rows in enumerate([*days, batch(), days[1].union(batch(("day 1", 10), (None, 1))), batch((None, 1), (None, None))]):
        write(rows, i)
    stored = spark.read.parquet(path).groupBy("_batch").count().collect()
    assert sorted(map(tuple, stored)) == [(0, 10), (1, 10), (2, 10), (3, 10), (5, 2), (6, 1)]
    schema = days[0].schema
    assert _rows_scanned(stored_keys(spark, path, schema, schema["log_file"], ["day 2"], before=4)) == 10
    assert _rows_scanned(stored_keys(spark, path, schema, schema["log_file"], ["day 4"], before=4)) == 0


def test_repeated_facts_are_sought_only_in_files_with_their_day(spark):
    path, part = fresh_location(spark, "days"), F.to_date("at").alias("day")
    write = new_rows_sink(path, part)

    def batch(*rows):
        return spark.createDataFrame(rows, "at string, n int").withColumn("at", F.col("at").cast("timestamp_ntz")).coalesce(1)

    days = [batch(*[(f"2018-11-0{i} 10:00:00", n) for n in range(10)]) for i in range(1, 5)]
    # Rows stored without their day are compared, too.
    days[0].write.parquet(f"{path}/_batch=0")
    for i, rows in enumerate([days[1], days[2], days[3], days[0].union(days[1]).union(batch((None, 1))), batch((None, 1), (None, 2))], 1):
        write(rows, i)
    stored = spark.read.parquet(path).groupBy("_batch").count().collect()
    assert sorted(map(tuple, stored)) == [(0, 10), (1, 10), (2, 10), (3, 10), (4, 1), (5, 1)]
    rows = spark.read.schema("at timestamp_ntz, n int, day date, _batch bigint").parquet(path)
    assert rows.where("_batch > 0 and day is distinct from to_date(at)").count() == 0
    schema, day = days[0].schema, rows.schema["day"]
    assert _rows_scanned(stored_keys(spark, path, schema, day, [datetime.date(2018, 11, 3)], before=4)) == 20


def test_late_events_correct_the_level_changes_of_listeners_that_share_a_state(spark, monkeypatch):
    """A late event takes one change back and makes two; others have none or one, too.
    The rows are made up for the test."""
    monkeypatch.setattr(jobs, "LISTENER_GROUPS", 1)
    landing, hour = fresh_location(spark, "t_levels"), 3_600_000
    batches = [[(1, 0, 1, "free"), (1, 9 * hour, 1, "paid"), (2, 0, 1, "free"), (3, 0, 1, "free")]]
    batches += [[(2, 30 * hour, 1, "free"), (3, 30 * hour, 1, "free"), (3, 30 * hour, 2, "paid")]] * 4
    batches += [[(1, 5 * hour, 1, "paid"), (1, 7 * hour, 1, "free"), (1, 8 * hour, 1, "paid"), (2, 1 * hour, 1, "free")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "userId int, ts bigint, itemInSession int, level string").coalesce(1).write.parquet(f"{landing}/{i}")
    got = jobs.run_level_changes(spark, landing, fresh_location(spark, "t_levels_out"))
    got = got.select("user_id", F.date_format("changed_at", "dd HH").alias("at"), "from_level", "to_level")
    want = [(1, "01 05", "free", "paid"), (1, "01 07", "paid", "free"), (1, "01 08", "free", "paid"), (3, "02 06", "free", "paid")]
    assert sorted(map(tuple, got.collect())) == want
