import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans import star_queries
from tests.fixtures import golden_events, golden_songs


@pytest.fixture(scope="module")
def golden(spark):
    return golden_events(spark), golden_songs(spark)


def test_golden_row_counts(golden):
    events, songs = golden
    assert star.fact_songplay(events, songs).count() == 4
    assert star.dim_user(events).count() == 3
    assert star.dim_song(songs).count() == 4
    assert star.dim_artist(songs).count() == 4
    assert star.dim_time(events).count() == 5


def test_golden_calendar_parts(golden):
    events, _ = golden
    rows = {r.start_time: r for r in star.dim_time(events).collect()}
    sunday = rows[dt.datetime(2018, 11, 4, 10, 0, 0)]
    assert (sunday.week, sunday.weekday, sunday.hour, sunday.day) == (44, "0", 10, 4)
    new_year = rows[dt.datetime(2018, 12, 31, 0, 0, 0)]
    assert (new_year.week, new_year.year, new_year.weekday) == (1, 2018, "1")


def test_golden_queries(golden):
    events, songs = golden
    fact = star.fact_rows(events, songs)
    q1 = [tuple(r) for r in star_queries.top_artists(fact, star.dim_artist(songs)).collect()]
    assert q1 == [("Ana", "A1", 2), ("Ana feat. Bo", "A1", 2), ("Cy", "A2", 2)]
    q2 = [tuple(r) for r in star_queries.top_songs(fact, star.dim_song(songs), star.dim_artist(songs)).collect()]
    assert q2 == [("Blue", "Cy", 2), ("Blue", "Ana", 1), ("Blue", "Ana feat. Bo", 1), ("Red", "Ana", 1), ("Red", "Ana feat. Bo", 1)]
    q3 = [tuple(r) for r in star_queries.hour_sum_by_level_gender(fact, star.dim_user(events), star.dim_time(events)).collect()]
    assert q3 == [("paid", "F", 44), ("free", "F", 20), ("free", "M", 12)]
    q4 = [tuple(r) for r in star_queries.avg_weekly_plays(fact, star.dim_time(events)).collect()]
    assert q4 == [(1, 1), (2, 1)]
    exact = {r.user_id: r.avg_weekly_plays for r in star_queries.avg_weekly_plays(fact, star.dim_time(events), exact=True).collect()}
    assert exact[1] == 1.5


def test_songplay_ids_dense_and_ordered(spark, sf0001):
    from encore.plans.star_jobs import staging

    events, songs = staging(spark, sf0001)
    fact = star.fact_songplay(events, songs).orderBy("songplay_id").collect()
    assert [r.songplay_id for r in fact] == list(range(len(fact)))
    keys = [tuple(r)[1:] for r in fact]
    assert keys == sorted(keys, key=lambda k: tuple((v is None, v) for v in k))


def test_songplay_ids_continue_from_start(golden):
    events, songs = golden
    ids = sorted(r.songplay_id for r in star.fact_songplay(events, songs, start=100).collect())
    assert ids == [100, 101, 102, 103]


def test_repeated_staging_rows_do_not_change_star_tables(golden):
    events, songs = golden
    doubled_e, doubled_s = events.unionByName(events), songs.unionByName(songs)
    for a, b in [
        (star.fact_songplay(events, songs), star.fact_songplay(doubled_e, doubled_s)),
        (star.dim_user(events), star.dim_user(doubled_e)),
        (star.dim_song(songs), star.dim_song(doubled_s)),
        (star.dim_artist(songs), star.dim_artist(doubled_s)),
        (star.dim_time(events), star.dim_time(doubled_e)),
    ]:
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_star_tables_ignore_session_time_zone(spark, golden):
    events, songs = golden
    before = sorted(map(tuple, star.dim_time(events).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted(map(tuple, star.dim_time(events).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_fact_times_are_in_dim_time(spark, sf0001):
    from encore.plans.star_jobs import staging

    events, songs = staging(spark, sf0001)
    orphans = star.fact_rows(events, songs).join(star.dim_time(events), "start_time", "left_anti")
    assert orphans.count() == 0


def test_not_null_violation_fails_the_fact(spark, golden):
    events, songs = golden
    bad = events.withColumn("sessionId", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="NOT NULL"):
        star.fact_songplay(bad, songs).count()


def test_decimal_rounding_half_away_from_zero(spark):
    from encore.schemas import STAGING_SONGS

    rows = [(1, "A1", 2.5, -2.5, None, "N", "S1", "T", 152.92036, 0)]
    songs = spark.createDataFrame(rows, STAGING_SONGS.struct())
    artist = star.dim_artist(songs).first()
    assert (int(artist.latitude), int(artist.longitude)) == (3, -3)
    assert int(star.dim_song(songs).first().duration) == 153


def test_fact_plan_has_no_cartesian_product_or_python(spark, sf0001):
    from encore.plans.star_jobs import staging

    events, songs = staging(spark, sf0001)
    plan = star.fact_rows(events, songs)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_song_scan_reads_only_needed_columns(spark, sf0001):
    from encore.plans.star_jobs import staging

    events, songs = staging(spark, sf0001)
    plan = star.fact_rows(events, songs)._jdf.queryExecution().executedPlan().toString()
    song_scan = [line for line in plan.split("\n") if "song_catalog" in line and "ReadSchema" in line]
    assert song_scan and all("duration" not in line and "year" not in line for line in song_scan)


def _fact_exchanges(df):
    """The exchanges of whole fact rows that running ``df`` made."""
    df.collect()
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in ran.split("\n") if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]


def test_numbering_shuffles_the_fact_once(golden):
    assert len(_fact_exchanges(star.fact_songplay(*golden))) == 1


def test_enriched_plays_shuffle_the_fact_once(golden):
    events, songs = golden
    plays = star_queries.fact_enriched_plays(star.fact_songplay(events, songs), star.dim_song(songs), star.dim_time(events))
    assert len(_fact_exchanges(plays)) == 1
