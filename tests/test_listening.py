"""Concurrent listeners and the upgrade funnel: literal rows, and plain SQL over whole
tables."""

import datetime as dt
import re

import pytest

from encore.plans import listening, similarity
from encore.sources import tables
from tests.compare import assert_same

DAY = 86_400_000
PLAYS = "userId int, ts bigint, length double, page string"
EVENTS = "userId int, ts bigint, itemInSession int, level string, page string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_peaks_and_funnel_equal_plain_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same(listening.peak_concurrent_listeners_job(spark, source), listening.PEAK_CONCURRENT_LISTENERS_SQL, source)
    assert_same(listening.upgrade_funnel_job(spark, source), listening.UPGRADE_FUNNEL_SQL, source)


def test_overlapping_plays_and_plays_across_midnight(spark):
    rows = [
        (1, DAY - 10_000, 20.0), (1, DAY - 10_000, 20.0), (1, DAY - 5_000, 20.0),  # one listener, until 15 s past midnight
        (2, DAY - 2_000, 1.0), (2, DAY - 1_000, 5.0),  # one play follows the other without a gap
        (3, DAY - 1_000, 1.0), (4, DAY + 4_000, 0.0005), (5, DAY + 4_000, 1.0), (None, DAY, 9.0), (6, DAY, None), (7, DAY, float("nan")), (8, DAY, float("inf")),
        (9, 3 * DAY, 7300.0),
    ]
    events = spark.createDataFrame([(*r, "NextSong") for r in rows], PLAYS)
    found = {r.day.day: (r.peak_listeners, r.peak_at) for r in listening.peak_concurrent_listeners(events).collect()}
    start = dt.datetime(1970, 1, 1)
    assert found == {1: (3, start + dt.timedelta(milliseconds=DAY - 1_000)), 2: (2, start + dt.timedelta(days=1)), 4: (1, start + dt.timedelta(days=3))}
    assert listening.peak_concurrent_listeners(events.limit(0)).count() == 0


def test_funnel_steps_follow_each_other(spark):
    steps = [("free", "Home"), ("free", "Upgrade"), ("free", "Submit Upgrade"), ("paid", "Home")]
    rows = [(1, i, 0, *s) for i, s in enumerate(steps)] * 2  # all steps, repeated rows
    rows += [(2, 5, 0, *s) for s in steps]  # all at one moment: only the first counts
    rows += [(3, 5, i, *s) for i, s in enumerate(steps)]  # one moment, ordered within the session
    rows += [(4, 9 - i, 0, *s) for i, s in enumerate(steps)]  # the wrong way round, but a free event comes before the upgrade
    rows += [(5, 1, 0, "free", "Upgrade"), (5, 2, 0, "free", "Upgrade"), (6, 1, 0, "paid", "Home"), (None, 1, 0, "free", "Home")]
    found = listening.upgrade_funnel(spark.createDataFrame(rows, EVENTS)).orderBy("step").collect()
    assert [tuple(r) for r in found] == [(1, "free", 5, 1.0), (2, "upgrade", 4, 0.8), (3, "submit", 2, 0.4), (4, "paid", 2, 0.4)]
    empty = listening.upgrade_funnel(spark.createDataFrame([], EVENTS)).orderBy("step").collect()
    assert [(r.listeners, r.share) for r in empty] == [(0, None)] * 4


@pytest.mark.parametrize("pair_limit", [500, 12, 1])
def test_similar_artists_equal_plain_sql(spark, sf0001, pair_limit):
    found = similarity.similar_artists(tables.log_events(spark, sf0001), pair_limit=pair_limit)
    assert_same(found, similarity.SIMILAR_ARTISTS_SQL, sf0001)


def test_a_huge_session_does_not_make_all_its_pairs(spark):
    """3,000 artists in one session, two of them also in another one."""
    rows = [(1, "s", f"a{i:04}") for i in range(3000)] + [(2, "s", "a0007"), (2, "s", "a2900"), (3, "s", "alone"), (None, "s", "a0001")]
    events = spark.createDataFrame([(*r, "NextSong") for r in rows], "userId int, sessionId string, artist string, page string")
    found = {}
    for r in similarity.similar_artists(events).orderBy("artist", "rank").collect():
        found.setdefault(r.artist, []).append((r.similar_artist, r.shared_sessions, r.similarity))
    others = [f"a{i:04}" for i in range(13) if i != 7]
    assert len(found) == 3000 and "alone" not in found
    assert found["a0500"] == [(a, 1, 1.0) for a in others[:10]]
    assert found["a0003"] == [(a, 1, 1.0) for a in others if a != "a0003"][:10]
    assert found["a0007"] == [("a2900", 2, 1.0)] + [(a, 1, 0.5) for a in others[:9]]


def test_similar_artists_exchange_no_pairs(spark):
    rows = [(user, "1", artist, "NextSong") for user, artists in ((1, "abc"), (2, "bcd"), (3, "ab")) for artist in artists]
    found = similarity.similar_artists(spark.createDataFrame(rows, "userId int, sessionId string, artist string, page string"), k=1)
    assert sorted((r.artist, r.similar_artist, r.shared_sessions) for r in found.collect()) == [("a", "b", 2), ("b", "a", 2), ("c", "b", 2), ("d", "c", 1)]
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert not re.search(r"Exchange hashpartitioning\((\w+#\d+, )+other#", ran)
