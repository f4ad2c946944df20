"""Operators checked against brute-force versions on small inputs."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.graph import connected_components, pagerank
from encore.operators.sequence import count_before, with_neighbors
from encore.operators.sets import distinct_rows
from encore.plans import activity, approximate
from encore.sources import tables


def test_with_neighbors_matches_plain_lag_and_lead(spark):
    # One hot key with many rows and uneven times, plus small keys.
    rows = [("hot", int(t), i % 3, f"v{i}") for i, t in enumerate(np.cumsum(np.random.default_rng(1).integers(1, 50, 3000)))]
    rows += [(f"k{j}", j * 7 + i, 0, f"w{i}") for j in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, ts long, item int, val string")
    got = with_neighbors(df, ["key"], ["ts", "item"], ["val"], prev=True, following=True, width=900)
    w = Window.partitionBy("key").orderBy("ts", "item", "val")
    want = df.select("key", "ts", "item", "val", F.lag("val").over(w).alias("prev_val"), F.lead("val").over(w).alias("next_val"))
    cols = ["key", "ts", "item", "val", "prev_val", "next_val"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def test_a_busy_listener_is_spread_over_tasks(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = tables.log_events(spark, sf0001)
        for report in (activity.user_level_history, activity.paid_conversions):
            plan = report(events)._jdf.queryExecution().executedPlan().toString()
            assert re.search(r"hashpartitioning\(userId#\d+, __nb_bucket#\d+L?, ", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_distinct_rows_compare_all_columns(spark):
    nan = float("nan")
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", "b", nan), ("a", "b", nan), ("a", None, None)]
    found = distinct_rows(spark.createDataFrame(rows, "x string, y string, z double"), "x")
    assert sorted(r.x or "" for r in found.collect()) == ["", "a", "a", "a"]


@pytest.mark.parametrize("report", ["duplicate_events", "cut_short_plays", "daily_active_users", "listeners_by_state", "user_agent_breakdown", "session_length_stats"])
def test_reports_do_not_shuffle_whole_events(spark, sf0001, report):
    plan = getattr(activity, report)(tables.log_events(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert keys and not any("firstName" in k for k in keys)


def test_count_before_a_moment(spark):
    day = 86_400_000
    events = [(1, 5), (1, day - 1), (1, day), (1, day + 7), (1, day + 8), (2, 3), (3, 1), (4, -day)]
    moments = [(1, day + 8), (2, 3), (4, 0), (5, 9)]
    found = count_before(spark.createDataFrame(events, "userId int, ts long"), spark.createDataFrame(moments, "userId int, at long"), "n")
    assert sorted(map(tuple, found.collect())) == [(1, 4), (4, 1)]


def _dense_pagerank(ids, edges, d=0.85):
    idx = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = (1 - d) / n + d * (p.T @ r + r[out == 0].sum() / n)
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_dense_power_iteration(spark):
    ids = [f"a{i}" for i in range(30)]
    rng = np.random.default_rng(3)
    edges = [(f"a{s}", f"a{t}", int(rng.integers(1, 5))) for s, t in rng.integers(0, 25, (80, 2)) if s != t]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, weight long").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    got = {r.id: r.rank for r in pagerank(v, e).collect()}
    want = _dense_pagerank(ids, edges)
    assert set(got) == set(ids)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for k in ids:
        assert got[k] == pytest.approx(want[k], rel=1e-8, abs=1e-12)


def test_connected_components_match_union_find(spark):
    memberships = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 4), ("f", 4), ("g", 5), ("c", 6), ("h", 6)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for m, g in memberships:
        by_group.setdefault(g, []).append(m)
    for ms in by_group.values():
        for m in ms[1:]:
            parent[find(m)] = find(ms[0])
    members = {m for m, _ in memberships}
    comps = {}
    for m in members:
        comps.setdefault(find(m), []).append(m)
    want = {m: min(c) for c in comps.values() for m in c}
    df = spark.createDataFrame(memberships, "member string, grp long")
    got = {r.member: r.component for r in connected_components(df).collect()}
    assert got == want


def test_listener_estimates_within_bound(spark, sf001):
    events = tables.log_events(spark, sf001)
    est = {r.artist: (r.listeners_estimate, r.plays) for r in approximate.approx_listeners_per_artist(events).collect()}
    plays = events.where((F.col("page") == "NextSong") & F.col("artist").isNotNull() & F.col("userId").isNotNull())
    exact = {r.artist: (r.n, r.p) for r in plays.groupBy("artist").agg(F.count_distinct("userId").alias("n"), F.count("*").alias("p")).collect()}
    assert set(est) == set(exact)
    for a, (n, p) in exact.items():
        assert est[a][1] == p
        assert est[a][0] >= 1 and abs(est[a][0] - n) <= max(2, 0.05 * n)


def test_quantiles_within_rank_bound(spark, sf001):
    events = tables.log_events(spark, sf001)
    rows = events.where((F.col("page") == "NextSong") & F.col("length").isNotNull())
    got = {r.level: r for r in approximate.approx_play_length_quantiles(events).collect()}
    for level, r in got.items():
        values = np.sort(np.array([x.length for x in rows.where(F.col("level") == level).collect()]))
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = int(np.ceil(q * n))
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= 0.01 * n


def test_heavy_hitters_complete_and_exact(spark, sf001):
    events = tables.log_events(spark, sf001)
    got = {(r.song, r.artist): r.plays_estimate for r in approximate.approx_heavy_hitter_songs(events).collect()}
    plays = events.where((F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull())
    n = plays.count()
    exact = {(r.song, r.artist): r["count"] for r in plays.groupBy("song", "artist").count().collect()}
    assert {k for k, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[k] >= 0.0009 * n and abs(got[k] - exact[k]) <= 0.0001 * n for k in got)


def test_pagerank_needs_few_rounds_when_most_vertices_lead_on(spark):
    ids = [f"a{i}" for i in range(40)]
    edges = [(f"a{i}", f"a{i * k % 38}", 1) for i in range(38) for k in (3, 5, 7, 11, 13) if i != i * k % 38]
    e = spark.createDataFrame(edges, "src string, dst string, weight long").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    got = {r.id: r.rank for r in pagerank(spark.createDataFrame([(i,) for i in ids], "id string"), e, max_iter=100).collect()}
    assert got == pytest.approx(_dense_pagerank(ids, edges), rel=1e-8)
