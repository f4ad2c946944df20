"""Erased listeners are gone from every file; the other rows are those of a build without
them."""

import pytest
from pyspark.sql import functions as F

from encore.plans import erasure, etl
from encore.sources import tables
from encore.sources.warehouse import Warehouse
from tests.compare import assert_same


@pytest.fixture(params=["sf0001", "odd"])
def source(request):
    return request.getfixturevalue(request.param)


def _stored(spark, events, songs):
    wh = etl.fresh_warehouse(spark, "t_erasure")
    erasure.store_listening_tables(wh, events, songs)
    return wh


def _listeners(spark, location):
    """The listener ids in all files below a folder, quarantined rows included."""
    ids = set()
    for table, column in (("staging_events", "userId"), ("fact_songplay", "user_id"), ("dim_user", "user_id"), ("dim_user_latest", "user_id"), ("quarantine_star_rows", "row")):
        rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{location}/{table}")
        listener = F.get_json_object("row", "$.user_id") if column == "row" else F.col(column)
        ids |= {r[0] for r in rows.select(listener.cast("bigint")).distinct().collect()}
    return ids - {None}


def test_erasure_equals_a_build_without_the_listeners(spark, source):
    events, songs = tables.staging_events_from_log(tables.log_events(spark, source)), tables.song_catalog(spark, source)
    gone = {r.userId for r in events.where(F.col("page") == erasure.CANCELLED).select("userId").distinct().collect()} - {None}
    wh = _stored(spark, events, songs)
    etl.upsert_dim_user_latest(wh, events)
    assert gone and gone <= _listeners(spark, wh.location)
    numbers = {tuple(r[1:]): r[0] for r in wh.read("fact_songplay").collect()}

    counts = sorted(erasure.erase_cancelled_listeners(wh).collect())
    assert not gone & _listeners(spark, wh.location)
    assert all(numbers[tuple(r[1:])] == r[0] for r in wh.read("fact_songplay").collect())
    assert wh.old_versions() == []

    rest = _stored(spark, events.where(F.col("userId").isNull() | ~F.col("userId").isin(gone)), songs)
    for table in erasure.REPORTED:
        for found in (wh.read(table), spark.table(wh.qualified(table))):
            assert sorted(map(repr, found.drop("songplay_id").collect())) == sorted(map(repr, rest.read(table).drop("songplay_id").collect())), table

    again = sorted(erasure.erase_cancelled_listeners(wh).collect())
    assert [(t, after, after) for t, _, after in counts] == [tuple(r) for r in again]


def test_counts_match_the_reference(spark, source):
    assert_same(erasure.erase_cancelled_listeners_job(spark, source), erasure.ERASE_CANCELLED_LISTENERS_SQL, source)


def test_versions_of_earlier_runs_are_listed_and_not_deleted(spark, sf0001):
    first = _stored(spark, tables.staging_events_from_log(tables.log_events(spark, sf0001)), tables.song_catalog(spark, sf0001))
    folder = first.publications.current().folders["dim_user"][0]
    later = Warehouse(spark, f"{first.database}_later", first.location)
    erasure.erase_cancelled_listeners(later)
    old = later.old_versions()
    assert any(f.endswith(folder) for f in old) and spark.read.parquet(f"{first.location}/{folder}").count() > later.read("dim_user").count()
    assert not [f for f in later.publications.made if any(f.endswith(o.rsplit("/", 1)[-1]) for o in old)]
