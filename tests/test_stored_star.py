"""Reports from stored tables, deliveries in any order, and jobs stopped between any
two writes."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from encore.plans import etl, stored_star
from encore.schemas import ALL_TABLES
from encore.session import fresh_location
from encore.sources import tables
from encore.sources.publications import Publications
from encore.sources.warehouse import Warehouse
from tests.compare import assert_same

ALL = [s.name for s in ALL_TABLES] + [etl.STAR_QUARANTINE_TABLE, etl.LOG_QUARANTINE_TABLE, etl.SONG_QUARANTINE_TABLE]


def _rows(stored, table):
    rows = stored.read(table)
    return sorted(map(repr, rows.drop("songplay_id").collect()))


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return tables.log_lines(spark, sf0001), tables.song_files(spark, sf0001)


@pytest.fixture(scope="module")
def whole(spark, raw):
    """The tables of one full run, in ``<root>/music``."""
    root = fresh_location(spark, "t_stored")
    wh = Warehouse(spark, "t_stored_music", f"{root}/music")
    etl.run_star_etl(wh, *raw)
    return root


READER = """
import sys
from encore.plans.stored_star import report_from_stored_star
from encore.session import build_session
spark = build_session("local[2]")
for row in report_from_stored_star(spark, "music", sys.argv[1]).collect():
    print("ROW", repr(tuple(row)))
"""


def test_another_process_reports_by_database_name(spark, whole, sf0001):
    found = stored_star.report_from_stored_star(spark, "music", whole)
    assert_same(found, stored_star.REPORT_FROM_STORED_STAR_SQL, sf0001)
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(sys.path), PYTHONIOENCODING="utf-8")
    out = subprocess.run([sys.executable, "-c", READER, whole], capture_output=True, text=True, encoding="utf-8", env=env, timeout=300)
    assert sorted(line[4:] for line in out.stdout.splitlines() if line.startswith("ROW ")) == sorted(repr(tuple(r)) for r in found.collect()), out.stderr[-2000:]


def test_a_missing_table_is_named(spark):
    with pytest.raises(LookupError, match="fact_songplay"):
        stored_star.report_from_stored_star(spark, "nowhere", fresh_location(spark, "t_missing"))


def test_deliveries_in_any_order_give_the_tables_of_one_run(spark, raw, whole, monkeypatch):
    monkeypatch.setattr(stored_star, "MOST_FOLDERS", 2)
    lines, files = raw
    stored = Publications(spark, fresh_location(spark, "t_refresh"))
    first = F.col("log_file") < "log_data/2018/11/2018-11-25"
    some = F.pmod(F.xxhash64("path"), F.lit(2)) == 0
    stored_star.refresh_star(stored, lines.where(~first), files.where(some))
    numbers = {tuple(r[1:]): r[0] for r in stored.read("fact_songplay").collect()}
    stored_star.refresh_star(stored, lines.where(~first), files)
    stored_star.refresh_star(stored, lines, files.where(some))
    full = Publications(spark, f"{whole}/music")
    for table in ALL:
        assert _rows(stored, table) == _rows(full, table), table
    now = {tuple(r[1:]): r[0] for r in stored.read("fact_songplay").collect()}
    assert sorted(now.values()) == list(range(len(now))) and len(now) > len(numbers) > 0
    assert all(now[row] == n for row, n in numbers.items())


def test_a_delivery_after_a_full_run_adds_nothing_twice(spark, raw):
    wh = etl.fresh_warehouse(spark, "t_run_then_refresh")
    lines, files = raw
    etl.run_star_etl(wh, lines.where(F.col("log_file") < "log_data/2018/11/2018-11-15"), files)
    before = wh.publications.read("fact_songplay").count()
    stored_star.refresh_star(wh.publications, lines.where(F.col("log_file") < "log_data/2018/11/2018-11-15"), files)
    assert wh.read("fact_songplay").count() == before
    wh.follow()
    assert spark.table(wh.qualified("fact_songplay")).count() == before


@pytest.mark.parametrize("job", ["run", "append", "refresh"])
def test_a_stop_before_any_write_is_mended_by_the_next_call(spark, raw, monkeypatch, job):
    """Stops at several places in turn, each followed by a new warehouse object, as a new
    process would have; the result is that of one uninterrupted call."""
    lines, files = raw[0].limit(300), raw[1].limit(60)
    location = fresh_location(spark, "t_stops")
    done, allowed = [0], [0]

    def stoppable(write):
        def run(self, *args, **kwargs):
            done[0] += 1
            if done[0] > allowed[0]:
                raise InterruptedError
            return write(self, *args, **kwargs)

        return run

    def call(n):
        wh = Warehouse(spark, f"t_stops_{job}_{n}", location)
        if job == "refresh":
            stored_star.refresh_star(wh.publications, lines, files)
        else:
            etl.run_star_etl(wh, lines, files, run_id=job, mode="append" if job == "append" else "overwrite")
        return {s.name: wh.read(s.name).count() for s in ALL_TABLES}

    with monkeypatch.context() as patch:
        for name in ("write", "publish"):
            patch.setattr(Publications, name, stoppable(getattr(Publications, name)))
        for n in (3, 10):
            done[0], allowed[0] = 0, n if job == "refresh" else n // 3
            with pytest.raises(InterruptedError):
                call(n)
            assert not Publications(spark, location).current().folders
    stopped, again = call(98), call(99)
    wh = etl.fresh_warehouse(spark, "t_stops_once")
    etl.run_star_etl(wh, lines, files)
    assert stopped == again == {s.name: wh.read(s.name).count() for s in ALL_TABLES}


def test_a_write_that_breaks_a_rule_keeps_the_old_rows(spark):
    wh = etl.fresh_warehouse(spark, "t_rules")
    columns = "user_id bigint, first_name string, last_name string, gender string, level string"
    wh.write(spark.createDataFrame([(1, "a", "b", "F", "free")], columns), "dim_user")
    for row, widths in (((1, "a", "b", "F", None), False), ((1, "a", "b", "FF", "free"), True)):
        with pytest.raises(Exception, match="constraint violated"):
            wh.write(spark.createDataFrame([row], columns), "dim_user", widths=widths)
    assert wh.read("dim_user").count() == 1
