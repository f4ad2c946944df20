"""Warehouse writes, the restartable job, incremental loads, exports and merges."""

import pytest
from pyspark.sql import functions as F

from encore.plans import etl
from encore.sources import tables


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_restart_equals_one_run(spark, sf0001):
    lines, files = tables.log_lines(spark, sf0001), tables.song_files(spark, sf0001)
    whole = _counts(etl.run_star_etl(etl.fresh_warehouse(spark, "t_whole"), lines, files))
    wh = etl.fresh_warehouse(spark, "t_resume")
    for stop in (1, 2, 1):
        etl.run_star_etl(wh, lines, files, run_id="r", max_steps=stop)
    assert _counts(etl.run_star_etl(wh, lines, files, run_id="r")) == whole


def test_rejected_or_failed_runs_change_no_table(spark, sf0001):
    wh = etl.fresh_warehouse(spark, "t_atomic")
    lines, files = tables.log_lines(spark, sf0001), tables.song_files(spark, sf0001)
    before = _counts(etl.run_star_etl(wh, lines, files))
    quarantined = wh.read(etl.STAR_QUARANTINE_TABLE).count()
    with pytest.raises(etl.RejectedRows):
        etl.run_star_etl(wh, lines.limit(500), files, strict=True)
    with pytest.raises(Exception, match="stop"):
        etl.run_star_etl(wh, lines.limit(50), files.withColumn("body", F.raise_error(F.lit("stop")).cast("string")))
    assert _counts(wh.row_counts()) == before
    assert _counts(etl.run_star_etl(wh, lines, files)) == before
    assert wh.read(etl.STAR_QUARANTINE_TABLE).count() == quarantined


def test_failed_overwrite_keeps_previous_rows(spark, sf0001):
    from encore.schemas import SPECS

    wh = etl.fresh_warehouse(spark, "t_fail")
    good = spark.createDataFrame([(1, "a", "b", "F", "free")], "user_id bigint, first_name string, last_name string, gender string, level string")
    wh.write(good, SPECS["dim_user"])
    bad = good.withColumn("level", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        wh.write(bad, SPECS["dim_user"])
    assert wh.read("dim_user").count() == 1


def test_reset_is_idempotent(spark, sf0001):
    wh = etl.fresh_warehouse(spark, "t_reset")
    etl.run_star_etl(wh, tables.log_lines(spark, sf0001), tables.song_files(spark, sf0001), max_steps=3)
    once = sorted(map(tuple, etl.reset_star_tables(wh).collect()))
    twice = sorted(map(tuple, etl.reset_star_tables(wh).collect()))
    assert once == twice and all(r[2] == 0 for r in once) and len(once) == 7


def test_incremental_load_ignores_grouping_and_repeats(spark, sf0001):
    lines = tables.log_lines(spark, sf0001)
    single = sorted(map(tuple, etl.offer_log_files(etl.fresh_warehouse(spark, "t_inc1"), lines).collect()))
    wh = etl.fresh_warehouse(spark, "t_inc2")
    etl.offer_log_files(wh, lines.where(F.col("log_file") < "log_data/2018/12"))
    etl.offer_log_files(wh, lines.where(F.col("log_file") < "log_data/2018/11/2018-11-15"))
    final = sorted(map(tuple, etl.offer_log_files(wh, lines).collect()))
    assert final == single
    assert wh.read("staging_events").count() == sum(r[1] for r in single)


def test_export_replaces_only_the_dates_written(spark, sf0001):
    from encore.operators import star
    from encore.session import fresh_location

    events = tables.staging_events_from_log(tables.log_events(spark, sf0001))
    fact = star.fact_songplay(events, tables.song_catalog(spark, sf0001))
    path = fresh_location(spark, "t_export")
    etl.export_fact_by_day(fact, path)
    before = etl.read_fact_export(spark, path)
    one_day = before.select("play_date").orderBy("play_date").first().play_date
    etl.export_fact_by_day(fact.where(F.to_date("start_time") == F.lit(one_day)).limit(1), path)
    after = etl.read_fact_export(spark, path)
    assert after.where(F.col("play_date") == F.lit(one_day)).count() == 1
    assert after.where(F.col("play_date") != F.lit(one_day)).count() == before.where(F.col("play_date") != F.lit(one_day)).count()


def test_user_merge_is_order_independent(spark, sf0001):
    events = tables.log_events(spark, sf0001)
    early, late = events.where(F.col("ts") < 1542000000000), events.where(~(F.col("ts") < 1542000000000) | F.col("ts").isNull())
    wh1, wh2 = etl.fresh_warehouse(spark, "t_up1"), etl.fresh_warehouse(spark, "t_up2")
    etl.upsert_dim_user_latest(wh1, early)
    a = sorted(map(tuple, etl.upsert_dim_user_latest(wh1, late).collect()))
    etl.upsert_dim_user_latest(wh2, late)
    b = sorted(map(tuple, etl.upsert_dim_user_latest(wh2, early).collect()))
    whole = sorted(map(tuple, etl.upsert_dim_user_latest(etl.fresh_warehouse(spark, "t_up3"), events).collect()))
    assert a == b == whole
