"""Layout reports over deliberately skewed and unsorted tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from encore.plans import layout
from encore.schemas import Column, TableSpec
from encore.sources.warehouse import Warehouse

BUCKETED = TableSpec("skewed", (Column("k", "bigint"), Column("v", "bigint")), dist_key="k", sort_key="v")
SORTED = TableSpec("unsorted", (Column("k", "bigint"),), sort_key="k")


@pytest.fixture(scope="module")
def wh(spark):
    root = tempfile.mkdtemp(prefix="layout-")
    return Warehouse(spark, "layout_test", root, buckets=4)


def test_skew_and_populated_slices(spark, wh):
    # Keys chosen by their bucket so that three of four buckets hold 10, 10 and 40 rows.
    keys = spark.range(0, 2000).select(F.col("id").alias("k"), F.pmod(F.hash("id"), F.lit(4)).alias("b"))
    picks = []
    for bucket, n in ((0, 10), (1, 10), (2, 40)):
        picks.append(keys.where(F.col("b") == bucket).orderBy("k").limit(n))
    rows = picks[0].unionByName(picks[1]).unionByName(picks[2]).select("k", F.col("k").alias("v"))
    wh.write(rows, BUCKETED)
    skew = layout.table_skew_report(wh, ["skewed"], measure="rows").first()
    assert skew.ratio_skew_across_slices == pytest.approx(3.0)
    assert skew.pct_slices_populated == pytest.approx(75.0)
    storage = layout.table_storage_report(wh, ["skewed"], measure="rows").first()
    assert float(storage.skew) == pytest.approx(4.0)
    assert storage.distkey == "k" and storage.unsorted_rows == 0


def test_unsorted_rows_are_counted(spark, wh):
    folder = f"{wh.location}/unsorted_data"
    spark.createDataFrame([(1,), (2,), (5,), (3,), (4,)], "k bigint").coalesce(1).write.parquet(folder)
    wh.create_table(SORTED)
    spark.sql(f"ALTER TABLE {wh.qualified('unsorted')} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {wh.qualified('unsorted')}")
    row = layout.table_storage_report(wh, ["unsorted"]).first()
    assert row.unsorted_rows == 2 and float(row.pct_unsorted) == pytest.approx(40.0)


def test_describe_layout_reports_keys(spark, wh):
    rows = {r.column_name: r for r in layout.describe_layout(wh, ["skewed"]).collect()}
    assert rows["k"].distkey and rows["v"].sortkey == 1 and rows["k"].sortkey == 0


def test_compression_is_that_of_the_files(spark, wh):
    rows = spark.range(100).select(F.col("id").alias("k"))
    before = spark.conf.get("spark.sql.parquet.compression.codec")
    try:
        for codec, name, flag in (("uncompressed", "plain", "n"), ("gzip", "small", "y")):
            spark.conf.set("spark.sql.parquet.compression.codec", codec)
            wh.write(rows, TableSpec(name, (Column("k", "bigint"),)))
            spark.conf.set("spark.sql.parquet.compression.codec", before)
            assert layout.describe_layout(wh, [name]).first().encoding == codec
            assert layout.table_storage_report(wh, [name]).first().enc == flag
            assert layout.table_skew_report(wh, [name]).first().has_col_encoding == (flag == "y")
        spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
        wh.write(rows, TableSpec("small", (Column("k", "bigint"),)), mode="append")
    finally:
        spark.conf.set("spark.sql.parquet.compression.codec", before)
    assert layout.describe_layout(wh, ["small"]).first().encoding == "gzip+uncompressed"
    wh.write(rows.limit(0), TableSpec("nothing", (Column("k", "bigint"),)))
    assert layout.describe_layout(wh, ["nothing"]).first().encoding is None


def test_fact_and_time_join_without_shuffle(spark, sf0001):
    from encore.operators import star
    from encore.plans import etl
    from encore.plans.star_jobs import staging
    from encore.schemas import SPECS

    events, songs = staging(spark, sf0001)
    wh = etl.fresh_warehouse(spark, "t_bucketed")
    wh.write(star.fact_songplay(events, songs), SPECS["fact_songplay"])
    wh.write(star.dim_time(events), SPECS["dim_time"])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = wh.read("fact_songplay").join(wh.read("dim_time"), "start_time")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == wh.read("fact_songplay").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
