"""The hourly forecast on made-up plays with a known rhythm, and its error on real ones."""

import pytest
from pyspark.sql import functions as F

from encore.plans import forecast
from encore.session import fresh_location
from encore.sources import tables

DAY = 24 * forecast.HOUR_MS


def _plays(spark, days, plays):
    """``plays`` (a column of ``hour``) events in each hour of so many days, all different."""
    hours = spark.range(days * 24).select(F.col("id").alias("hour"))
    each = hours.select("hour", F.explode(F.sequence(F.lit(1), plays.cast("int"))).alias("n"))
    return each.select(F.lit("NextSong").alias("page"), (F.col("hour") * forecast.HOUR_MS + F.col("n")).alias("ts"), F.lit(None).cast("int").alias("userId"))


def _run(spark, events):
    return forecast.forecast_hourly_plays(events, fresh_location(spark, "t_model")).orderBy("hour_start").collect()


def test_a_steady_rhythm_is_forecast_exactly(spark):
    rhythm = F.when(F.col("hour") % 24 < 12, 2).otherwise(5)
    events = _plays(spark, 30, rhythm)
    rows = _run(spark, events.unionByName(events))
    assert len(rows) == 168 and rows[0].hour_start.isoformat() == "1970-01-23T00:00:00"
    assert all(r.plays == (2 if r.hour_start.hour < 12 else 5) == pytest.approx(r.forecast) for r in rows)


def test_the_forecast_ignores_the_test_week(spark):
    steady = _plays(spark, 22, F.lit(3))
    last = spark.createDataFrame([("NextSong", 29 * DAY, None), ("NextSong", None, 1), ("Home", 40 * DAY, 1)], "page string, ts bigint, userId int")
    rows = _run(spark, steady.unionByName(last))
    assert len(rows) == 168 and {r.plays for r in rows} == {0} and all(r.forecast == pytest.approx(3) for r in rows)


def test_weekdays_not_seen_yet_and_no_history(spark):
    rows = _run(spark, _plays(spark, 10, F.lit(4)))
    assert len(rows) == 168 and all(r.forecast == pytest.approx(4) for r in rows)
    assert _run(spark, _plays(spark, 8, F.lit(1))) == _run(spark, _plays(spark, 1, F.lit(1)).limit(0)) == []


def test_a_stored_model_forecasts_any_later_week(spark):
    hourly = _plays(spark, 28, F.lit(1) + F.col("hour") % 168).groupBy(F.floor(F.col("ts") / forecast.HOUR_MS).alias("hour")).agg(F.count("*").alias("plays"))
    model = forecast.train(hourly, 0, 28 * 24)
    one, other = ({r.hour: r.forecast for r in forecast.forecast(model, 28 * 24, start).collect()} for start in (28 * 24, 33 * 24 + 5))
    assert len(other) == 168 and all(other[h] == one[h] for h in one.keys() & other.keys()) and len(one.keys() & other.keys()) == 43


def test_error_against_the_average(spark, data_root):
    events = tables.log_events(spark, f"{data_root}/sf0.1")
    rows = _run(spark, events)
    start = int(rows[0].hour_start.timestamp() // 86400) * 24
    past = forecast.hourly_plays(events).where(F.col("hour") < start)
    low, plays = past.agg(F.min("hour"), F.sum("plays")).first()
    average = plays / (start - low // 24 * 24)
    assert len(rows) == 168 and sum(r.plays for r in rows) >= 10_000
    assert sum(abs(r.forecast - r.plays) for r in rows) <= 0.9 * sum(abs(average - r.plays) for r in rows)
