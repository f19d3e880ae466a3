"""Join strategy, partition independence and the shape of the flagship plan."""

import pytest
from pyspark.sql import functions as F

from ridestats.operators import daily, joins, prepare
from ridestats.plans import jobs
from ridestats.session import read_input


def test_salted_fallback_equals_broadcast(spark):
    # One hot key holding most rows, as a skewed day would.
    big = spark.createDataFrame([(i % 3 if i % 10 else 9, i) for i in range(2000)], "k long, v long")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (9, "d")], "k2 long, w string")
    broadcast = joins.join_by_key(big, small, "k", "k2")
    salted = joins.join_by_key(big, small, "k", "k2", max_rows=1, salt_buckets=7)
    assert sorted(broadcast.collect()) == sorted(salted.collect())
    left = joins.join_by_key(big, small, "k", "k2", how="left", max_rows=1, salt_buckets=5)
    assert left.count() == big.where(F.col("k") == 2).count() + broadcast.count()


def test_summary_does_not_depend_on_partitioning(spark, sf001):
    trips = read_input(spark, sf001, "trip_rows")
    weather = read_input(spark, sf001, "weather_landed")
    base = sorted(daily.daily_summary(trips, weather, "KTQ01").collect())
    spread = sorted(daily.daily_summary(trips.repartition(13), weather.repartition(3), "KTQ01").collect())
    assert len(base) == len(spread)
    for a, b in zip(base, spread):
        assert a.weather_date == b.weather_date and a.ride_count == b.ride_count
        assert abs((a.avg_trip_duration or 0) - (b.avg_trip_duration or 0)) < 1e-9


def test_flagship_plan_prunes_and_stays_in_the_jvm(spark, sf001):
    trips = read_input(spark, sf001, "trip_rows")
    weather = read_input(spark, sf001, "weather_landed")
    plan = daily.daily_summary(trips, weather, "KTQ01")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<source_file:string,_c0:string,tripduration:string,starttime:string,stoptime:string>" in plan
    assert "EqualTo(station,KTQ01)" in plan


def test_trip_weather_pairs_broadcast_the_weather_side(spark, sf001):
    trips = prepare.prepare_trips(read_input(spark, sf001, "trip_rows"))
    readings = prepare.prepare_weather(read_input(spark, sf001, "weather_landed").where(F.col("station") == "KTQ01"))
    pairs = joins.join_by_key(trips, joins.prefixed(readings), "weather_date", "wx_date")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_trip_landing_name_is_null_without_a_shard(spark):
    from ridestats.functions import trip_landing_name

    df = spark.createDataFrame([("2016-05-01", 3), ("2016-05-01", None), (None, 1)], "s string, k int")
    got = [r[0] for r in df.select(trip_landing_name("s", "k")).collect()]
    assert got == ["201605-bikeshare-tripdata-0003.csv", None, None]


@pytest.mark.parametrize("station", ["KTQ01", "NO_SUCH_STATION"])
def test_trips_and_pairs_are_counted_while_written(spark, sf001, caplog, station):
    caplog.set_level("INFO", "ridestats")
    pairs = jobs.trips_with_weather(spark, sf001, station)
    trips = prepare.prepare_trips(read_input(spark, sf001, "trip_rows")).count()
    assert f"trips={trips}," in caplog.text and caplog.text.rstrip().endswith(f"joined_rows={pairs.count()}")
