"""Hot keys: a third of all rows copies of one key, most trips at one station.

All rows are made up for the test.
"""

from pyspark.sql import functions as F

from ridestats.operators import daily, prepare
from ridestats.schema import TRIP_COLUMNS


def _trip(file, ordinal, day, duration, station):
    row = dict.fromkeys(TRIP_COLUMNS)
    row.update(
        source_file=file,
        _c0=str(ordinal),
        tripduration=str(duration),
        starttime=f"5/{day}/2016 08:00:00",
        stoptime=f"5/{day}/2016 08:10:00",
        start_station_id=station,
    )
    return tuple(row[c] for c in TRIP_COLUMNS)


def _trips(spark):
    rows = [_trip("201605-a.csv", i, 1 + i % 5, 100 + i, "414" if i % 4 else str(i)) for i in range(600)]
    hot = rows[0]
    rows += [hot] * 300
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRIP_COLUMNS)).repartition(7)


def test_copies_of_one_key_count_once(spark):
    trips = _trips(spark)
    weather = spark.createDataFrame(
        [("w.csv", str(d), "S", f"2016-05-0{d}", "10.0") for d in range(1, 6)],
        "source_file string, _c0 string, station string, date string, tavg string",
    )
    summary = {r.weather_date: r for r in daily.daily_summary(trips, weather, "S").collect()}
    assert sum(r.ride_count for r in summary.values()) == 600
    first_day = [100 + i for i in range(600) if i % 5 == 0]
    assert summary["2016-05-01"].avg_trip_duration == sum(first_day) / len(first_day)
    assert prepare.prepare_trips(trips).count() == 600


def test_hot_station_is_combined_before_the_shuffle(spark):
    trips = _trips(spark)
    facts = daily.trip_facts(trips, "start_station_id")
    per_station = facts.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("n"))
    assert {r.start_station_id: r.n for r in per_station.collect()}["414"] == 450
    plan = per_station._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "SortAggregate" not in plan


def test_rows_without_copies_are_not_shuffled(spark):
    trips = _trips(spark)
    single = trips.where("_c0 != '0'")
    assert prepare.drop_copies(trips).count() == 600
    assert prepare.drop_copies(single).count() == 599
    # The rows were dealt out before; dropping copies adds no further exchange and no aggregation.
    plan = prepare.drop_copies(single)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Aggregate" not in plan


def test_copies_go_also_if_too_many_keys_repeat(spark, monkeypatch):
    monkeypatch.setattr(prepare, "REPEATED_KEYS", 5)
    trips = _trips(spark)
    assert prepare.drop_copies(trips.union(trips)).count() == 600


def test_copies_are_found_before_rows_are_validated(spark, monkeypatch):
    columns = ", ".join(f"{c} string" for c in ("source_file", "_c0", "starttime", "stoptime"))
    good, bad = ("a.csv", "0", "1/2/2016 10:00:00", "1/2/2016 10:05:00"), ("a.csv", "1", "13/2/2016 10:00:00", "1/2/2016 10:05:00")
    rows = spark.createDataFrame([good, good, bad, bad, ("b.csv", *good[1:])], columns)
    searched = []
    find = prepare.drop_copies
    monkeypatch.setattr(prepare, "drop_copies", lambda found: searched.append(found) or find(found))
    trips = prepare.prepare_trips(rows).select(*rows.columns).collect()
    assert sorted(map(tuple, trips)) == [good, ("b.csv", *good[1:])]
    assert searched == [rows]
