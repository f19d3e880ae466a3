"""Loads of trip files: what they change, what they leave alone, and what a repeat or a crash does."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ridestats.plans import loads, stored
from ridestats.schema import TRIP_COLUMNS

READINGS = "date string, readings bigint, tavg_sum double, tavg_n bigint"


def _trips(spark, rows):
    """Trip rows (source_file, ordinal, start time, duration); the other columns are null."""
    full = [(f, str(k), d, t, t, *[None] * (len(TRIP_COLUMNS) - 5)) for f, k, t, d in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in TRIP_COLUMNS))


def test_refresh_opens_only_the_files_of_its_months(spark, sf001, scratch):
    loads.daily_refresh(spark, sf001, folder=scratch)
    days = loads.StoredDays(spark, scratch)
    may = days.trips_between("2016-05-03", "2016-05-20")
    plan = may._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    opened = {name.split("month=")[1][:7] for name in may.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert opened == {"2016-05"}


def test_new_files_join_a_refresh(spark, scratch):
    days = loads.StoredDays(spark, scratch)
    first = _trips(spark, [("201605-a.csv", 0, "5/1/2016 1:0:0", "10")])
    days.store_new_files(first)
    both = first.union(_trips(spark, [("201605-b.csv", 0, "5/1/2016 1:0:0", "30"), ("201605-b.csv", 0, "5/1/2016 1:0:0", "30")]))
    days.store_new_files(both)
    days.store_new_files(both)
    assert sorted(r.source_file for r in days.trips.read().collect()) == ["201605-a.csv", "201605-b.csv"]


def test_loads_report_and_change_only_their_days(spark, scratch):
    readings = spark.createDataFrame([("2016-05-31", 1, 10.0, 1), ("2016-06-01", 1, None, 0), ("2016-07-01", 1, 5.0, 1)], READINGS)
    may = _trips(spark, [("201605-a.csv", 0, "5/31/2016 1:0:0", "10"), ("201605-a.csv", 1, "5/30/2016 1:0:0", "10")])
    june = _trips(spark, [("201606-a.csv", 0, "5/31/2016 2:0:0", "30"), ("201606-a.csv", 1, "6/1/2016 1:0:0", "n/a"), ("201606-a.csv", 2, "bad", "1")])
    days = loads.StoredDays(spark, scratch)
    for rows, load in ((may, "201605"), (june, "201606"), (may, "201605"), (june, "201606")):
        loads.load_trips(days, rows, readings, load)
    found = days.changes.read().select("batch", "weather_date", "rides_before", "ride_count", "duration_before", "avg_trip_duration")
    assert sorted(map(tuple, found.collect())) == [
        ("201605", "2016-05-31", 0, 1, None, 10.0),
        ("201606", "2016-05-31", 1, 2, 10.0, 20.0),
        ("201606", "2016-06-01", 0, 1, None, None),
    ]
    summary = days.summary.current(stored.SUMMARY_SCHEMA)
    assert sorted(map(tuple, summary.collect())) == [("2016-05-31", 20.0, 10.0, 2), ("2016-06-01", None, None, 1)]


@pytest.mark.parametrize("broken", ["trips", "file_days", "summary", "changes"])
def test_a_load_that_broke_off_is_taken_up(spark, scratch, monkeypatch, broken):
    readings = spark.createDataFrame([("2016-05-31", 1, 10.0, 1)], READINGS)
    rows = _trips(spark, [("201605-a.csv", k, "5/31/2016 1:0:0", "10") for k in range(3)])
    days = loads.StoredDays(spark, scratch)

    def crash(*_):
        raise OSError("made up: the job ends here")

    with monkeypatch.context() as m:
        m.setattr(getattr(days, broken), "commit" if broken == "summary" else "append", crash)
        with pytest.raises(OSError):
            loads.load_trips(days, rows, readings, "201605")
    again = loads.StoredDays(spark, scratch)
    loads.load_trips(again, rows, readings, "201605")
    assert again.trips.read().count() == 3
    assert [tuple(r) for r in again.summary.current(stored.SUMMARY_SCHEMA).collect()] == [("2016-05-31", 10.0, 10.0, 3)]
    assert [(r.rides_before, r.ride_count) for r in again.changes.read().collect()] == [(0, 3)]
