"""Stored tables: appends accumulate, refreshes and upserts are idempotent."""

import os

from pyspark.sql import functions as F

from ridestats.operators import prepare
from ridestats.plans import stored
from ridestats.session import read_input
from ridestats.sources.tables import TableStore


def test_append_twice_doubles(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    stored.append_prepared_trips(spark, sf001, store, "prepared_trips")
    once = store.scan("prepared_trips").count()
    stored.append_prepared_trips(spark, sf001, store, "prepared_trips")
    assert store.scan("prepared_trips").count() == 2 * once


def test_scan_without_schema_in_both_formats(spark, sf001, scratch):
    for fmt in ("parquet", "json"):
        store = TableStore(spark, os.path.join(scratch, fmt), fmt=fmt)
        stored.store_prepared_weather(spark, sf001, store, "prepared_weather")
        back = TableStore(spark, store.root, fmt=fmt).scan("prepared_weather")
        expected = prepare.prepare_weather(read_input(spark, sf001, "weather_landed"))
        assert sorted(back.columns) == sorted(expected.columns)
        assert all(t == "string" for _, t in back.dtypes)
        assert back.select(*expected.columns).exceptAll(expected).count() == 0
        assert expected.exceptAll(back.select(*expected.columns)).count() == 0


def test_weather_upsert_rerun_changes_nothing(spark, sf001, scratch):
    first = sorted(stored.weather_upsert(spark, sf001, folder=scratch).collect())
    second = sorted(stored.weather_upsert(spark, sf001, folder=scratch).collect())
    assert first == second
    keys = [(r.station, r.day) for r in first]
    assert len(keys) == len(set(keys))
