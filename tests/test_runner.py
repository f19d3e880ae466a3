"""The command-line runner: job discovery, parameters and output."""

import os

from ridestats.__main__ import available_jobs, main


def test_runner_lists_every_job_with_defaults_only():
    names = set(available_jobs())
    assert {"daily_summary", "daily_report", "land_sources", "streaming_trip_ingest", "hourly_rides"} <= names
    assert "append_prepared_trips" not in names and "store_prepared_weather" not in names


def test_runner_writes_a_result(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_start_stations", sf001, "--param", "k=3", "--out", out, "--format", "csv"]) == 0
    rows = spark.read.option("header", "true").csv(out).collect()
    assert [r.rank for r in rows] == ["1", "2", "3"]
