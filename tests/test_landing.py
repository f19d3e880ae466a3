"""Pending inputs and landing: only missing inputs are landed, and only once."""

import os

from pyspark.sql import functions as F
from ridestats.plans import landing


def test_land_sources_outcomes_and_rerun(spark, sf001, scratch):
    target = os.path.join(scratch, "landed")
    first = {r.landing_name: (r.kind, r.outcome, r.rows_landed) for r in landing.land_sources(spark, sf001, target).collect()}
    pending = {r.landing_name for r in landing.pending_inputs(spark, sf001).collect()}
    assert set(first) == pending
    audit = {r.archive_name: r.outcome for r in landing.archive_audit(spark, sf001).collect()}
    for name, (kind, outcome, rows) in first.items():
        if kind == "trips":
            archive = name[:-4] + ".zip"
            expected = "missing" if archive not in audit else ("landed" if audit[archive] == "ok" else "failed")
            assert outcome == expected, name
        assert (rows > 0) <= (outcome == "landed")
    landed_files = {n for n in os.listdir(target) if not n.startswith(("_", "."))}
    assert landed_files == {n for n, v in first.items() if v[1] == "landed"}
    second = {r.landing_name: (r.kind, r.outcome, r.rows_landed) for r in landing.land_sources(spark, sf001, target).collect()}
    assert second == {n: v for n, v in first.items() if v[1] != "landed"}
    assert {n for n in os.listdir(target) if not n.startswith(("_", "."))} == landed_files


def test_landed_weather_matches_observations(spark, sf001, scratch):
    target = os.path.join(scratch, "landed")
    outcomes = landing.land_sources(spark, sf001, target)
    weather = outcomes.where((F.col("kind") == "weather") & (F.col("outcome") == "landed")).collect()
    observations = landing.observation_ingest(spark, sf001)
    for row in weather:
        station, start, end = row.landing_name[len("weather_") : -len(".csv")].split("_")
        n = observations.where(
            (F.col("station") == station) & (F.col("period_start") == start) & (F.col("period_end") == end)
        ).count()
        assert n == row.rows_landed
