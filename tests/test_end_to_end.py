"""One run from raw inputs to the daily summary, against the pieces it is made of."""

from pyspark.sql import functions as F

from ridestats.operators import daily
from ridestats.plans import jobs, landing
from ridestats.schema import WEATHER_FIELDS
from ridestats.session import read_input
from tests.compare import same_rows


def test_end_to_end_equals_summary_over_landed_inputs(spark, sf001):
    pending = landing.pending_inputs(spark, sf001)
    trip_names = [r.landing_name for r in pending.where(F.col("kind") == "trips").collect()]
    archived = landing.zip_ingest(spark, sf001).where(F.col("source_file").isin(trip_names))
    trips = read_input(spark, sf001, "trip_rows").unionByName(archived)

    weather_names = pending.where(F.col("kind") == "weather").select("landing_name")
    observed = landing.observation_ingest(spark, sf001).withColumn(
        "landing_name",
        F.concat(F.lit("weather_"), "station", F.lit("_"), "period_start", F.lit("_"), "period_end", F.lit(".csv")),
    )
    observed = observed.join(weather_names, "landing_name", "left_semi").select(
        F.col("landing_name").alias("source_file"),
        F.col("_c0").cast("string").alias("_c0"),
        "station",
        "date",
        *[F.col(f).cast("string").alias(f) for f in WEATHER_FIELDS],
    )
    weather = read_input(spark, sf001, "weather_landed").unionByName(observed)

    expected = [tuple(r) for r in daily.daily_summary(trips, weather, "KTQ01").collect()]
    got = [tuple(r) for r in landing.end_to_end_run(spark, sf001).collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
    assert len(got) > daily.daily_summary(
        read_input(spark, sf001, "trip_rows"), read_input(spark, sf001, "weather_landed"), "KTQ01"
    ).count()


def test_jobs_called_one_by_one_hand_over_in_a_work_folder(spark, sf001, scratch):
    landing.land_sources(spark, sf001, f"{scratch}/landed")
    jobs.prepare_trips(spark, sf001, scratch)
    jobs.prepare_weather(spark, sf001, scratch)
    got = [tuple(r) for r in jobs.daily_summary(spark, sf001, folder=scratch).collect()]
    ok, why = same_rows(got, [tuple(r) for r in landing.end_to_end_run(spark, sf001).collect()])
    assert ok, why
