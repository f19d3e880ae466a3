"""Planning jobs over the input tables of one folder, as in ``ridestats.plans.jobs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.functions import weather_day
from ridestats.operators import daily, fleet, planning, report
from ridestats.plans.jobs import STATION
from ridestats.plans.runlog import record
from ridestats.session import TRIP_ROWS, WEATHER_LANDED, WEATHER_STATIONS, read_input, run_folder
from ridestats.sources.tables import TableStore


def nearest_station_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The daily summary with each trip matched to the weather station nearest its start, stored.

    How many trips had no position, and how many no reading at their station, is recorded.
    """
    store = TableStore(spark, run_folder(spark, "nearest_station_summary"))
    totals = planning.trips_by_nearest_station(
        read_input(spark, tables, TRIP_ROWS), read_input(spark, tables, WEATHER_STATIONS)
    )
    matched = planning.with_station_readings(totals, read_input(spark, tables, WEATHER_LANDED))
    matched = store.materialize(matched, "trips_by_station")
    lost = matched.where("readings is null").groupBy(F.isnull("latitude").alias("nowhere")).agg(F.sum("ride_count").alias("n"))
    counts = {r.nowhere: r.n for r in lost.collect()}
    record(
        spark,
        store,
        "nearest_station_summary",
        {"trips_without_position": counts.get(True, 0), "trips_without_reading": counts.get(False, 0)},
    )
    return store.materialize(planning.nearest_station_summary(matched), "nearest_station_summary")


def station_bike_needs(spark: SparkSession, tables: str) -> DataFrame:
    """Per bike station and day: how many bikes must stand there at midnight so that it never runs empty."""
    return planning.station_bike_needs(read_input(spark, tables, TRIP_ROWS))


def bike_relocations(spark: SparkSession, tables: str) -> DataFrame:
    """Every time a bike was moved between two rides: from where, to where, and when it stood still."""
    return fleet.bike_relocations(read_input(spark, tables, TRIP_ROWS))


def bike_drift(spark: SparkSession, tables: str, rides_per_bike: int = 30) -> DataFrame:
    """Per station the share of all bikes that it would hold if riders alone moved them."""
    store = TableStore(spark, run_folder(spark, "bike_drift"))
    return fleet.bike_drift(read_input(spark, tables, TRIP_ROWS), rides_per_bike, store)


def ride_forecast(
    spark: SparkSession, tables: str, station: str = STATION, first_day: str = "2017-01-01"
) -> DataFrame:
    """Rides expected from ``first_day`` on by each day's weather, beside the rides there were.

    The model is learned from the days before and stored.
    """
    store = TableStore(spark, run_folder(spark, "ride_forecast"))
    trips = daily.trip_day_stats(daily.trip_facts(read_input(spark, tables, TRIP_ROWS)))
    trips = store.materialize(trips, "trip_days")
    readings = daily.reading_day_stats(daily.reading_facts(read_input(spark, tables, WEATHER_LANDED), station))
    readings = store.materialize(readings, "reading_days")

    known = report.complete_days(daily.summary_columns(daily.day_join(trips, readings)))
    model = store.materialize(planning.ride_model(known.where(F.col("weather_date") < first_day)), "ride_model")
    # A date that is not written as trip days are belongs to no day, as in the daily summary.
    ahead = readings.where((F.col("date") >= first_day) & (F.col("date") == weather_day("date")) & (F.col("tavg_n") > 0))
    ahead = ahead.select(F.col("date").alias("weather_date"), (F.col("tavg_sum") / F.col("tavg_n")).alias("avg_temperature"))
    return planning.forecast(model, ahead).join(trips.select("weather_date", "ride_count"), "weather_date", "left")
