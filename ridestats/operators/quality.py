"""Data-quality findings: duplicate readings, unmatched days, gaps and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.functions import numeric, seconds_of_valid, weather_day


def weather_day_conflicts(prepared_weather: DataFrame) -> DataFrame:
    """Station and date texts held by two or more readings, with their tavg range."""
    tavg = numeric("tavg")
    return (
        prepared_weather.groupBy("station", "date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(tavg).alias("min_tavg"),
            F.max(tavg).alias("max_tavg"),
        )
        .where(F.col("readings") >= 2)
    )


def unjoined_trip_days(daily_rides: DataFrame, station_readings: DataFrame) -> DataFrame:
    """Trip days that equal the date text of no reading."""
    dates = station_readings.select(F.col("date").alias("weather_date"))
    return daily_rides.join(dates, "weather_date", "left_anti")


def unmatched_weather_days(daily_rides: DataFrame, station_readings: DataFrame) -> DataFrame:
    """Reading date texts that equal no trip day, with their number of readings."""
    per_date = station_readings.groupBy("date").agg(F.count(F.lit(1)).alias("readings"))
    days = daily_rides.select(F.col("weather_date").alias("date"))
    return per_date.join(days, "date", "left_anti")


def weather_gaps(prepared_weather: DataFrame, stations: DataFrame, first: str, last: str) -> DataFrame:
    """Calendar days from ``first`` to ``last`` for which a station has no valid reading.

    The calendar is generated per station, so its size is the answer's domain
    (stations times days in range), independent of the reading volume.
    """
    calendar = stations.select(
        "station",
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("d"),
    ).select("station", F.date_format("d", "yyyy-MM-dd").alias("day"))
    covered = prepared_weather.select("station", weather_day("date").alias("day")).distinct()
    return calendar.join(covered, ["station", "day"], "left_anti")


def late_trip_rows(prepared_trips: DataFrame) -> DataFrame:
    """Trips whose start month is earlier than the month of the file they landed in."""
    file_month = F.substring("source_file", 1, 6)
    start_month = F.concat(F.substring("weather_date", 1, 4), F.substring("weather_date", 6, 2))
    return prepared_trips.select(
        "source_file", "_c0", "weather_date", file_month.alias("file_month")
    ).where(start_month < F.col("file_month"))


def duration_mismatch(prepared_trips: DataFrame, tolerance: float) -> DataFrame:
    """Prepared trips whose numeric duration differs from stop minus start by more than ``tolerance`` seconds.

    elapsed_seconds is stop minus start as written (negative when the stop
    precedes the start); difference is tripduration minus elapsed_seconds.
    Trips without a numeric duration are not judged.
    """
    elapsed = seconds_of_valid("stoptime") - seconds_of_valid("starttime")
    rows = prepared_trips.select(
        "source_file",
        "_c0",
        "tripduration",
        "starttime",
        "stoptime",
        elapsed.alias("elapsed_seconds"),
        (numeric("tripduration") - elapsed).alias("difference"),
    )
    return rows.where(F.abs(F.col("difference")) > tolerance)
