"""Audits: join losses, per-file landing counts, emptiness and a repeatable preview."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats.functions import is_trip_time, is_weather_date

log = logging.getLogger(__name__)


def join_counts(trip_days: DataFrame, reading_days: DataFrame) -> DataFrame:
    """One row of day-join counts from per-day trip and reading tables.

    trips and readings are the inputs, joined_rows the trip-reading pairs,
    unjoined_trips the trips of days without a reading and unjoined_readings
    the readings whose date text is no trip day. Both inputs hold one row per
    day, so the full outer join here is small whatever the trip volume.
    """
    t = trip_days.select("weather_date", "ride_count")
    r = reading_days.select("date", "readings")
    return outer_join_counts(t.join(r, t["weather_date"] == r["date"], "full_outer"))


def outer_join_counts(days: DataFrame) -> DataFrame:
    """The day-join counts of a full outer join of per-day trips and readings."""
    rides = F.coalesce(F.col("ride_count"), F.lit(0))
    reads = F.coalesce(F.col("readings"), F.lit(0))

    def total(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("bigint")

    return days.agg(
        total(rides).alias("trips"),
        total(reads).alias("readings"),
        total(rides * reads).alias("joined_rows"),
        total(F.when(F.col("date").isNull(), rides)).alias("unjoined_trips"),
        total(F.when(F.col("weather_date").isNull(), reads)).alias("unjoined_readings"),
    )


def landing_counts(rows: DataFrame, valid, source: str) -> DataFrame:
    """Per landed file: rows with repeats, distinct ordinals, and distinct valid ordinals.

    Rows are first combined per (file, ordinal), which spreads even a file
    holding a third of all rows evenly over the shuffle, then per file.
    """
    per_key = rows.groupBy("source_file", "_c0").agg(
        F.count(F.lit(1)).alias("copies"), F.max(valid.cast("int")).alias("valid")
    )
    return per_key.groupBy("source_file").agg(
        F.lit(source).alias("source"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("valid").cast("bigint").alias("valid_rows"),
    ).select("source", "source_file", "rows", "distinct_rows", "valid_rows")


def landing_audit(trip_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """Landing counts of every trip and weather file."""
    trips = landing_counts(
        trip_rows, is_trip_time("starttime") & is_trip_time("stoptime"), "trips"
    )
    weather = landing_counts(weather_rows, is_weather_date("date"), "weather")
    return trips.unionByName(weather)


def preview(prepared_trips: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` prepared trips by file, then ordinal read as a whole number."""
    ordered = prepared_trips.orderBy(
        F.col("source_file").asc_nulls_last(),
        F.col("_c0").try_cast("decimal(38,0)").asc_nulls_last(),
        F.col("_c0").asc_nulls_last(),
    )
    return ordered.limit(n).select(
        "source_file", "_c0", "tripduration", "starttime", "stoptime", "weather_date"
    )
