"""Daily aggregates of trips and readings, and the day join between them.

Each side is reduced to one row per day before the sides meet: trips to
(ride count, duration sum, numeric duration count), readings of one station
to (readings, temperature sum and count, precipitation sum and count). The
join then pairs two tables of a few hundred rows per year instead of
multiplying trips by duplicate readings, and the means equal those taken over
the joined rows. Sums and counts are kept apart so that days can be rolled up
to months exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.functions import is_trip_time, is_weather_date, numeric, start_day_of_valid
from ridestats.functions.text import WHITE_SPACE

SUMMARY_COLUMNS = ["weather_date", "avg_trip_duration", "avg_temperature", "ride_count"]


def _mean(total: str, n: str):
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def trip_facts(trip_rows: DataFrame, *extra: str, duration: bool = True) -> DataFrame:
    """One narrow row per valid trip: key, start day, numeric duration (unless left out) and ``extra`` columns.

    Validity is checked before the copies are dropped, so the shuffle carries
    only valid trips and only the columns the aggregates read.
    """
    valid = trip_rows.where(is_trip_time("starttime") & is_trip_time("stoptime"))
    facts = valid.select(
        "source_file",
        "_c0",
        start_day_of_valid("starttime").alias("weather_date"),
        *([numeric("tripduration").alias("duration")] if duration else []),
        *extra,
    )
    return facts.distinct()


def prepared_trip_facts(prepared_trips: DataFrame, *extra: str) -> DataFrame:
    """Narrow facts of already prepared trips (valid, one row per key, with weather_date).

    No check or de-duplication is repeated, so no shuffle happens here.
    """
    return prepared_trips.select(
        "source_file", "_c0", "weather_date", numeric("tripduration").alias("duration"), *extra
    )


def trip_day_stats(facts: DataFrame, *by: str) -> DataFrame:
    """Per day (and ``by`` columns): ride_count, duration sum and numeric duration count."""
    return facts.groupBy("weather_date", *by).agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.sum("duration").alias("duration_sum"),
        F.count("duration").alias("duration_n"),
    )


# Reading columns averaged per day when the weather rows hold them.
MEASURES = ("tavg", "prcp")


def reading_facts(weather_rows: DataFrame, station: str | None, measures=MEASURES) -> DataFrame:
    """One row per valid reading (of ``station`` unless None) with its measures as numbers.

    Only the measures present in ``weather_rows`` are read, as ``<name>_num``.
    """
    rows = weather_rows if station is None else weather_rows.where(F.col("station") == station)
    valid = rows.where(is_weather_date("date"))
    present = [m for m in measures if m in weather_rows.columns]
    return valid.select(
        "source_file", "_c0", "station", "date", *[numeric(m).alias(f"{m}_num") for m in present]
    ).distinct()


def reading_day_stats(readings: DataFrame, *by: str) -> DataFrame:
    """Per date text (and ``by``): readings, and the sum and count of each measure."""
    sums = []
    for m in MEASURES:
        if f"{m}_num" in readings.columns:
            sums += [F.sum(f"{m}_num").alias(f"{m}_sum"), F.count(f"{m}_num").alias(f"{m}_n")]
    return readings.groupBy(*by, "date").agg(F.count(F.lit(1)).alias("readings"), *sums)


def day_join(trip_days: DataFrame, reading_days: DataFrame) -> DataFrame:
    """Days present on both sides; the reading date text must equal the trip day."""
    return trip_days.join(reading_days, trip_days["weather_date"] == reading_days["date"], "inner")


def summary_columns(joined: DataFrame, *keep: str) -> DataFrame:
    return joined.select(
        *keep,
        "weather_date",
        _mean("duration_sum", "duration_n").alias("avg_trip_duration"),
        _mean("tavg_sum", "tavg_n").alias("avg_temperature"),
        "ride_count",
    )


def daily_summary(trip_rows: DataFrame, weather_rows: DataFrame, station: str) -> DataFrame:
    """Per day with trips and a reading of ``station``: mean duration, mean temperature, rides."""
    trips = trip_day_stats(trip_facts(trip_rows))
    readings = reading_day_stats(reading_facts(weather_rows, station))
    return summary_columns(day_join(trips, readings))


def daily_rides(trip_rows: DataFrame) -> DataFrame:
    """Trips per start day, with or without weather."""
    return trip_facts(trip_rows, duration=False).groupBy("weather_date").agg(F.count(F.lit(1)).alias("ride_count"))


def trip_only_duration(trip_rows: DataFrame) -> DataFrame:
    """Mean numeric duration per start day from trips alone."""
    stats = trip_day_stats(trip_facts(trip_rows))
    return stats.select("weather_date", _mean("duration_sum", "duration_n").alias("avg_trip_duration"))


def mean_daily_rides(daily: DataFrame) -> DataFrame:
    """One row: days with a trip and the mean ride count over them."""
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        (F.sum("ride_count") / F.count(F.lit(1))).alias("mean_daily_rides"),
    )


def station_daily_summary(trip_rows: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """The daily summary against every station at once, one series per station."""
    trips = trip_day_stats(trip_facts(trip_rows))
    readings = reading_day_stats(reading_facts(weather_rows, None), "station")
    return summary_columns(day_join(trips, readings), "station")


def summary_by_user_type(trip_rows: DataFrame, weather_rows: DataFrame, station: str) -> DataFrame:
    """The daily summary split by rider type, spelling normalised (trimmed, lower case).

    Empty or null rider types form the null group; the temperature is the day's.
    """
    facts = trip_facts(trip_rows, "usertype")
    kind = F.lower(F.regexp_replace("usertype", rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", ""))
    facts = facts.withColumn("user_type", F.when(kind != "", kind)).drop("usertype")
    trips = trip_day_stats(facts, "user_type")
    readings = reading_day_stats(reading_facts(weather_rows, station))
    joined = day_join(trips, readings)
    return joined.select(
        "weather_date",
        "user_type",
        "ride_count",
        _mean("duration_sum", "duration_n").alias("avg_trip_duration"),
        _mean("tavg_sum", "tavg_n").alias("avg_temperature"),
    )
