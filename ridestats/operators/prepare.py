"""Validation, de-duplication, day keys and row ids for landed rows.

Landed rows may repeat: a file slice appended twice gives rows equal in
``source_file`` and ``_c0``, and such rows are copies in every column. A first
pass over the keys alone finds those that repeat. Only their rows are then
compared in full, with a hash aggregation that combines copies on the map side
before the shuffle, so even a key repeated in a third of all rows sends at most
one row per map task to its reducer. All other rows stay where they are.
Copies are dropped before rows are validated, as the first pass then reads
nothing but the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats.functions import iso_day, is_trip_time, is_weather_date, row_id, start_day_of_valid
from ridestats.schema import ROW_KEY

# Most repeated keys, as 8-byte hashes, that every task looks rows up in.
REPEATED_KEYS = 5_000_000


def clean_trips(trips: DataFrame, start: str = "starttime", stop: str = "stoptime") -> DataFrame:
    """Rows whose start and stop times are both valid; columns and repeats unchanged."""
    return trips.where(is_trip_time(start) & is_trip_time(stop))


def clean_weather(weather: DataFrame, date: str = "date") -> DataFrame:
    """Rows whose date text is valid; the date is not normalised."""
    return weather.where(is_weather_date(date))


def drop_copies(rows: DataFrame) -> DataFrame:
    """One row per landed row: copies (equal in every column) collapse to one.

    If very many keys repeat, all rows are compared in full.
    """
    keyed = rows.withColumn("_key", F.xxhash64(*ROW_KEY))
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    found = repeated.limit(REPEATED_KEYS + 1).toArrow()
    if found.num_rows > REPEATED_KEYS:
        return rows.distinct()
    if not found.num_rows:
        return rows
    repeated = F.broadcast(rows.sparkSession.createDataFrame(found))
    single, several = (keyed.join(repeated, "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    return single.unionByName(several.distinct())


def with_day_key(trips: DataFrame, start: str = "starttime", out: str = "weather_date") -> DataFrame:
    """Add the ISO start day of each trip; a trip past midnight keeps its start day."""
    return trips.withColumn(out, iso_day(start))


def prepare_trips(trip_rows: DataFrame) -> DataFrame:
    """Valid trips, one per (source_file, _c0), with ``weather_date`` and ``trip_id``."""
    trips = clean_trips(drop_copies(trip_rows))
    keyed = trips.withColumn("weather_date", start_day_of_valid("starttime"))
    return keyed.withColumns(trip_ids())


def trip_ids() -> dict[str, Column]:
    """The column ``trip_id``, which follows from the key of a trip."""
    return {"trip_id": row_id(*ROW_KEY)}


def prepare_weather(weather_rows: DataFrame) -> DataFrame:
    """Valid weather rows of every station, one per (source_file, _c0), with ``reading_id``."""
    readings = clean_weather(drop_copies(weather_rows))
    return readings.withColumn("reading_id", row_id(*ROW_KEY))


def trip_quarantine(trip_rows: DataFrame) -> DataFrame:
    """Trip rows with an invalid start or stop time, once per key, with the reason."""
    start_ok = is_trip_time("starttime")
    stop_ok = is_trip_time("stoptime")
    reason = (
        F.when(~start_ok & stop_ok, "start").when(start_ok & ~stop_ok, "stop").otherwise("both")
    )
    rejected = trip_rows.select(*ROW_KEY, "starttime", "stoptime").where(~(start_ok & stop_ok))
    return drop_copies(rejected).withColumn("reason", reason)


def weather_quarantine(weather_rows: DataFrame) -> DataFrame:
    """Weather rows whose date is invalid or null, once per key."""
    rejected = weather_rows.select(*ROW_KEY, "station", "date").where(~is_weather_date("date"))
    return drop_copies(rejected)
