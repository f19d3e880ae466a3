"""Where bikes go: moves between rides, and where riders alone would carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestats.functions import is_trip_time, seconds_of_valid
from ridestats.sources.tables import TableStore

# Rounds whose plans are run as one before the shares are stored.
ROUNDS_AT_ONCE = 5


def _written_time(seconds: str) -> Column:
    """Seconds since 1970-01-01 00:00:00 as a time without a zone."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})")


def bike_relocations(trip_rows: DataFrame) -> DataFrame:
    """One row for each time a bike starts at another station than the one where its ride before ended.

    Successive rides are compared only; a ride without a station still stands
    between its neighbours. Rides that overlap in time are no relocation.
    """
    valid = trip_rows.where(F.col("bikeid").isNotNull() & is_trip_time("starttime") & is_trip_time("stoptime"))
    rides = valid.select(
        "source_file",
        "_c0",
        "bikeid",
        "start_station_id",
        "end_station_id",
        seconds_of_valid("starttime").alias("starts"),
        seconds_of_valid("stoptime").alias("stops"),
    ).distinct()
    order = Window.partitionBy("bikeid").orderBy("starts", "stops", "source_file", "_c0")
    rides = rides.withColumn("before", F.lag(F.struct(F.col("end_station_id").alias("station"), "stops")).over(order))
    moved = (F.col("before.station") != F.col("start_station_id")) & (F.col("starts") >= F.col("before.stops"))
    return rides.where(moved).select(
        "source_file",
        "_c0",
        "bikeid",
        F.col("before.station").alias("from_station"),
        F.col("start_station_id").alias("to_station"),
        _written_time("before.stops").alias("parked_at"),
        _written_time("starts").alias("next_ride_at"),
    )


def bike_drift(trip_rows: DataFrame, rides_per_bike: int, store: TableStore) -> DataFrame:
    """Each station's departures and arrivals, and its share of all bikes once each was ridden so many times.

    Bikes start evenly spread and leave a station for where its trips end. Trips
    are added up by pair of stations first, so the rounds work on that small table.
    """
    valid = trip_rows.where(is_trip_time("starttime") & is_trip_time("stoptime"))
    ends = valid.select("source_file", "_c0", F.col("start_station_id").alias("station_id"), F.col("end_station_id").alias("to_station"))
    flows = ends.distinct().where("station_id is not null and to_station is not null")
    flows = store.materialize(flows.groupBy("station_id", "to_station").agg(F.count(F.lit(1)).alias("trips")), "flows")
    sides = flows.select("station_id", F.col("trips").alias("out"), F.lit(0).alias("back")).union(flows.select("to_station", F.lit(0), "trips"))
    stations = sides.groupBy("station_id").agg(F.sum("out").alias("departures"), F.sum("back").alias("arrivals"))
    stations = store.materialize(stations, "stations")
    # Bikes stay where no trip starts.
    staying = stations.where("departures = 0").select("station_id", F.col("station_id").alias("to_station"), F.lit(1.0).alias("part"))
    leaving = flows.join(stations.select("station_id", "departures"), "station_id")
    leaving = leaving.select("station_id", "to_station", (F.col("trips") / F.col("departures")).alias("part"))
    ways = store.materialize(leaving.union(staying), "ways")
    shares = stations.select("station_id", (F.lit(1.0) / F.lit(max(stations.count(), 1))).alias("share"))
    for n in range(1, rides_per_bike + 1):
        moved = ways.join(shares, "station_id").groupBy("to_station").agg(F.sum(F.col("part") * F.col("share")).alias("share"))
        shares = moved.withColumnRenamed("to_station", "station_id")
        if n % ROUNDS_AT_ONCE == 0:
            shares = store.materialize(shares, f"shares_{n}")
    found = stations.join(shares, "station_id", "left")
    return found.select("station_id", "departures", "arrivals", F.coalesce("share", F.lit(0.0)).alias("share"))
