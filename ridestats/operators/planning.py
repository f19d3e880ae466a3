"""Figures for planning bikes and staff: rides by local weather, bikes needed at stations, a ride forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.functions import is_trip_time, numeric, seconds_of_valid
from ridestats.operators import daily

DAY_SECONDS = 86_400

# A weekday's deviation from the weather line counts as if so many more days without any had been seen.
PRIOR_DAYS = 20


# ------------------------------------------------- weather at the nearest station


def _on_earth(latitude: Column, longitude: Column) -> Column:
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def _haversine(latitude: Column, longitude: Column, to: Column) -> Column:
    """Grows with the great-circle distance."""
    up = F.sin(F.radians(to["latitude"] - latitude) / 2)
    along = F.sin(F.radians(to["longitude"] - longitude) / 2)
    return up * up + F.cos(F.radians(latitude)) * F.cos(F.radians(to["latitude"])) * along * along


def trips_by_nearest_station(trip_rows: DataFrame, weather_stations: DataFrame) -> DataFrame:
    """Trip totals per day, start position and the weather station nearest to it.

    ``station`` is null for trips without a position. Trips are added up per
    position first, so distances are computed for places and not for trips.
    """
    latitude, longitude = numeric("start_station_latitude"), numeric("start_station_longitude")
    placed = _on_earth(latitude, longitude)
    facts = daily.trip_facts(
        trip_rows, F.when(placed, latitude).alias("latitude"), F.when(placed, longitude).alias("longitude")
    )
    places = daily.trip_day_stats(facts, "latitude", "longitude")
    # One value for the whole query: the list of weather stations, which does not grow with the trips.
    known = weather_stations.where(_on_earth(F.col("latitude"), F.col("longitude")))
    stations = known.agg(F.collect_list(F.struct("station", "latitude", "longitude"))).scalar()
    distances = F.transform(
        "stations",
        lambda s: F.struct(_haversine(F.col("latitude"), F.col("longitude"), s).alias("distance"), s["station"].alias("station")),
    )
    nearest = F.when(F.col("latitude").isNotNull(), F.array_min(distances)["station"])
    return places.withColumn("stations", stations).withColumn("station", nearest).drop("stations")


def with_station_readings(trip_totals: DataFrame, weather_rows: DataFrame) -> DataFrame:
    """``trip_totals`` with ``readings`` and ``temperature`` of their station that day; null if it has none."""
    readings = daily.reading_day_stats(daily.reading_facts(weather_rows, None, ("tavg",)), "station")
    temperature = F.when(F.col("tavg_n") > 0, F.col("tavg_sum") / F.col("tavg_n"))
    readings = readings.select("station", F.col("date").alias("weather_date"), "readings", temperature.alias("temperature"))
    return trip_totals.join(readings, ["station", "weather_date"], "left")


def nearest_station_summary(matched: DataFrame) -> DataFrame:
    """The daily summary over rows of ``with_station_readings``; trips whose station has no reading are left out."""
    rides = F.col("ride_count")
    warm = F.when(F.col("temperature").isNotNull(), rides)
    return (
        matched.where(F.col("readings").isNotNull())
        .groupBy("weather_date")
        .agg(
            (F.sum("duration_sum") / F.nullif(F.sum("duration_n"), F.lit(0))).alias("avg_trip_duration"),
            (F.sum(rides * F.col("temperature")) / F.sum(warm)).alias("avg_temperature"),
            F.sum(rides).alias("ride_count"),
        )
    )


# ------------------------------------------------------------ bikes at a station


def station_bike_needs(trip_rows: DataFrame) -> DataFrame:
    """Per bike station and day: departures, arrivals, and the bikes that must stand there at midnight.

    Events are first added up per second, so the running balance of a station
    and day spans 86,400 rows at most, however busy the station.
    """
    valid = trip_rows.where(is_trip_time("starttime") & is_trip_time("stoptime"))
    trips = valid.select(
        "source_file",
        "_c0",
        F.struct(F.col("start_station_id").alias("station_id"), seconds_of_valid("starttime").alias("at"), F.lit(1).alias("out")).alias("start"),
        F.struct(F.col("end_station_id").alias("station_id"), seconds_of_valid("stoptime").alias("at"), F.lit(0).alias("out")).alias("stop"),
    ).distinct()
    events = trips.select(F.explode(F.array("start", "stop")).alias("e")).select("e.*").where("station_id is not null")
    seconds = events.groupBy("station_id", "at").agg(F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))
    seconds = seconds.withColumn("day", F.floor(F.col("at") / DAY_SECONDS).cast("int"))
    so_far = Window.partitionBy("station_id", "day").orderBy("at")
    balance = F.sum(F.col("departures") - F.col("arrivals")).over(so_far)
    return (
        seconds.withColumn("balance", balance)
        .groupBy("station_id", "day")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.greatest(F.max("balance"), F.lit(0)).cast("bigint").alias("bikes_needed"),
        )
        .withColumn("day", F.date_from_unix_date("day").cast("string"))
    )


# ---------------------------------------------------------------------- forecast


def ride_model(days: DataFrame) -> DataFrame:
    """A row (weekday, base, slope) for each weekday, learned from ``days`` (weather_date, avg_temperature, ride_count).

    Rides follow a least-squares line over temperature, shifted by what the
    weekday usually deviates from it. No rows without days to learn from.
    """
    slope = F.coalesce(F.regr_slope("ride_count", "avg_temperature"), F.lit(0.0))
    line = days.agg(slope.alias("slope"), F.avg("ride_count").alias("rides"), F.avg("avg_temperature").alias("temperature"))
    line = line.where("rides is not null").select("slope", (F.col("rides") - F.col("slope") * F.col("temperature")).alias("base"))
    weekdays = line.select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    seen = days.groupBy(F.weekday("weather_date").alias("weekday")).agg(
        F.count("*").alias("n"), F.sum("ride_count").alias("rides"), F.sum("avg_temperature").alias("temperature")
    )
    deviation = (F.col("rides") - F.col("n") * F.col("base") - F.col("slope") * F.col("temperature")) / (F.col("n") + PRIOR_DAYS)
    return weekdays.join(seen, "weekday", "left").select(
        "weekday", (F.col("base") + F.coalesce(deviation, F.lit(0.0))).alias("base"), "slope"
    )


def forecast(model: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Rows (weather_date, predicted_rides) for ``temperatures`` (weather_date, avg_temperature)."""
    days = temperatures.withColumn("weekday", F.weekday("weather_date"))
    rides = F.greatest(F.col("base") + F.col("slope") * F.col("avg_temperature"), F.lit(0.0))
    return days.join(F.broadcast(model), "weekday").select("weather_date", rides.alias("predicted_rides"))
