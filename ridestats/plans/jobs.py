"""Jobs over the input tables of one folder.

Each job takes a Spark session and the folder that holds the input tables
(``trip_rows``, ``weather_landed``, ``weather_responses``, ``trip_archives``,
``fetch_requests``, one Parquet table each) and returns its result as a
DataFrame. Jobs that store results write them under a new run folder below
the session's shared ``spark.checkpoint.dir`` and return the stored table
read back. Parameters have the defaults the daily report uses.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ridestats import functions as fn
from ridestats.operators import audit, daily, joins, prepare, quality, report, stats
from ridestats.plans import inputs
from ridestats.plans.runlog import record
from ridestats.session import (
    TRIP_ROWS,
    WEATHER_LANDED,
    read_input,
    run_folder,
)
from ridestats.sources.tables import TableStore

log = logging.getLogger("ridestats")

STATION = "KTQ01"


def _trips(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, TRIP_ROWS)


def _weather(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, WEATHER_LANDED)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, run_folder(spark, job))


# ---------------------------------------------------------------- text checks


def timestamp_validity(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct non-null start or stop time text, and whether it is a valid time."""
    t = _trips(spark, tables)
    texts = t.select(F.col("starttime").alias("value")).union(t.select(F.col("stoptime").alias("value")))
    return texts.where(F.col("value").isNotNull()).distinct().withColumn("valid", fn.is_trip_time("value"))


def date_validity(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct non-null weather date text, and whether it is a valid date."""
    w = _weather(spark, tables)
    texts = w.select(F.col("date").alias("value")).where(F.col("value").isNotNull()).distinct()
    return texts.withColumn("valid", fn.is_weather_date("value"))


def iso_day(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct valid start time text with its ISO day."""
    t = _trips(spark, tables).select(F.col("starttime").alias("value")).distinct()
    return t.select("value", fn.iso_day("value").alias("iso_day")).where(F.col("iso_day").isNotNull())


def numeric_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct non-null duration or temperature text, read as a number or null."""
    texts = (
        _trips(spark, tables)
        .select(F.col("tripduration").alias("value"))
        .union(_weather(spark, tables).select(F.col("tavg").alias("value")))
    )
    return texts.where(F.col("value").isNotNull()).distinct().withColumn("number", fn.numeric("value"))


# ---------------------------------------------------------------- preparation


def clean_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Landed trip rows whose start and stop times are both valid, repeats kept."""
    return prepare.clean_trips(_trips(spark, tables))


def clean_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Landed weather rows whose date is valid, repeats kept, all stations."""
    return prepare.clean_weather(_weather(spark, tables))


def trip_day_key(spark: SparkSession, tables: str) -> DataFrame:
    """Clean trips with their ISO start day."""
    trips = prepare.clean_trips(_trips(spark, tables))
    return prepare.with_day_key(trips).select(
        "source_file", "_c0", "starttime", "stoptime", "tripduration", "weather_date"
    )


def row_identity(spark: SparkSession, tables: str) -> DataFrame:
    """A stable id for every distinct landed (source_file, _c0)."""
    keys = _trips(spark, tables).select("source_file", "_c0").distinct()
    return keys.withColumn("trip_id", fn.row_id("source_file", "_c0"))


def dedupe_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Landed trips with copies removed, stored as a table."""
    store = _store(spark, "dedupe_trips")
    store.replace(prepare.drop_copies(_trips(spark, tables)), "deduplicated_trips")
    return store.scan("deduplicated_trips")


def trip_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Trip rows rejected for an invalid start or stop time, stored with the reason."""
    store = _store(spark, "trip_quarantine")
    store.replace(prepare.trip_quarantine(_trips(spark, tables)), "trip_quarantine")
    return store.scan("trip_quarantine")


def weather_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Weather rows rejected for an invalid or missing date, stored."""
    store = _store(spark, "weather_quarantine")
    store.replace(prepare.weather_quarantine(_weather(spark, tables)), "weather_quarantine")
    return store.scan("weather_quarantine")


def prepare_trips(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Valid trips, once each, with day key and trip id, stored as prepared trips.

    With a work ``folder``, trips landed there count as well, and the table is stored there.
    """
    trips = prepare.prepare_trips(inputs.trip_rows(spark, tables, folder))
    return inputs.store(spark, trips, folder or run_folder(spark, "prepare_trips"), inputs.PREPARED_TRIPS)


def prepare_weather(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Valid weather rows, once each, with reading id, stored as prepared weather.

    With a work ``folder``, weather landed there counts as well, and the table is stored there.
    """
    readings = prepare.prepare_weather(inputs.weather_rows(spark, tables, folder))
    return inputs.store(spark, readings, folder or run_folder(spark, "prepare_weather"), inputs.PREPARED_WEATHER)


# ---------------------------------------------------------------- the day join


def trips_with_weather(
    spark: SparkSession, tables: str, station: str = STATION, folder: str | None = None
) -> DataFrame:
    """Every prepared trip paired with every reading of ``station`` on its day, stored.

    The readings, a small table, are stored once and then counted and joined.
    Trips and pairs are counted while the pairs are written; all three numbers
    go to the run log. With a work ``folder``, the trips and readings prepared
    there are used as they are, and the pairs are stored there.
    """
    store = _store(spark, "trips_with_weather")
    trips = inputs.stored(spark, folder, inputs.PREPARED_TRIPS)
    if trips is None:
        trips = prepare.prepare_trips(inputs.trip_rows(spark, tables, folder))
    readings = inputs.stored(spark, folder, inputs.PREPARED_WEATHER)
    if readings is None:
        readings = prepare.prepare_weather(inputs.weather_rows(spark, tables, folder))
    readings = readings.where(F.col("station") == station)
    readings = store.materialize(joins.prefixed(readings.drop("reading_id")), "readings")
    seen, joined = Observation(), Observation()
    counted = trips.drop("trip_id").observe(seen, F.count(F.lit(1)).alias("n"))
    pairs = joins.join_by_key(counted, readings, "weather_date", "wx_date").observe(joined, F.count(F.lit(1)).alias("n"))
    pairs = inputs.store(spark, pairs, folder or store.root, inputs.TRIPS_WITH_WEATHER)
    counts = {"trips": None, "readings": readings.count(), "joined_rows": 0}
    if counts["readings"]:
        counts |= {"trips": seen.get["n"], "joined_rows": joined.get["n"]}
    else:  # Spark leaves the trips unread if there is nothing to join them with
        counts["trips"] = trips.count()
    record(spark, store, "trips_with_weather", counts)
    return pairs


def metric_columns(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """The trip-weather pairs narrowed to the columns the daily aggregates read.

    Only the narrow trip columns are de-duplicated (copies are equal in every
    column), so the shuffle carries five columns instead of whole trip rows.
    """
    trips = daily.trip_facts(_trips(spark, tables), "tripduration", duration=False)
    readings = prepare.prepare_weather(_weather(spark, tables).where(F.col("station") == station))
    readings = readings.select(F.col("date").alias("wx_date"), F.col("tavg").alias("tavg"))
    pairs = joins.join_by_key(trips, readings, "weather_date", "wx_date")
    return pairs.select("source_file", "_c0", "weather_date", "tripduration", "tavg")


def _day_stats(spark: SparkSession, tables: str, station: str) -> DataFrame:
    trips = daily.trip_day_stats(daily.trip_facts(_trips(spark, tables)))
    readings = daily.reading_day_stats(daily.reading_facts(_weather(spark, tables), station))
    return daily.day_join(trips, readings)


def _summary(spark: SparkSession, tables: str, station: str) -> DataFrame:
    return daily.summary_columns(_day_stats(spark, tables, station))


def daily_summary(
    spark: SparkSession, tables: str, station: str = STATION, folder: str | None = None
) -> DataFrame:
    """Per day: mean duration, mean temperature and rides, stored; join counts recorded.

    Both sides are reduced to one row per day and outer-joined once; that
    small table is stored, and both the stored summary (days on both
    sides) and the counts of trips, readings and joined rows come from it.
    With a work ``folder``, the trips and readings that were prepared there are
    used as they are, and the summary is stored there.
    """
    store = _store(spark, "daily_summary")
    prepared = inputs.stored(spark, folder, inputs.PREPARED_TRIPS)
    if prepared is None:
        facts = daily.trip_facts(inputs.trip_rows(spark, tables, folder))
    else:
        facts = daily.prepared_trip_facts(prepared)
    weather = inputs.stored(spark, folder, inputs.PREPARED_WEATHER)
    if weather is None:
        weather = inputs.weather_rows(spark, tables, folder)
    trips = daily.trip_day_stats(facts)
    readings = daily.reading_day_stats(daily.reading_facts(weather, station))
    days = store.materialize(
        trips.join(readings, trips["weather_date"] == readings["date"], "full_outer"), "day_totals"
    )
    matched = days.where(F.col("weather_date").isNotNull() & F.col("date").isNotNull())
    summary = inputs.store(spark, daily.summary_columns(matched), folder or store.root, "daily_summary")
    counts = audit.outer_join_counts(days).first().asDict()
    record(spark, store, "daily_summary", {k: counts[k] for k in ("trips", "readings", "joined_rows")})
    return summary


def daily_duration(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Mean trip duration of each day that has trips and a reading."""
    return _summary(spark, tables, station).select("weather_date", "avg_trip_duration")


def daily_temperature(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Mean temperature of each day that has trips and a reading."""
    return _summary(spark, tables, station).select("weather_date", "avg_temperature")


def daily_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Rides per start day, with or without weather."""
    return daily.daily_rides(_trips(spark, tables))


def mean_daily_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Days with a ride and the mean rides per such day."""
    return daily.mean_daily_rides(daily.daily_rides(_trips(spark, tables)))


def trip_only_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Mean trip duration per start day from trips alone."""
    return daily.trip_only_duration(_trips(spark, tables))


def station_weather_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The daily summary against every weather station, one series per station."""
    return daily.station_daily_summary(_trips(spark, tables), _weather(spark, tables))


def daily_summary_by_user_type(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """The daily summary split by normalised rider type."""
    return daily.summary_by_user_type(_trips(spark, tables), _weather(spark, tables), station)


# ---------------------------------------------------------------- the report


def complete_days(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Summary days that have a mean temperature."""
    return report.complete_days(_summary(spark, tables, station))


def days_in_order(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """The whole daily summary in ascending day order."""
    return report.in_day_order(_summary(spark, tables, station))


def daily_report(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Complete summary days in day order: the report the user reads."""
    return report.daily_report(_summary(spark, tables, station))


def scatter_points(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Mean duration against mean temperature, one point per reported day."""
    return report.scatter_points(report.complete_days(_summary(spark, tables, station)))


def daily_series(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Both daily metrics on one ascending date axis."""
    return report.daily_series(report.complete_days(_summary(spark, tables, station)))


def monthly_summary(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """The daily summary rolled up to months."""
    stats_ = _day_stats(spark, tables, station).withColumn(
        "avg_temperature", F.col("tavg_sum") / F.when(F.col("tavg_n") > 0, F.col("tavg_n"))
    )
    return report.monthly_summary(stats_)


def temperature_band_summary(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Reported days grouped into five-degree temperature bands."""
    return report.temperature_bands(report.complete_days(_summary(spark, tables, station)))


def _fit_points(spark: SparkSession, tables: str, station: str) -> DataFrame:
    days = report.complete_days(_summary(spark, tables, station))
    return days.where(F.col("avg_trip_duration").isNotNull())


def duration_temperature_correlation(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Pearson correlation of daily mean duration and mean temperature over reported days."""
    return stats.correlation(_fit_points(spark, tables, station), "avg_trip_duration", "avg_temperature")


def duration_temperature_fit(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Least-squares line of daily mean duration on daily mean temperature."""
    return stats.line_fit(_fit_points(spark, tables, station), "avg_temperature", "avg_trip_duration")


def daily_rides_weather_fit(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Least-squares plane of daily rides on mean temperature and mean precipitation."""
    day = _day_stats(spark, tables, station)
    points = day.select(
        F.col("ride_count").cast("double").alias("y"),
        (F.col("tavg_sum") / F.when(F.col("tavg_n") > 0, F.col("tavg_n"))).alias("x1"),
        (F.col("prcp_sum") / F.when(F.col("prcp_n") > 0, F.col("prcp_n"))).alias("x2"),
    ).where(F.col("x1").isNotNull() & F.col("x2").isNotNull())
    return stats.plane_fit(points, "y", "x1", "x2", names=("coef_tavg", "coef_prcp"))


# ---------------------------------------------------------------- audits and quality


def join_audit(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Counts of the day join's inputs, pairs and losses; logged with the run."""
    trips = daily.trip_day_stats(daily.trip_facts(_trips(spark, tables)))
    readings = daily.reading_day_stats(daily.reading_facts(_weather(spark, tables), station))
    counts = _store(spark, "join_audit").materialize(audit.join_counts(trips, readings), "join_counts")
    log.info("join_audit %s: %s", station, counts.first().asDict())
    return counts


def emptiness(spark: SparkSession, tables: str) -> DataFrame:
    """Whether clean trips and clean weather hold any row; logged, never failing the job."""
    checks = [
        ("clean_trips", prepare.clean_trips(_trips(spark, tables)).isEmpty()),
        ("clean_weather", prepare.clean_weather(_weather(spark, tables)).isEmpty()),
    ]
    for name, empty in checks:
        log.info("%s is %s", name, "empty" if empty else "not empty")
    return spark.createDataFrame(checks, "input string, is_empty boolean")


def preview(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """The first ``n`` prepared trips by file and ordinal, the same on every run.

    The first ``n`` files with a valid trip hold them all, so only those files are prepared.
    """
    valid = prepare.clean_trips(_trips(spark, tables))
    names = valid.select("source_file").distinct().orderBy(F.asc_nulls_last("source_file")).limit(n).collect()
    first = F.col("source_file").isin([r.source_file for r in names if r.source_file is not None])
    if any(r.source_file is None for r in names):
        first = first | F.col("source_file").isNull()
    trips = daily.trip_facts(valid.where(first), "tripduration", "starttime", "stoptime", duration=False)
    return audit.preview(trips, n)


def landing_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: rows, distinct rows and valid rows."""
    return audit.landing_audit(_trips(spark, tables), _weather(spark, tables))


def weather_day_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Station-days held by more than one prepared reading."""
    return quality.weather_day_conflicts(prepare.prepare_weather(_weather(spark, tables)))


def _station_readings(spark: SparkSession, tables: str, station: str) -> DataFrame:
    w = _weather(spark, tables).where(F.col("station") == station)
    return prepare.prepare_weather(w)


def unjoined_trip_days(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Trip days that no reading of ``station`` matches, with their rides."""
    rides = daily.daily_rides(_trips(spark, tables))
    return quality.unjoined_trip_days(rides, _station_readings(spark, tables, station))


def unmatched_weather_days(spark: SparkSession, tables: str, station: str = STATION) -> DataFrame:
    """Reading date texts of ``station`` that match no trip day."""
    rides = daily.daily_rides(_trips(spark, tables))
    return quality.unmatched_weather_days(rides, _station_readings(spark, tables, station))


def weather_gaps(
    spark: SparkSession, tables: str, first: str = "2016-01-01", last: str = "2017-06-30"
) -> DataFrame:
    """Days in range for which a station has no valid reading."""
    w = _weather(spark, tables)
    stations = w.select("station").distinct()
    return quality.weather_gaps(prepare.prepare_weather(w), stations, first, last)


def late_trip_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared trips that landed in a later month's file than their start month."""
    return quality.late_trip_rows(daily.trip_facts(_trips(spark, tables), duration=False))


def duration_mismatch(spark: SparkSession, tables: str, tolerance: float = 60.0) -> DataFrame:
    """Valid trips whose duration disagrees with stop minus start by more than ``tolerance`` seconds."""
    trips = daily.trip_facts(_trips(spark, tables), "tripduration", "starttime", "stoptime", duration=False)
    return quality.duration_mismatch(trips, tolerance)


def refresh_days(spark: SparkSession, tables: str, month: str = "201605") -> DataFrame:
    """Days to recompute after the files of ``month`` (yyyyMM) land, with their trips."""
    landed = _trips(spark, tables).where(F.col("source_file").startswith(month))
    trips = daily.trip_facts(landed, duration=False)
    return trips.groupBy("weather_date").agg(F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------- stations and sketches


def hourly_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Rides and mean trip duration per start day and hour of day (0-23), from clean trips."""
    trips = daily.trip_facts(_trips(spark, tables), fn.start_hour_of_valid("starttime").alias("start_hour"))
    return trips.groupBy("weather_date", "start_hour").agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.avg("duration").alias("avg_trip_duration"),
    )


def start_station_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Rides and mean duration per start station and day."""
    trips = daily.trip_facts(_trips(spark, tables), "start_station_id")
    return trips.groupBy("weather_date", "start_station_id").agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.avg("duration").alias("avg_trip_duration"),
    )


def top_start_stations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` start stations with the most prepared trips; ties to the smaller id."""
    trips = daily.trip_facts(_trips(spark, tables), "start_station_id", duration=False)
    counts = (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(F.count(F.lit(1)).alias("ride_count"))
    )
    top = counts.orderBy(F.desc("ride_count"), F.asc("start_station_id")).limit(k)
    order = Window.orderBy(F.desc("ride_count"), F.asc("start_station_id"))
    return top.select(F.row_number().over(order).alias("rank"), "start_station_id", "ride_count")


def daily_duration_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th-percentile duration per day."""
    trips = daily.trip_facts(_trips(spark, tables))
    return stats.daily_quantiles(trips, "duration")


def daily_distinct_bikes_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and an estimate of distinct bikes per day."""
    trips = daily.trip_facts(_trips(spark, tables), "bikeid", duration=False)
    return stats.daily_distinct(trips, "bikeid", "distinct_bikes")
