"""Jobs that keep a stored daily summary current without going over all trips again.

Prepared trips lie in a table divided by month and sorted by day, each load of
files as one batch of it. A further table says which days each file touches. So
what changed names the days to recompute, and recomputing a day opens only the
files of its month and reads the parts that hold it, however many trips there are. The summary, one row per day, is replaced as a
whole by a new version that takes over all other days as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.operators import daily, prepare
from ridestats.plans import inputs, jobs
from ridestats.plans.stored import SUMMARY_SCHEMA, weather_upsert
from ridestats.session import run_folder
from ridestats.sources.batches import BATCH, BatchTable
from ridestats.sources.snapshots import SnapshotTable
from ridestats.sources.tables import TableStore

TRIPS_BY_DAY = "trips_by_day"
MONTH = "month"
FILE_DAYS = "file_days"
LOAD_CHANGES = "load_changes"
DAILY_SUMMARY = "daily_summary"
LOAD_MONTH = "load_month"


class StoredDays:
    """The prepared trips, the days their files touch and the daily summary that ``folder`` holds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.trips = BatchTable(spark, f"{folder}/{TRIPS_BY_DAY}", (MONTH,), ("weather_date",))
        self.file_days = BatchTable(spark, f"{folder}/{FILE_DAYS}")
        self.changes = BatchTable(spark, f"{folder}/{LOAD_CHANGES}")
        self.summary = SnapshotTable(spark, f"{folder}/{DAILY_SUMMARY}")

    def store_trips(self, trip_rows: DataFrame, load: str) -> None:
        """Add the prepared trips of ``trip_rows`` as one load, and the days that their files touch."""
        prepared = prepare.prepare_trips(trip_rows).withColumn(MONTH, F.substring("weather_date", 1, 7))
        self.trips.append(prepared, load, prepare.trip_ids())
        # Also makes up for runs that ended between the two tables.
        for name in sorted(self.trips.batches() - self.file_days.batches()):
            touched = self.trips.read(name).groupBy("source_file", "weather_date").agg(F.count(F.lit(1)).alias("trips"))
            self.file_days.append(touched, name)

    def store_new_files(self, trip_rows: DataFrame) -> None:
        """Add the trips of all files that no trips are stored of yet, as one load."""
        known = self.file_days.read()
        names = trip_rows.select("source_file").distinct()
        if known is not None:
            names = names.join(known.select("source_file"), "source_file", "left_anti")
        new = [r.source_file for r in names.collect()]
        if new:
            rows = trip_rows if known is None else trip_rows.where(F.col("source_file").isin(new))
            self.store_trips(rows, f"files-{len(self.trips.batches()) + 1}")

    def trips_between(self, first: str, last: str) -> DataFrame | None:
        """The stored trips from day ``first`` to ``last``; the files of other months stay closed. None without any."""
        trips = self.trips.read()
        in_range = F.col(MONTH).between(first[:7], last[:7]) & F.col("weather_date").between(first, last)
        return None if trips is None else trips.where(in_range)

    def trips_on(self, days: list[str]) -> DataFrame:
        """The stored trips of some days; the files of other months stay closed."""
        return self.trips.read().where(F.col(MONTH).isin({d[:7] for d in days}) & F.col("weather_date").isin(days))


def _summary(trips: DataFrame, weather: DataFrame, station: str) -> DataFrame:
    """The daily summary over prepared trips."""
    days = daily.trip_day_stats(daily.prepared_trip_facts(trips))
    return daily.summary_columns(daily.day_join(days, daily.reading_day_stats(daily.reading_facts(weather, station))))


def daily_refresh(
    spark: SparkSession,
    tables: str,
    station: str = jobs.STATION,
    first: str = "2016-05-01",
    last: str = "2016-05-31",
    folder: str | None = None,
) -> DataFrame:
    """Recompute the stored daily summary for days ``first`` to ``last`` only.

    New files are stored by day first; of the stored trips, only those of the
    range are read. Days in range take their newly computed rows (a day with
    none is removed); days outside keep their stored rows. Returns the stored
    rows in range after the refresh.
    """
    folder = folder or run_folder(spark, "daily_refresh")
    days = StoredDays(spark, folder)
    days.store_new_files(inputs.trip_rows(spark, tables, folder))
    in_range = F.col("weather_date").between(first, last)
    stored, trips = days.summary.current(SUMMARY_SCHEMA), days.trips_between(first, last)
    content = spark.createDataFrame([], SUMMARY_SCHEMA) if stored is None else stored.where(~in_range)
    if trips is not None:
        content = content.unionByName(_summary(trips, inputs.weather_rows(spark, tables, folder), station))
    days.summary.commit(content.repartition(1))
    return days.summary.current(SUMMARY_SCHEMA).where(in_range)


def load_trips(stored: StoredDays, trip_rows: DataFrame, readings: DataFrame, load: str) -> None:
    """Take in one load of files and bring the stored summary up to date on the days that they touch.

    ``readings`` has one row per day with readings. A load that is complete is not
    repeated; one that broke off is taken up where it ended.
    """
    if load in stored.changes.batches():
        return
    stored.store_trips(trip_rows, load)
    touched = stored.file_days.read(load)
    if touched is None:
        return
    days = [r.weather_date for r in touched.select("weather_date").distinct().collect()]
    facts = daily.prepared_trip_facts(stored.trips_on(days), BATCH)
    earlier = F.col(BATCH) != load
    stats = facts.groupBy("weather_date").agg(
        F.count_if(earlier).alias("rides_before"),
        F.avg(F.when(earlier, F.col("duration"))).alias("duration_before"),
        F.count(F.lit(1)).alias("ride_count"),
        F.avg("duration").alias("avg_trip_duration"),
    )
    temperature = F.when(F.col("tavg_n") > 0, F.col("tavg_sum") / F.col("tavg_n")).alias("avg_temperature")
    # One row for each day touched, computed once for both tables.
    found = stored.spark.createDataFrame(daily.day_join(stats, readings).select(*stats.columns, temperature).toArrow())
    summary = found.select("weather_date", "avg_trip_duration", "avg_temperature", "ride_count")
    published = stored.summary.current(SUMMARY_SCHEMA)
    if published is not None:
        summary = published.where(~F.col("weather_date").isin(days)).unionByName(summary)
    stored.summary.commit(summary.coalesce(1))
    stored.changes.append(found.drop("avg_temperature").coalesce(1), load)


def monthly_loads(
    spark: SparkSession, tables: str, station: str = jobs.STATION, folder: str | None = None
) -> DataFrame:
    """Take in all trip files month by month, and report which daily figures each month changed.

    Trips that arrive in a later month's file change days that were published before.
    """
    folder = folder or run_folder(spark, "monthly_loads")
    rows, stored = inputs.trip_rows(spark, tables, folder), StoredDays(spark, folder)
    readings = daily.reading_day_stats(daily.reading_facts(inputs.weather_rows(spark, tables, folder), station))
    readings = TableStore(spark, run_folder(spark, "reading_days")).materialize(readings, "reading_days")
    rows = rows.withColumn(LOAD_MONTH, F.substring("source_file", 1, 6))
    months = {r[0] for r in rows.select(LOAD_MONTH).distinct().collect()} - stored.changes.batches()
    # Divided by month once, so that no load goes over the files of all others.
    divided = f"{run_folder(spark, 'trips_by_load')}/trip_rows"
    if months:
        rows.where(F.col(LOAD_MONTH).isin(months)).write.partitionBy(LOAD_MONTH).parquet(divided)
    for month in sorted(months):
        load_trips(stored, spark.read.schema(rows.drop(LOAD_MONTH).schema).parquet(f"{divided}/{LOAD_MONTH}={month}"), readings, month)
    columns = "load_month string, weather_date string, rides_before bigint, ride_count bigint, duration_before double, avg_trip_duration double"
    changes = stored.changes.read()
    if changes is None:
        return spark.createDataFrame([], columns)
    return changes.withColumnRenamed(BATCH, "load_month").select(*(c.split()[0] for c in columns.split(", ")))


def weather_revisions(
    spark: SparkSession, tables: str, station: str = jobs.STATION, folder: str | None = None
) -> DataFrame:
    """Bring the stored daily summary up to date with refetched weather, and report the days it changes.

    A day is 'added' if it had no reading before, and 'revised' if its mean
    temperature is another than the landed readings gave.
    """
    folder = folder or run_folder(spark, "weather_revisions")
    published = jobs.daily_summary(spark, tables, station, folder)
    history = weather_upsert(spark, tables, folder).where(F.col("station") == station)
    revised = history.select(F.col("day").alias("weather_date"), F.col("tavg").alias("new_temperature"))
    trips = daily.trip_day_stats(daily.trip_facts(inputs.trip_rows(spark, tables, folder)))
    mean = F.when(F.col("duration_n") > 0, F.col("duration_sum") / F.col("duration_n"))
    trips = trips.select("weather_date", "ride_count", mean.alias("avg_trip_duration"))
    old = published.select("weather_date", F.col("avg_temperature").alias("old_temperature"), F.lit(True).alias("known"))
    before, after = F.col("old_temperature"), F.col("new_temperature")
    moved = (before.isNull() != after.isNull()) | F.coalesce(F.abs(before - after) > 1e-9, F.lit(False))
    change = F.when(F.col("known").isNull(), "added").when(moved, "revised")
    days = trips.join(revised, "weather_date").join(old, "weather_date", "left").withColumn("change", change)
    days = days.where(F.col("change").isNotNull())
    changed = inputs.store(
        spark,
        days.select("weather_date", "change", "old_temperature", after.alias("avg_temperature"), "ride_count", "avg_trip_duration"),
        folder,
        "weather_revisions",
    )
    kept = published.join(changed.select("weather_date"), "weather_date", "left_anti")
    inputs.store(spark, kept.unionByName(changed.select(*published.columns)), folder, DAILY_SUMMARY)
    return changed
