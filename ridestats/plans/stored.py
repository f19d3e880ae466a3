"""Jobs that maintain stored tables: weather history, appended trips, exports.

Stored tables live under a folder the caller names; when none is named, a
new run folder below the session's shared ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestats.operators import daily, prepare, report, upsert
from ridestats.session import TRIP_ROWS, WEATHER_LANDED, WEATHER_RESPONSES, read_input, run_folder
from ridestats.sources import files
from ridestats.sources import responses as resp
from ridestats.sources.batches import BATCH, BatchTable
from ridestats.sources.snapshots import SnapshotTable
from ridestats.sources.tables import TableStore

log = logging.getLogger("ridestats")

SUMMARY_SCHEMA = "weather_date string, avg_trip_duration double, avg_temperature double, ride_count bigint"
HISTORY_SCHEMA = (
    "station string, day string, tavg double, tmin double, tmax double, prcp double, origin string"
)


def landed_history(spark: SparkSession, tables: str) -> DataFrame:
    """The weather history as landed: one reading per station and day."""
    return upsert.landed_readings(prepare.prepare_weather(read_input(spark, tables, WEATHER_LANDED)))


def weather_upsert(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Merge fetched responses into the stored weather history by station and day.

    Every run takes in what has landed since and commits the merged history as
    a new version. Stored readings keep their fetch time, so an older response
    that arrives later replaces nothing, and a rerun changes nothing.
    """
    table = SnapshotTable(spark, f"{folder or run_folder(spark, 'weather_upsert')}/weather_history")
    candidates = upsert.fetched_candidates(read_input(spark, tables, WEATHER_RESPONSES))
    table.commit(upsert.renew(table.current(), landed_history(spark, tables), candidates))
    return table.current().select(*upsert.HISTORY_COLUMNS)


def store_weather_records(responses: DataFrame, folder: str) -> DataFrame:
    """Add the records of all responses not stored yet, with every field they have; returns the whole table.

    The table gains a column when the service adds a field. If a field comes as
    text after it was stored as numbers, or the other way round, its new values
    go to a column of their own, named after the type.
    """
    table = BatchTable(responses.sparkSession, f"{folder}/weather_records", grows=True)
    stored = table.read()
    if stored is not None:
        responses = responses.join(stored.select("response_id").distinct(), "response_id", "left_anti")
    records = resp.all_records(responses.dropDuplicates(["response_id"]), "response_id")
    if stored is not None:
        before, now = dict(stored.dtypes), dict(records.dtypes)
        clashes = {c: f"{c}_{kind}" for c, kind in now.items() if before.get(c, kind) != kind}
        records = records.withColumnsRenamed(clashes)
    table.append(records, f"run-{len(table.batches()) + 1}")
    found = table.read()
    return (records if found is None else found).drop(BATCH)


def report_export(
    spark: SparkSession, tables: str, station: str = "KTQ01", folder: str | None = None
) -> DataFrame:
    """Write the daily report as one CSV file with a header, days in order; return it read back."""
    folder = folder or run_folder(spark, "report_export")
    summary = daily.daily_summary(
        read_input(spark, tables, TRIP_ROWS), read_input(spark, tables, WEATHER_LANDED), station
    )
    ordered = report.daily_report(summary).repartition(1).sortWithinPartitions("weather_date")
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    ordered.write.option("header", "true").csv(staging)
    parts = [n for n in files.list_names(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one report part file, found {len(parts)}")
    target = f"{folder}/daily_report.csv"
    files.move_replacing(spark, f"{staging}/{parts[0]}", target)
    files.remove_own_folder(spark, staging)
    return spark.read.schema(SUMMARY_SCHEMA).option("header", "true").csv(target)


def append_prepared_trips(spark: SparkSession, tables: str, store: TableStore, name: str) -> None:
    """Append the prepared trips to the named stored table; nothing is replaced."""
    store.append(prepare.prepare_trips(read_input(spark, tables, TRIP_ROWS)), name)


def append_run(spark: SparkSession, tables: str, table: BatchTable, run: int) -> None:
    """Append the prepared trips of each file as a batch of ``run``; repeating it adds only what is not complete."""
    trips = prepare.prepare_trips(read_input(spark, tables, TRIP_ROWS)).withColumn("run", F.lit(run))
    table.append(trips, F.concat_ws("/", "run", "source_file"), prepare.trip_ids())


def store_prepared_weather(spark: SparkSession, tables: str, store: TableStore, name: str) -> None:
    """Store the prepared weather as the named table."""
    store.replace(prepare.prepare_weather(read_input(spark, tables, WEATHER_LANDED)), name)
