"""Streaming jobs over an input folder, run until every file present has been processed.

Each job streams one input table of the folder (``trip_rows`` or
``weather_responses``), keeps its checkpoint and stored table in a run folder
below the shared ``spark.checkpoint.dir``, and returns the stored table. Run
again with the same folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestats.operators import daily
from ridestats.plans import inputs
from ridestats.plans.stored import HISTORY_SCHEMA, SUMMARY_SCHEMA, landed_history
from ridestats.session import WEATHER_LANDED, read_input, run_folder
from ridestats.sources import files
from ridestats.sources.snapshots import SnapshotTable
from ridestats.streaming import jobs as streams


def _table_stream(spark: SparkSession, tables: str, name: str, schema: str, files_per_batch: int) -> DataFrame:
    """Stream the table ``name`` of the input folder, stored as one Parquet file or as a folder of them."""
    path = f"{tables.rstrip('/')}/{name}.parquet"
    if files.is_folder(spark, path):
        return streams.read_stream(spark, path, schema, files_per_batch=files_per_batch)
    return streams.read_stream(spark, tables, schema, f"{name}.parquet", files_per_batch)


def streaming_trip_ingest(
    spark: SparkSession, tables: str, folder: str | None = None, files_per_batch: int = streams.FILES_PER_BATCH
) -> DataFrame:
    """Prepare streamed trip rows into the prepared-trips table without loss or repeats."""
    folder = folder or run_folder(spark, "streaming_trip_ingest")
    rows = _table_stream(spark, tables, "trip_rows", streams.TRIP_SCHEMA, files_per_batch)
    query = streams.start_trip_ingest(rows, f"{folder}/prepared_trips", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/prepared_trips")


def streaming_daily_summary(
    spark: SparkSession,
    tables: str,
    station: str = "KTQ01",
    folder: str | None = None,
    files_per_batch: int = streams.FILES_PER_BATCH,
) -> DataFrame:
    """Keep the daily summary current while trip rows stream in."""
    folder = folder or run_folder(spark, "streaming_daily_summary")
    readings = daily.reading_day_stats(daily.reading_facts(read_input(spark, tables, WEATHER_LANDED), station))
    readings = inputs.store(spark, readings, folder, "reading_days")
    table = SnapshotTable(spark, f"{folder}/daily_summary")
    rows = _table_stream(spark, tables, "trip_rows", streams.TRIP_SCHEMA, files_per_batch)
    streams.start_daily_summary(rows, readings, table, f"{folder}/checkpoint").awaitTermination()
    summary = table.current(SUMMARY_SCHEMA)
    return spark.createDataFrame([], SUMMARY_SCHEMA) if summary is None else summary


def streaming_weather_upsert(
    spark: SparkSession, tables: str, folder: str | None = None, files_per_batch: int = streams.FILES_PER_BATCH
) -> DataFrame:
    """Apply streamed weather responses to the stored history, latest fetch winning."""
    folder = folder or run_folder(spark, "streaming_weather_upsert")
    table = SnapshotTable(spark, f"{folder}/weather_history")
    if table.current() is None:
        table.commit(landed_history(spark, tables))
    rows = _table_stream(spark, tables, "weather_responses", streams.RESPONSE_SCHEMA, files_per_batch)
    streams.start_weather_upsert(rows, table, f"{folder}/checkpoint").awaitTermination()
    return table.current(HISTORY_SCHEMA)
