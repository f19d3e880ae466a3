"""Restartable streams over landed trip rows and fetched weather responses.

Each stream reads a folder of Parquet files as they arrive and keeps its
progress and state in a checkpoint folder, so a stopped job resumes where it
left off. Rows may arrive in any order, in any batching and more than once:

* prepared trips drop repeated (source_file, _c0) keys with streaming
  de-duplication state and go to a file sink, whose commit log makes every
  batch land exactly once;
* the daily summary keeps per-day trip aggregates as streaming state, and
  each batch commits the small summary anew from the complete per-day
  state joined to the readings, so late rows update earlier days;
* the weather upsert keeps the best fetched reading per station and day as
  state, so a response fetched earlier but arriving later never wins, and
  each batch merges its changed keys into the stored history.

The de-duplication state grows with the number of distinct trips, so the
RocksDB state store keeps it on local disk, with its changes in the
checkpoint, instead of on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridestats.functions import is_trip_time, numeric, row_id, start_day_of_valid
from ridestats.operators import daily, upsert
from ridestats.schema import ROW_KEY, TRIP_COLUMNS
from ridestats.session import RECOMMENDED_CONF
from ridestats.sources.snapshots import SnapshotTable
from ridestats.tasks import ship_by_value

TRIP_SCHEMA = ", ".join(f"{c} string" for c in TRIP_COLUMNS)
RESPONSE_SCHEMA = (
    "response_id bigint, station string, period_start string, period_end string, "
    "fetched_at timestamp_ntz, status int, body string"
)


# Files taken into one batch, so that a backlog is worked off in many batches of bounded size.
FILES_PER_BATCH = 100

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_filter: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching ``file_filter``)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(folder)


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query; its state lies on disk (RocksDB) unless the session names another state store."""
    unset = _STATE_STORE not in spark.conf.getAll
    if unset:
        spark.conf.set(_STATE_STORE, RECOMMENDED_CONF[_STATE_STORE])
    try:
        # The query copies the session's settings when it starts.
        return writer.trigger(availableNow=True).start() if available_now else writer.start()
    finally:
        if unset:
            spark.conf.unset(_STATE_STORE)


# ---------------------------------------------------------------- prepared trips


def prepared_trip_stream(trip_rows: DataFrame) -> DataFrame:
    """Valid trips, each (source_file, _c0) once across the whole stream, with day key and id."""
    valid = trip_rows.where(is_trip_time("starttime") & is_trip_time("stoptime"))
    once = valid.dropDuplicates(ROW_KEY)
    keyed = once.withColumn("weather_date", start_day_of_valid("starttime"))
    return keyed.withColumn("trip_id", row_id(*ROW_KEY))


def start_trip_ingest(
    trip_rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream prepared trips into the Parquet table at ``sink``."""
    writer = (
        prepared_trip_stream(trip_rows)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .outputMode("append")
    )
    return _run(trip_rows.sparkSession, writer, available_now)


# ---------------------------------------------------------------- live daily summary


def trip_day_state(trip_rows: DataFrame) -> DataFrame:
    """Running per-day ride count and duration sums over distinct valid trips."""
    valid = trip_rows.where(is_trip_time("starttime") & is_trip_time("stoptime"))
    facts = valid.select(
        *ROW_KEY, start_day_of_valid("starttime").alias("weather_date"), numeric("tripduration").alias("duration")
    ).dropDuplicates(ROW_KEY)
    return daily.trip_day_stats(facts)


class SummaryWriter:
    """foreachBatch sink: commit the summary anew from the complete per-day state.

    The query runs in complete output mode, so every batch carries the
    figures of every day seen so far (one row per day, a small table however
    many trips arrive); joined to the readings they make the next version of
    the stored summary, while readers keep the one before. Replaying a batch
    after a restart commits the same rows again.
    """

    def __init__(self, table: SnapshotTable, reading_days: DataFrame):
        self.table = table
        self.reading_days = reading_days

    def __call__(self, all_days: DataFrame, batch_id: int) -> None:
        rows = daily.summary_columns(daily.day_join(all_days, self.reading_days))
        # The days are gathered after they are summed up, so that no task holds the state of all partitions.
        self.table.commit(rows.repartition(1))


def start_daily_summary(
    trip_rows: DataFrame,
    reading_days: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the daily summary stored in ``table`` current as trip rows stream in.

    ``reading_days`` holds the per-day readings of one station (from
    ``daily.reading_day_stats``) and is read whole.
    """
    writer = (
        trip_day_state(trip_rows)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(SummaryWriter(table, reading_days))
    )
    return _run(trip_rows.sparkSession, writer, available_now)


# ---------------------------------------------------------------- weather upsert


def best_fetched_state(responses: DataFrame) -> DataFrame:
    """Running best fetched reading per (station, day): latest fetch, then last element."""
    return upsert.latest_fetched(upsert.fetched_candidates(responses))


class HistoryWriter:
    """foreachBatch sink: merge the changed keys into the stored weather history."""

    def __init__(self, table: SnapshotTable):
        self.table = table

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.table.commit(upsert.merge(self.table.current(), changed))


def start_weather_upsert(
    responses: DataFrame, table: SnapshotTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert streamed responses into the stored history; the table must hold a first version."""
    writer = (
        best_fetched_state(responses)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(HistoryWriter(table))
    )
    return _run(responses.sparkSession, writer, available_now)


ship_by_value(__name__)

__all__ = [
    "TRIP_SCHEMA",
    "RESPONSE_SCHEMA",
    "read_stream",
    "start_trip_ingest",
    "start_daily_summary",
    "start_weather_upsert",
]
