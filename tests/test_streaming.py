"""Streams: any arrival order, batching, repeats and restarts give the batch result."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ridestats.plans import jobs, stored
from ridestats.streaming import jobs as streams


def _arrivals(source, folder, parts, seed_order):
    """Split a table into ``parts`` files in a shuffled order, repeating one part."""
    table = pq.read_table(source)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    order = sorted(range(n), key=lambda i: (i * seed_order) % n)
    shuffled = table.take(pa.array(order))
    size = n // parts + 1
    chunks = [shuffled.slice(i * size, size) for i in range(parts)]
    chunks.append(chunks[1])
    return chunks


def _drop(chunks, folder, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def test_trip_ingest_with_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "incoming")
    chunks = _arrivals(f"{sf001}/trip_rows.parquet", src, 5, 7919)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    _drop(chunks, src, 0, 3)
    rows = streams.read_stream(spark, src, streams.TRIP_SCHEMA, files_per_batch=1)
    streams.start_trip_ingest(rows, sink, checkpoint).awaitTermination()
    _drop(chunks, src, 3, len(chunks))
    rows = streams.read_stream(spark, src, streams.TRIP_SCHEMA, files_per_batch=2)
    streams.start_trip_ingest(rows, sink, checkpoint).awaitTermination()
    got = spark.read.parquet(sink)
    expected = jobs.prepare_trips(spark, sf001)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


class _FailOnce(streams.SummaryWriter):
    """A summary writer that stops the query right after its first write."""

    failed = False

    def __call__(self, all_days, batch_id):
        super().__call__(all_days, batch_id)
        if not _FailOnce.failed:
            _FailOnce.failed = True
            raise RuntimeError("stopped in the middle of a batch")


class _HistoryFailOnce(streams.HistoryWriter):
    """A history writer that stops the query right after its first commit."""

    failed = False

    def __call__(self, changed, batch_id):
        super().__call__(changed, batch_id)
        if not _HistoryFailOnce.failed:
            _HistoryFailOnce.failed = True
            raise RuntimeError("stopped in the middle of a batch")


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    import shutil

    from ridestats.plans import streams as stream_jobs

    tables = os.path.join(scratch, "tables")
    os.makedirs(os.path.join(tables, "trip_rows.parquet"))
    shutil.copy(f"{sf001}/trip_rows.parquet", os.path.join(tables, "trip_rows.parquet", "part-0.parquet"))
    got = stream_jobs.streaming_trip_ingest(spark, tables, folder=os.path.join(scratch, "run"))
    assert got.count() == jobs.prepare_trips(spark, sf001).count()
