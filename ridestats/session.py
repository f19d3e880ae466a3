"""Session helpers: where jobs keep the tables they write, and input tables."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# Input tables a job may read from an input folder, one Parquet file or folder each.
TRIP_ROWS = "trip_rows"
TRIP_ARCHIVES = "trip_archives"
WEATHER_LANDED = "weather_landed"
WEATHER_RESPONSES = "weather_responses"
FETCH_REQUESTS = "fetch_requests"
WEATHER_STATIONS = "weather_stations"


# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time, and the RocksDB state store
# keeps streaming state off the JVM heap. Batch runs need no web UI.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app: str) -> SparkSession:
    """A session with the recommended settings, unless the launcher already set them."""
    builder = SparkSession.builder.appName(app)
    launched = SparkConf()
    for key, value in RECOMMENDED_CONF.items():
        if not launched.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _session_conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key)
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so every
    executor can reach them and a lost executor loses nothing. Without the
    setting, the context's checkpoint folder (``setCheckpointDir``) is used.
    A local-mode session with neither gets a fresh folder on this machine as
    its checkpoint folder; on a cluster one of the two is required.
    """
    root = _session_conf(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    master = _session_conf(spark, "spark.master") or context.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ridestats-"))
    return context.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder, made by the first write to it, for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ridestats/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
