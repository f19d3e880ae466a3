"""Named stored tables: scan, append, replace and per-day refresh.

A store is a folder holding one sub-folder per named table in a
self-describing format (Parquet by default, JSON Lines as an alternative),
so a later job can scan a table by name without supplying a schema.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class TableStore:
    """A folder of named tables in one format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", **options: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = options

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _writer(self, df: DataFrame, mode: str):
        return df.write.format(self.fmt).options(**self.options).mode(mode)

    def append(self, df: DataFrame, name: str) -> None:
        """Add the rows of ``df`` to table ``name``; nothing held is replaced."""
        self._writer(df, "append").save(self.location(name))

    def replace(self, df: DataFrame, name: str) -> None:
        """Make the rows of ``df`` the whole content of table ``name``."""
        self._writer(df, "overwrite").save(self.location(name))

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back.

        This cuts the lineage in one pass: later actions read the stored
        files instead of recomputing ``df``, and a lost executor costs only
        a re-read.
        """
        self.replace(df, name)
        return self.scan(name)

    def scan(self, name: str, schema=None) -> DataFrame:
        """Read table ``name`` whole; with no schema the stored one is used."""
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is None:
            return reader.load(self.location(name))
        table = reader.schema(schema).load(self.location(name))
        # Partition columns come back last; keep the order the schema gives.
        names = schema.fieldNames() if hasattr(schema, "fieldNames") else self.spark.createDataFrame([], schema).columns
        return table.select(*names)

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)
