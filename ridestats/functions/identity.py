"""Stable row ids and landing file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_id(*cols: str | Column) -> Column:
    """A stable text id decided only by the given key columns.

    SHA-256 of the JSON encoding of the key: equal keys give equal ids on every
    run and partitioning, and the encoding keeps ('a,b', 'c') apart from
    ('a', 'b,c'). 256 bits keep accidental collisions out of reach at any
    table size, unlike 64-bit hashes.
    """
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def trip_landing_name(period_start: str | Column, shard: str | Column) -> Column:
    """``{yyyyMM}-bikeshare-tripdata-{shard:04d}.csv`` for a trip request; null if a field is null."""
    start = F.col(period_start) if isinstance(period_start, str) else period_start
    part = F.col(shard) if isinstance(shard, str) else shard
    yyyymm = F.concat(F.substring(start, 1, 4), F.substring(start, 6, 2))
    name = F.format_string("%s-bikeshare-tripdata-%04d.csv", yyyymm, part)
    return F.when(start.isNotNull() & part.isNotNull(), name)


def weather_landing_name(
    station: str | Column, period_start: str | Column, period_end: str | Column
) -> Column:
    """``weather_{station}_{start}_{end}.csv`` for a weather request."""
    return F.concat(
        F.lit("weather_"), station, F.lit("_"), period_start, F.lit("_"), period_end, F.lit(".csv")
    )
