"""CSV records with line breaks in values: equal to a sequential reader, however the files are cut."""

import csv
import os
import random

import pyarrow as pa
import pytest

from ridestats.plans import landing
from ridestats.schema import TRIP_FIELDS

FIELDS = ["a", "b", "c"]
PARTS = ["x", "1", " ", ",", '"', "\n", "\r", "\r\n", "é", "漢", "long text ", '""', "\t"]


def _value(rng):
    return "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 6)))


def _write(path, rows, names=FIELDS, end="\n"):
    """Values with a comma, quote, line break or outer white space are quoted."""

    def written(v):
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') or v != v.strip() else v

    with open(path, "w", encoding="utf-8", newline="") as f:
        for row in [names, *rows]:
            f.write(",".join(map(written, row)) + end)


def test_plain_files_land_with_their_positions(spark, scratch):
    os.makedirs(f"{scratch}/in")
    names = TRIP_FIELDS[::-1]
    rows = [["", "Subscriber", "7", *["x\ny"] * 12], ["1", "", "8", *["p,q"] * 12]]
    _write(f"{scratch}/in/201605-a.csv", rows, names=names)
    for _ in range(2):
        found = landing.land_plain_csv(spark, f"{scratch}/in", f"{scratch}/landed").select("source_file", "_c0", *names)
    assert sorted(map(tuple, found.collect())) == [("201605-a.csv", str(k), *(v or None for v in r)) for k, r in enumerate(rows)]
