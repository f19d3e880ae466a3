"""Validity and conversion of trip times, weather dates and numeric text."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridestats.functions import iso_day, is_trip_time, is_weather_date, numeric, weather_day

VALID_TIMES = [
    "5/1/2016 00:00:03",
    "05/01/2016 00:00:03",
    "5/1/2016 0:0:3",
    "2/29/2016 00:00:00",
    "5/1/2016  00:00:03",
    "5/1/2016\t00:00:03",
    "5/ 1/2016 00:00:03",
    "3/13/2016 02:30:00",
    "5/1/2016 8:5:0",
    "12/31/2015 23:59:59",
    "5/1/2016\u00a000:00:03",
    "5/1/2016\u3000\x1c 00:00:03",
]
INVALID_TIMES = [
    " 5/1/2016 00:00:03",
    "5/1/2016 00:00:03 ",
    "",
    "5/1/2016 00:00",
    "5/1/2016 00:00:03.5",
    "5/1/16 00:00:03",
    "2/29/2015 00:00:00",
    "5/1/2016 24:00:00",
    "5/1/2016 23:59:60",
    "5/1/0000 00:00:00",
    "2016-05-01 10:00:00",
    "2/30/2016 10:00:00",
    "５/1/2016 00:00:03",
    "unknown",
    "5/1/2016 00:00:03\n",
]
VALID_DATES = ["2016-05-01", "2016-5-1", "2016-05- 1", "2016-5-4", "2016-02-29"]
INVALID_DATES = [
    "2016-05-01 00:00:00",
    "2016-05",
    "2016",
    " 2016-05-01",
    "0000-01-01",
    "2016-02-30",
    "05/01/2016",
    "",
    "2015-02-29",
]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trip_times(spark):
    assert _eval(spark, VALID_TIMES, is_trip_time) == [True] * len(VALID_TIMES)
    assert _eval(spark, INVALID_TIMES, is_trip_time) == [False] * len(INVALID_TIMES)
    assert _eval(spark, [None], is_trip_time) == [False]


def test_weather_dates(spark):
    assert _eval(spark, VALID_DATES, is_weather_date) == [True] * len(VALID_DATES)
    assert _eval(spark, INVALID_DATES, is_weather_date) == [False] * len(INVALID_DATES)
    assert _eval(spark, [None], is_weather_date) == [False]


def test_iso_day_takes_the_text_as_written(spark):
    texts = ["3/13/2016 02:30:00", "12/31/2015 23:59:59", "5/ 1/2016 8:5:0", "2/30/2016 1:1:1", "5/1２/２０１６ 8:5:0", "５/1/2016 8:5:0"]
    got = _eval(spark, texts, iso_day)
    assert got == ["2016-03-13", "2015-12-31", "2016-05-01", None, "2016-05-12", None]
    assert _eval(spark, ["2016-5-4", "2016-05-04", "05/04/2016"], weather_day) == ["2016-05-04", "2016-05-04", None]


def test_numeric_text(spark):
    values = ["461", "461.0", "-432", " 12 ", "", "n/a", "1,000", "1e3", ".5", "5.", "+7", "NaN", "1d", None, "\u00a09\t"]
    assert _eval(spark, values, numeric) == [
        461.0, 461.0, -432.0, 12.0, None, None, None, 1000.0, 0.5, 5.0, 7.0, None, None, None, 9.0
    ]


def _strptime_ok(text, fmt):
    try:
        datetime.strptime(text, fmt)
        return True
    except ValueError:
        return False


# Short texts built from the characters the two forms use, so that near misses
# (bad ranges, missing fields, stray spaces) are common.
_time_texts = st.text(alphabet="0123456789/: \t\u00a0\u3000\x1c\u2009", min_size=0, max_size=22)
_time_like = st.builds(
    lambda m, d, y, h, mi, s, sep: f"{m}/{d}/{y}{sep}{h}:{mi}:{s}",
    st.sampled_from(["1", "01", "2", "02", "9", "12", "13", "0", "00", " 5"]),
    st.sampled_from(["1", "01", "28", "29", "30", "31", "32", "0", " 7", "00", "2９", "3１", "０1", "５"]),
    st.sampled_from(["2016", "2015", "1900", "2000", "0000", "0001", "16", "20160", "２０１６", "19٠0", "𝟐𝟎15"]),
    st.sampled_from(["0", "00", "9", "23", "24", "019", "1９", "2３", "９"]),
    st.sampled_from(["0", "00", "59", "60", "5", "5９", "５", "５9"]),
    st.sampled_from(["0", "00", "59", "60", "61", "7", "٣", "4٣"]),
    st.sampled_from([" ", "  ", "\t", "", " \t ", "\u00a0", "\u2028", "\x1f", "\u200b"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(_time_texts, _time_like), min_size=1, max_size=60))
def test_trip_time_matches_strptime(spark, texts):
    got = _eval(spark, texts, is_trip_time)
    assert got == [_strptime_ok(t, "%m/%d/%Y %H:%M:%S") for t in texts]


_date_like = st.builds(
    lambda y, m, d: f"{y}-{m}-{d}",
    st.sampled_from(["2016", "2015", "2000", "1900", "0000", "16"]),
    st.sampled_from(["1", "01", "2", "02", "12", "13", "0", " 5"]),
    st.sampled_from(["1", "01", "28", "29", "30", "31", "32", "0", " 7"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="0123456789- ", max_size=12), _date_like), min_size=1, max_size=60))
def test_weather_date_matches_strptime(spark, texts):
    got = _eval(spark, texts, is_weather_date)
    assert got == [_strptime_ok(t, "%Y-%m-%d") for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE ,a\u00a0\t", max_size=10), min_size=1, max_size=50))
def test_numeric_matches_python_float(spark, texts):
    pattern = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)

    def expected(t):
        s = t.strip()
        return float(s) if pattern.fullmatch(s) else None

    assert _eval(spark, texts, numeric) == [expected(t) for t in texts]


@pytest.mark.parametrize("text", ["5/1/2016 00:00:03", "5/1/2016\t00:00:03"])
def test_validity_stays_in_the_jvm(spark, text):
    df = spark.createDataFrame([(text,)], "v string").select(is_trip_time("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_weather_day_of_padded_and_spaced_forms(spark):
    got = _eval(spark, ["2016-05- 1", "2016-5-04", "2016-12-31", "2016-02-29", "2015-02-29", None], weather_day)
    assert got == ["2016-05-01", "2016-05-04", "2016-12-31", "2016-02-29", None, None]
