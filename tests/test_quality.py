"""Duration consistency against Python's datetime arithmetic."""

from datetime import datetime

from ridestats.plans import jobs


def _number(text):
    try:
        s = text.strip()
        if s.lower() in ("nan", "inf", "-inf", "infinity", "-infinity", "+inf") or "_" in s:
            return None
        return float(s)
    except (AttributeError, ValueError):
        return None


def test_duration_mismatch_matches_datetime(spark, sf01):
    fmt = "%m/%d/%Y %H:%M:%S"
    expected = set()
    for r in jobs.prepare_trips(spark, sf01).collect():
        duration = _number(r.tripduration)
        if duration is None:
            continue
        elapsed = int((datetime.strptime(r.stoptime, fmt) - datetime.strptime(r.starttime, fmt)).total_seconds())
        if abs(duration - elapsed) > 60:
            expected.add((r.source_file, r._c0, elapsed, duration - elapsed))
    got = {
        (r.source_file, r._c0, r.elapsed_seconds, r.difference)
        for r in jobs.duration_mismatch(spark, sf01).collect()
    }
    assert got == expected and got


def test_elapsed_time_ignores_daylight_saving(spark):
    from ridestats.functions import seconds_of_valid

    # Made-up times around a spring-forward night; no zone applies.
    df = spark.createDataFrame([("3/13/2016 01:59:00", "3/13/2016 03:01:00")], "a string, b string")
    assert df.select((seconds_of_valid("b") - seconds_of_valid("a")).alias("d")).first().d == 3720
