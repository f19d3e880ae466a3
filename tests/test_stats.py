"""Sketches and fits against exact computations on the same rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from ridestats.operators import stats
from ridestats.plans import jobs


def test_quantiles_hit_the_exact_positions(spark, sf01):
    got = {r.weather_date: r for r in jobs.daily_duration_quantiles_approx(spark, sf01).collect()}
    trips = jobs.prepare_trips(spark, sf01).select("weather_date", F.col("tripduration"))
    exact = {}
    for r in trips.collect():
        try:
            v = float(r.tripduration.strip())
        except (AttributeError, ValueError):
            continue
        if r.tripduration.strip().lower() in ("nan", "inf", "-inf", "infinity"):
            continue
        exact.setdefault(r.weather_date, []).append(v)
    assert set(got) == set(exact)
    for day, values in exact.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_distinct_bikes_within_five_percent(spark, sf01):
    got = {r.weather_date: r for r in jobs.daily_distinct_bikes_approx(spark, sf01).collect()}
    exact = (
        jobs.prepare_trips(spark, sf01)
        .groupBy("weather_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("bikeid").alias("bikes"))
        .collect()
    )
    for r in exact:
        assert got[r.weather_date].trips == r.trips
        assert abs(got[r.weather_date].distinct_bikes - r.bikes) <= 0.05 * r.bikes


def test_fits_match_numpy(spark):
    rng = np.random.default_rng(7)
    x1 = rng.normal(15, 8, 200)
    x2 = rng.gamma(1.5, 3, 200)
    y = 300 + 12 * x1 - 20 * x2 + rng.normal(0, 5, 200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    line = stats.line_fit(df, "x1", "y").first()
    slope, intercept = np.polyfit(x1, y, 1)
    assert math.isclose(line.slope, slope, rel_tol=1e-9)
    assert math.isclose(line.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(line.r2, np.corrcoef(x1, y)[0, 1] ** 2, rel_tol=1e-9)
    plane = stats.plane_fit(df, "y", "x1", "x2").first()
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(200), x1, x2]), y, rcond=None)
    assert np.allclose([plane.intercept, plane.coef_1, plane.coef_2], coef, rtol=1e-9)
    corr = stats.correlation(df, "x1", "y").first()
    assert math.isclose(corr.pearson_r, np.corrcoef(x1, y)[0, 1], rel_tol=1e-9)


def test_degenerate_fits_are_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (1.0, 4.0, 5.0)], "x1 double, x2 double, y double")
    assert stats.line_fit(df, "x1", "y").first().slope is None
    assert stats.correlation(df, "x1", "y").first().pearson_r is None
    dependent = spark.createDataFrame([(float(i), 2.0 * i, float(i * i)) for i in range(5)], "x1 double, x2 double, y double")
    assert stats.plane_fit(dependent, "y", "x1", "x2").first().intercept is None


def test_hourly_rides_add_up_to_daily_rides(spark, sf001):
    hourly = jobs.hourly_rides(spark, sf001)
    assert hourly.where(~F.col("start_hour").between(0, 23) | F.col("start_hour").isNull()).count() == 0
    per_day = hourly.groupBy("weather_date").agg(F.sum("ride_count").alias("ride_count"))
    assert sorted(per_day.collect()) == sorted(jobs.daily_rides(spark, sf001).collect())
