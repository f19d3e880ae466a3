"""Statistics over daily figures: correlation, least-squares fits, sketches.

Every statistic is a single distributed aggregation: moments are combined
per partition and merged, so no point set is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pearson(x: str, y: str):
    """Pearson r from population moments; null, not an error, when a variance is zero."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def correlation(points: DataFrame, x: str, y: str) -> DataFrame:
    """One row: days (points) and pearson_r; null below 2 points or for a constant variable."""
    varies = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return points.agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varies, _pearson(x, y)).alias("pearson_r"),
    )


def line_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope * x, with r2; null when x does not vary."""
    fits = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x))
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    r2 = F.when(F.min(y) < F.max(y), F.pow(_pearson(x, y), 2))
    return points.agg(
        F.count(F.lit(1)).alias("days"),
        F.when(fits, slope).alias("slope"),
        F.when(fits, F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(fits, r2).cast("double").alias("r2"),
    )


def plane_fit(points: DataFrame, y: str, x1: str, x2: str, names=("coef_1", "coef_2")) -> DataFrame:
    """Least squares y = intercept + b1 * x1 + b2 * x2 from centred moments.

    The coefficients are null when 1, x1 and x2 are linearly dependent over
    the points, detected as a vanishing determinant of the centred moment matrix.
    """
    s11, s22, s12 = F.var_pop(x1), F.var_pop(x2), F.covar_pop(x1, x2)
    s1y, s2y = F.covar_pop(x1, y), F.covar_pop(x2, y)
    det = s11 * s22 - s12 * s12
    solvable = (F.count(F.lit(1)) >= 3) & (det > F.lit(1e-12) * s11 * s22)
    b1 = F.try_divide(s1y * s22 - s2y * s12, det)
    b2 = F.try_divide(s2y * s11 - s1y * s12, det)
    return points.agg(
        F.count(F.lit(1)).alias("days"),
        F.when(solvable, F.avg(y) - b1 * F.avg(x1) - b2 * F.avg(x2)).alias("intercept"),
        F.when(solvable, b1).alias(names[0]),
        F.when(solvable, b2).alias(names[1]),
    )


def daily_quantiles(values: DataFrame, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per day: n, and approximate median and 90th percentile of ``value``.

    ``percentile_approx`` keeps a mergeable sketch per day whose rank error is
    at most n / accuracy, and returns an actual value of the day.
    """
    numeric = values.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        numeric.groupBy("weather_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("weather_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def daily_distinct(trips: DataFrame, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact trips and a HyperLogLog++ estimate ``out`` of distinct non-null ``value``.

    The sketches are merged across partitions, so memory per day stays fixed
    however many trips the day holds.
    """
    return trips.groupBy("weather_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(value, rsd).alias(out),
    )
