"""Multivariate outliers by the minimum covariance determinant, estimated for every group at once.

Of all subsets that hold a given share of a group's points, the one whose covariance has the smallest determinant is
nearly free of outliers, and points are judged by their Mahalanobis distance from it. The subset is found from three
robust starts by concentration steps: estimate, keep the nearest points, estimate again. Each step is one aggregation
over all points of all groups, so a group of any size is spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.tables import stored

#: A start's covariance is that of the standardised points z after one of these changes, which tame far points.
STARTS = {
    "tanh": lambda z, length: F.tanh(z),
    "sign": lambda z, length: F.coalesce(F.try_divide(z, length), F.lit(0.0)),
    "nearest": lambda z, length: F.coalesce(F.try_divide(z, F.greatest(length * length, F.lit(1.0))), F.lit(0.0)),
}
#: Ranks of distances are exact to one in so many.
RANK_ACCURACY = 10_000
MAX_STEPS = 12


def chi_square_cdf(x: float, degrees: int) -> float:
    """Probability that a chi-square variable is at most `x`, by the series of the incomplete gamma function."""
    half, a = x / 2, degrees / 2
    term = total = math.exp(a * math.log(half) - half - math.lgamma(a + 1)) if half > 0 else 0.0
    n = a
    while term > total * 1e-15:
        n += 1
        term *= half / n
        total += term
    return min(total, 1.0)


def chi_square_quantile(probability: float, degrees: int) -> float:
    low, high = 0.0, 1000.0 + 10 * degrees
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, degrees) < probability else (low, middle)
    return high


def _pairs(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i + 1)]


def _moments(points: list[Column]) -> list[Column]:
    """Aggregates for means `m0`, ... and covariances `c0_0`, `c1_0`, ..."""
    means = [F.avg(x).alias(f"m{i}") for i, x in enumerate(points)]
    return means + [F.covar_pop(points[i], points[j]).alias(f"c{i}_{j}") for i, j in _pairs(len(points))]


def _with_roots(estimates: DataFrame, spreads: list[float]) -> DataFrame:
    """Adds the triangular root `l` of every covariance, and the logarithm of its determinant.

    No standard deviation is taken to be below that in `spreads`: a statistic that most points share would have none.
    """
    n = len(spreads)
    for i, j in _pairs(n):
        rest = F.col(f"c{i}_{j}") if i > j else F.greatest(F.col(f"c{i}_{i}"), F.lit(spreads[i] ** 2))
        for k in range(j):
            rest = rest - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
        # Rounding may leave the last part of a variance at zero or below.
        root = F.sqrt(F.greatest(rest, F.lit((spreads[i] / 100) ** 2))) if i == j else rest / F.col(f"l{j}_{j}")
        estimates = estimates.withColumn(f"l{i}_{j}", root)
    return estimates.withColumn("log_determinant", sum((2 * F.ln(f"l{i}_{i}") for i in range(n)), F.lit(0.0)))


def _distance(columns: list[str]) -> Column:
    """Squared Mahalanobis distance of a point from the estimate in the same row."""
    parts: list[Column] = []
    for i, x in enumerate(columns):
        rest = F.col(x) - F.col(f"m{i}")
        for k, part in enumerate(parts):
            rest = rest - F.col(f"l{i}_{k}") * part
        parts.append(rest / F.col(f"l{i}_{i}"))
    return sum((p * p for p in parts), F.lit(0.0))


def _starts(points: DataFrame, groups: list[str], columns: list[str], spreads: list[float]) -> DataFrame:
    """One estimate per group and start: medians as the centre, covariances of the tamed points."""
    median = lambda x: F.percentile_approx(x, F.lit(0.5), F.lit(RANK_ACCURACY))
    centres = points.groupBy(*groups).agg(*[median(x).alias(f"m{i}") for i, x in enumerate(columns)])
    from_centre = points.join(centres, groups)
    spread = from_centre.groupBy(*groups).agg(
        *[F.greatest(1.4826 * median(F.abs(F.col(x) - F.col(f"m{i}"))), F.lit(spreads[i])).alias(f"s{i}") for i, x in enumerate(columns)]
    )
    scales = stored(centres.join(spread, groups), "outliers")
    z = [(F.col(x) - F.col(f"m{i}")) / F.col(f"s{i}") for i, x in enumerate(columns)]
    standard = points.join(scales, groups).select(*groups, *[v.alias(f"z{i}") for i, v in enumerate(z)])
    z = [F.col(f"z{i}") for i in range(len(columns))]
    length = F.sqrt(sum((v * v for v in z), F.lit(0.0)))
    tamed = standard.groupBy(*groups).agg(
        *[F.covar_pop(tame(z[i], length), tame(z[j], length)).alias(f"{start}{i}_{j}") for start, tame in STARTS.items() for i, j in _pairs(len(z))]
    )
    by_start = F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), *[(F.col(f"{start}{i}_{j}") * F.col(f"s{i}") * F.col(f"s{j}")).alias(f"c{i}_{j}") for i, j in _pairs(len(z))])
        for start in STARTS
    ])).alias("e")
    means = [f"m{i}" for i in range(len(columns))]
    return tamed.join(scales, groups).select(*groups, *means, by_start).select(*groups, *means, "e.*")


def robust_estimates(points: DataFrame, groups: list[str], least_spread: dict[str, float], share: float = 0.75) -> DataFrame:
    """One row per group: means `m`, and the triangular root `l` of the covariance of its most compact `share` of points.

    `least_spread` names the columns of numbers, each with the smallest standard deviation that it is taken to have.
    These and `groups` must hold no nulls. The covariance is enlarged so that it is right for
    points that are normally distributed.
    """
    columns, spreads = list(least_spread), list(least_spread.values())
    n, by_start = len(columns), [*groups, "start"]
    estimates = stored(_with_roots(_starts(points, groups, columns, spreads), spreads), "outliers")
    before = None
    for _ in range(MAX_STEPS):
        measured = points.join(estimates, groups).select(*by_start, *columns, _distance(columns).alias("distance"))
        limits = measured.groupBy(*by_start).agg(F.percentile_approx("distance", F.lit(share), F.lit(RANK_ACCURACY)).alias("limit"))
        nearest = measured.join(limits, by_start).where("distance <= limit")
        moments = nearest.groupBy(*by_start).agg(*_moments([F.col(x) for x in columns]))
        estimates = stored(_with_roots(moments, spreads), "outliers")
        now = estimates.agg(F.sum("log_determinant")).first()[0]
        if now is None or (before is not None and now > before - 1e-3):
            break
        before = now
    best = estimates.groupBy(*groups).agg(F.min_by(F.struct(*[c for c in estimates.columns if c not in groups]), F.struct("log_determinant", "start")).alias("e"))
    enlarged = math.sqrt(share / chi_square_cdf(chi_square_quantile(share, n), n + 2))
    return best.select(*groups, *[f"e.m{i}" for i in range(n)], *[(F.col(f"e.l{i}_{j}") * enlarged).alias(f"l{i}_{j}") for i, j in _pairs(n)])


def squared_distances(points: DataFrame, estimates: DataFrame, groups: list[str], columns: list[str]) -> DataFrame:
    """The points with their squared Mahalanobis `distance`; it is null for a group without an estimate."""
    return points.join(estimates, groups, "left").select(*points.columns, _distance(columns).alias("distance"))
