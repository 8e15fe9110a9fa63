"""Minimum covariance determinant (MCD) estimation for many cohorts at once, without sampling.

The estimate is the mean and covariance of the subset of points whose covariance has the smallest
determinant. It is found with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999):
select the points closest to the current estimate and refit on them. Each covariance is regularized
by adding the identity (following Boudt et al., 2020), so a mostly constant feature cannot make it
singular. Scale the features so that a difference of 1 is negligible.

Points are stored in an array column named `point`. Matrices are flat arrays in row-major order.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lit,
    log1p,
    percentile_approx,
    rint,
    sort_array,
    struct,
)

from playtrace.sinks.workspace import Materializer

# A cohort has converged once a step lowers its log-determinant by less than this. The
# log-determinant is never negative, so convergence is guaranteed.
CONVERGENCE_TOLERANCE = 0.002

# To avoid a sort, points are ranked in log-scale buckets (shells) of squared distance, about 3% wide.
_SHELLS_PER_LOG_UNIT = 32

_MAX_BROADCAST_BYTES = 16 * 2**20


def fit_cohorts(
    points: DataFrame, n_dims: int, coverage: float, checkpoint: Materializer
) -> DataFrame:
    """Estimate `centre` and `precision` (inverse covariance) per `cohort` of materialized points.

    C-steps run in parallel from two initial estimates, the classical one and one based on medians
    and quartiles, and the result with the smaller determinant is kept. Each step is a single pass
    that pre-aggregates moments by distance bucket before the shuffle, so it tolerates cohort skew.
    """
    # Trimming a normal sample to its central `coverage` fraction scales its covariance by this factor.
    consistency = (
        chi_square_cdf(chi_square_quantile(coverage, n_dims), n_dims + 2) / coverage
    )
    bucket = floor(log1p(squared_distance(n_dims)) * _SHELLS_PER_LOG_UNIT).alias(
        "shell"
    )
    group_cols = ["cohort", "start", "size", "log_det"]

    active = checkpoint(_invert_scatter(_initial_estimates(points, n_dims), n_dims))
    active = active.withColumn("log_det", lit(math.inf))
    history = []
    while (n_active := active.count()) or not history:
        bucket_moments = (
            points.join(broadcast_if_small(active, n_active, n_dims), "cohort")
            .groupBy(*group_cols, bucket)
            .agg(_moments(n_dims))
            .groupBy(*group_cols)
            .agg(sort_array(collect_list(struct("shell", "moments"))).alias("shells"))
        )
        trimmed = bucket_moments.select(*group_cols, _trimmed_moments(coverage, n_dims))
        estimates = trimmed.select(
            "cohort",
            "start",
            "size",
            col("log_det").alias("was"),
            *_estimate_from_moments(n_dims, consistency),
        )
        history.append(checkpoint(_invert_scatter(estimates, n_dims)))
        active = (
            history[-1]
            .filter(col("was") - col("log_det") >= CONVERGENCE_TOLERANCE)
            .drop("was")
        )

    best = F.min(struct("log_det", "centre", "precision")).alias("best")
    best_estimates = reduce(DataFrame.union, history).groupBy("cohort").agg(best)
    return checkpoint(best_estimates.select("cohort", "best.centre", "best.precision"))


def broadcast_if_small(estimates: DataFrame, row_count: int, n_dims: int) -> DataFrame:
    """Add a broadcast hint if the estimates fit the size limit; otherwise joins with them shuffle."""
    row_bytes = 8 * (n_dims + 1) ** 2 + 256
    return (
        broadcast(estimates)
        if row_count * row_bytes <= _MAX_BROADCAST_BYTES
        else estimates
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from `centre`, given `precision`."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_dims + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the recurrence for the upper incomplete gamma function."""
    half_value = value / 2
    upper_tail = math.erfc(math.sqrt(half_value)) if dof % 2 else 0.0
    for k in range(dof % 2, dof, 2):
        upper_tail += (
            half_value ** (k / 2) * math.exp(-half_value) / math.gamma(k / 2 + 1)
        )
    return 1 - upper_tail


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _moments(n_dims: int) -> Column:
    """Sum the outer products of (1, point), giving the count, sums and sums of products."""
    factors = ["1D", *(f"point[{i}]" for i in range(n_dims))]
    sums = (f"sum({min(pair)} * {max(pair)})" for pair in product(factors, repeat=2))
    return expr(f"array({', '.join(sums)})").alias("moments")


def _trimmed_moments(coverage: float, n_dims: int) -> Column:
    """Sum the moments of the nearest `coverage` fraction of points, prorating the boundary bucket."""
    bucket_weight = (
        f"least(1, greatest(0, ({coverage}D * size - total[0]) / shell.moments[0]))"
    )
    return expr(
        f"""aggregate(shells, array_repeat(0D, {(n_dims + 1) ** 2}), (total, shell) ->
            zip_with(total, shell.moments, (so_far, more) -> so_far + more * {bucket_weight}))"""
    ).alias("moments")


def _estimate_from_moments(n_dims: int, consistency: float) -> list[Column]:
    """Derive the mean (`centre`) and consistency-corrected covariance (`scatter`) from `moments`."""
    indices = f"sequence(1, {n_dims})"
    covariance = f"""(moments[i * {n_dims + 1} + j] - moments[i] * moments[j] / moments[0])
        / moments[0] / {consistency}D"""
    return [
        expr(f"transform({indices}, i -> moments[i] / moments[0])").alias("centre"),
        expr(
            f"flatten(transform({indices}, i -> transform({indices}, j -> {covariance})))"
        ).alias("scatter"),
    ]


def _initial_estimates(points: DataFrame, n_dims: int) -> DataFrame:
    # Rounding makes the quartiles largely independent of the order in which sketches are merged.
    quartiles = (
        percentile_approx(rint(col("point")[i]), [0.25, 0.5, 0.75])
        for i in range(n_dims)
    )
    summaries = points.groupBy("cohort").agg(
        _moments(n_dims), array(*quartiles).alias("quartiles")
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    diagonal = """flatten(transform(quartiles, (q, i) ->
        transform(quartiles, (unused, j) -> if(i = j, pow((q[2] - q[0]) / 1.349, 2), 0))))"""
    robust = struct(
        lit("median").alias("start"),
        expr("transform(quartiles, q -> q[1])").alias("centre"),
        expr(diagonal).alias("scatter"),
    )
    classical = struct(lit("mean").alias("start"), *_estimate_from_moments(n_dims, 1.0))
    return summaries.select(
        "cohort", col("moments")[0].alias("size"), inline(array(robust, classical))
    )


def _invert_scatter(estimates: DataFrame, n_dims: int) -> DataFrame:
    """Replace `scatter` with the inverse (`precision`) and `log_det` of scatter plus identity.

    Uses in-place Gauss-Jordan elimination. The regularized matrix is positive definite, with no
    pivot below 1.
    """
    row = f"(place div {n_dims})"
    column = f"(place % {n_dims})"
    pivot = f"state.cells[k * {n_dims + 1}]"
    pivot_column_entry = f"state.cells[int({row} * {n_dims} + k)]"
    pivot_row_entry = f"state.cells[k * {n_dims} + {column}]"
    elimination = expr(f"""aggregate(
            sequence(0, {n_dims - 1}),
            named_struct(
                'cells', transform(scatter, (cell, place) -> cell + int({row} = {column})),
                'log_det', 0D),
            (state, k) -> named_struct(
                'cells', transform(state.cells, (cell, place) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - {pivot_column_entry} * {pivot_row_entry} / {pivot} END),
                'log_det', state.log_det + ln({pivot})))""")
    inverse = inline(array(elimination)).alias("precision", "log_det")
    return estimates.select("*", inverse).drop("scatter")
