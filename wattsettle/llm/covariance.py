"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame operations.

The estimator searches for the ``support`` fraction of a group whose covariance has the smallest determinant. It
starts from the coordinate-wise median and runs the concentration steps of Rousseeuw and Van Driessen
(1999): select the rows nearest to the current estimate and refit on them.

Groups form a hierarchy. After each step, a group's estimate is shrunk toward its parent's. The group's own weight
grows smoothly with its row count, so small groups are shrunk strongly and large groups very little.

A group's rows are never sorted or collected. Each step sums moments by group and narrow distance bin (``shell``),
with map-side aggregation, then includes bins in order of increasing distance, weighting the last one fractionally.
"""

import logging
import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    rint,
    struct,
    transform,
    when,
)

from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import extend, project
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch

log = logging.getLogger(__name__)

_SHELLS_PER_LOG_UNIT = 32
_CELLS_PER_NOISE = 16
_STANDARD_NORMAL_IQR = 1.349
_FIXED_COLUMNS = ("group", "parent", "group_rows", "own_share", "floors")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(4 * half_value) + 60)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _pairs(dim: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dim), 2))


def squared_distance(dim: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` given ``center`` and ``precision``, times ``weight``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dim + j}] * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
        for i, j in _pairs(dim)
    )
    return expr(f"weight * abs({' + '.join(terms)})")


def _with_precision_and_log_det(estimates: DataFrame, dim: int) -> DataFrame:
    """Add the inverse and log determinant of the row-major ``covariance`` matrix, using the sweep operator."""

    def sweep(acc: Column, k: Column) -> Column:
        matrix = acc["cells"]
        pivot = matrix[k * dim + k]

        def update_entry(entry: Column, index: Column) -> Column:
            i, j = (index / dim).cast("int"), index % dim
            eliminated = entry - matrix[i * dim + k] * matrix[k * dim + j] / pivot
            return (
                when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), entry / pivot)
                .otherwise(eliminated)
            )

        return struct(
            transform(matrix, update_entry).alias("cells"),
            (acc["log_det"] + F.log(pivot)).alias("log_det"),
        )

    initial_state = struct(col("covariance").alias("cells"), lit(0.0).alias("log_det"))
    swept = estimates.withColumn(
        "swept", aggregate(lit(list(range(dim))), initial_state, sweep)
    )
    precision = transform("swept.cells", lambda entry: -entry).alias("precision")
    return swept.select(
        *_FIXED_COLUMNS, "center", "covariance", precision, "swept.log_det"
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _diagonal_matrix_sql(values: Sequence[str]) -> str:
    return _array_sql(
        value if i == j else "0D"
        for i, value in enumerate(values)
        for j in range(len(values))
    )


def _initialize_from_medians(
    df: DataFrame, noise: Sequence[float], half_weight_rows: float
) -> DataFrame:
    """Initialize from medians, IQRs and tie counts, using histograms with bins much narrower than the noise."""
    axes = range(len(noise))
    bin_width = lit([sigma / _CELLS_PER_NOISE for sigma in noise])[col("axis")]
    values = df.select("group", "parent", posexplode("vector").alias("axis", "value"))
    histogram = values.groupBy(
        "group",
        "parent",
        "axis",
        (rint(col("value") / bin_width) * bin_width).alias("value"),
    ).count()
    axis_window = Window.partitionBy("group", "axis")
    cdf = F.sum("count").over(axis_window.orderBy("value")) / F.sum("count").over(
        axis_window
    )

    def aggregate_axis_stats(axis: int) -> Column:
        quartiles = [
            f"min(value) FILTER (WHERE axis = {axis} AND reached >= {q})"
            for q in (0.25, 0.5, 0.75)
        ]
        return expr(
            _array_sql([*quartiles, f"max(count - 1) FILTER (WHERE axis = {axis})"])
        ).alias(f"q{axis}")

    row_count = expr("sum(count) FILTER (WHERE axis = 0) AS group_rows")
    groups = histogram.withColumn("reached", cdf).groupBy("group", "parent")
    variances = [
        f"pow((q{i}[2] - q{i}[0]) / {_STANDARD_NORMAL_IQR}, 2) + {noise[i] ** 2}D"
        for i in axes
    ]
    initial_estimates = extend(
        groups.agg(row_count, *map(aggregate_axis_stats, axes)),
        own_share=f"1 / (1 + if(parent IS NULL, 1 / group_rows, pow({float(half_weight_rows)}D / group_rows, 2)))",
        floors=_array_sql(
            f"{noise[i] ** 2}D * pow(q{i}[3] / group_rows, 4)" for i in axes
        ),
        center=_array_sql(f"q{i}[1]" for i in axes),
        covariance=_diagonal_matrix_sql(variances),
    )
    return _with_precision_and_log_det(initial_estimates, len(noise))


def _run_concentration_step(
    df: DataFrame, estimates: DataFrame, dim: int, support: float
) -> DataFrame:
    """Compute each group's ``own_center`` and ``own_covariance`` from the rows nearest to its current estimate."""
    axes = range(dim)
    moments = {"w": "weight"} | {f"m{i}": f"weight * vector[{i}]" for i in axes}
    moments |= {
        f"m{i}_{j}": f"weight * vector[{i}] * vector[{j}]" for i, j in _pairs(dim)
    }
    distance_bin = floor(log1p(squared_distance(dim)) * _SHELLS_PER_LOG_UNIT).alias(
        "shell"
    )
    current = estimates.select("group", "group_rows", "center", "precision")
    bin_moments = (
        join_salted(
            df,
            current,
            ["group"],
            df.columns,
            counts=project(current, "group", count="group_rows"),
        )
        .groupBy("group", "group_rows", distance_bin)
        .agg(
            count("*").alias("n"),
            *[expr(f"sum({product}) AS {name}") for name, product in moments.items()],
        )
    )
    preceding_rows = F.sum("n").over(
        Window.partitionBy("group").orderBy("shell")
    ) - col("n")
    bin_weight = greatest(
        lit(0.0),
        least(lit(1.0), (support * col("group_rows") - preceding_rows) / col("n")),
    )
    means = (
        bin_moments.withColumn("taken", bin_weight)
        .groupBy("group")
        .agg(
            *[
                expr(f"sum(taken * {name}) / sum(taken * n) AS {name}")
                for name in moments
            ]
        )
    )
    # Trimming a normal sample underestimates its covariance; the consistency factor corrects this bias.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dim), dim + 2
    )
    entries = (
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j} / w)"
        for i in axes
        for j in axes
    )
    return project(
        means,
        "group",
        own_center=_array_sql(f"m{i} / w" for i in axes),
        own_covariance=_array_sql(entries),
    )


def _shrink_toward_parent(
    raw_estimates: DataFrame, previous: DataFrame, noise: Sequence[float]
) -> DataFrame:
    """Compute the moments of a mixture of each group's raw estimate and its parent's ``previous`` estimate."""
    dim = len(noise)
    parents = project(
        previous, parent="group", outer_center="center", outer_covariance="covariance"
    )
    with_parents = join_salted(
        previous.select(*_FIXED_COLUMNS), parents, ["parent"], ["group"], "left"
    )
    joined = extend(
        raw_estimates.join(with_parents, "group"),
        gap="zip_with(coalesce(outer_center, own_center), own_center, (around, own) -> around - own)",
        outer_covariance=f"coalesce(outer_covariance, {_diagonal_matrix_sql([f'{sigma ** 2}D' for sigma in noise])})",
    )
    i, j = f"int(k / {dim})", f"k % {dim}"
    group_term = (
        f"cell + if({i} = {j}, floors[{j}], 0) + (1 - own_share) * gap[{i}] * gap[{j}]"
    )
    shrunk_estimates = extend(
        joined,
        center="transform(own_center, (own, k) -> own + (1 - own_share) * gap[k])",
        covariance=f"""transform(
            own_covariance, (cell, k) -> own_share * ({group_term}) + (1 - own_share) * outer_covariance[k])""",
    )
    return _with_precision_and_log_det(shrunk_estimates, dim)


def fit_robust_covariance(
    df: DataFrame,
    scratch: Scratch,
    noise: Sequence[float],
    support: float = 0.75,
    half_weight_rows: float = 50,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Return ``center``, ``covariance``, ``precision``, ``log_det``, ``group_rows`` and ``own_share`` per ``group``.

    ``df`` has a non-null ``group``, a nullable ``parent`` group, a ``vector`` of doubles, and a positive
    inverse-variance ``weight``. Extra columns, such as an id, are only used for salting, to spread the identical
    vectors of a large group across tasks.

    A group with ``half_weight_rows`` rows is weighted equally with its parent. A root group is regularized with one
    pseudo-observation whose standard deviation per coordinate is the positive ``noise``. Otherwise, noise only
    inflates a coordinate's variance to the extent that the group has tied values in it, which would make the matrix
    singular. Iteration stops when no log determinant changes by more than ``tolerance``, or with a logged warning
    after ``max_steps``.
    """
    if not 0.5 <= support < 1 or min(*noise, half_weight_rows) <= 0:
        raise ValueError(
            "The support must be at least 0.5 and below 1, and the noise levels and half_rows positive."
        )
    estimates = scratch.keep(_initialize_from_medians(df, noise, half_weight_rows))
    for _ in range(max_steps):
        previous_log_dets = estimates.select("group", col("log_det").alias("before"))
        estimates = scratch.keep(
            _shrink_toward_parent(
                _run_concentration_step(df, estimates, len(noise), support),
                estimates,
                noise,
            )
        )
        if (
            join_lookup(estimates, previous_log_dets, "group")
            .where(f"abs(log_det - before) > {tolerance}")
            .isEmpty()
        ):
            break
    else:
        log.warning("The robust estimates were still moving after %d steps.", max_steps)
    return estimates
