"""Fixed-point solver for sparse linear systems, such as those over the airport route graph.

The matrix and vector stay distributed regardless of size. Each iteration joins and aggregates on
the same id, so it costs one shuffle. Several iterations run as one job that shuffles the matrix
only once.
"""

from functools import reduce
from itertools import product
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from airside.distributed.broadcast import broadcast_if_small
from airside.sources.scratch import materialize

STEPS_PER_JOB = 8


def solve_fixed_point(entries: DataFrame, tolerance: float) -> DataFrame:
    """Solve x = 1 + matrix * x to a relative ``tolerance``, returning ``id`` and ``value``.

    ``entries`` has a ``row``, a ``column`` and a non-negative ``weight``. The weights in each
    matrix column must sum to less than 1 to guarantee convergence.
    """
    ids = entries.select(explode(array("row", "column")).alias("id")).distinct()
    # A zero-weight self-loop on each id carries its previous iterates forward.
    self_loops = ids.select("id", "id", lit(0.0), lit(True))
    matrix = entries.select(
        "row", "column", "weight", lit(False).alias("is_own")
    ).union(self_loops)
    matrix = materialize(matrix, "matrix")
    vector = matrix.filter("is_own").select(
        F.col("row").alias("id"), lit(1.0).alias("x0")
    )
    matrix, previous_residual_sum = broadcast_if_small(matrix), np.inf
    while True:
        iterates = reduce(
            lambda acc, _: _add_iteration(acc, matrix), range(STEPS_PER_JOB), vector
        )
        vector, residual_sum, max_residual = _extrapolate(
            materialize(iterates, "steps")
        )
        # The maximum residual bounds the relative error of every value. If the residuals stop
        # decreasing, they have reached the limit of double precision.
        if max_residual <= tolerance or residual_sum >= previous_residual_sum:
            return vector.toDF("id", "value")
        previous_residual_sum = residual_sum


def _add_iteration(iterates: DataFrame, matrix: DataFrame) -> DataFrame:
    """Append the next iterate to the columns ``x0``, ``x1`` and so on."""
    iterate_cols = iterates.columns[1:]
    carry_exprs = [f"max(if(is_own, {name}, NULL)) AS {name}" for name in iterate_cols]
    next_expr = f"1 + sum(weight * {iterate_cols[-1]}) AS x{len(iterate_cols)}"
    joined = iterates.withColumnRenamed("id", "column").join(matrix, "column")
    return joined.groupBy(F.col("row").alias("id")).agg(
        *map(expr, [*carry_exprs, next_expr])
    )


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next starting vector, and the sum and maximum of the associated residuals.

    Uses the linear combination of iterates with the smallest residual norm (reduced rank
    extrapolation), which saves most iterations. Falls back to the last iterate if its residual
    is smaller.
    """
    num_steps = STEPS_PER_JOB
    values = [F.col(f"x{step}") for step in range(num_steps + 1)]
    residuals = [after - before for before, after in zip(values, values[1:])]
    index_pairs = product(range(num_steps), repeat=2)
    products = [f"sum((x{i + 1} - x{i}) * (x{j + 1} - x{j}))" for i, j in index_pairs]
    gram = np.nan_to_num(
        np.array(iterates.selectExpr(products).first(), float)
    ).reshape(num_steps, num_steps)
    coeffs = np.linalg.solve(
        gram / (gram.max() or 1) + 1e-14 * np.eye(num_steps), np.ones(num_steps)
    )

    def weighted_sum(columns: list[Column], weights: np.ndarray) -> Column:
        return reduce(
            add, (column * float(weight) for column, weight in zip(columns, weights))
        )

    candidates = [coeffs / coeffs.sum(), np.eye(num_steps)[-1]]
    abs_residuals = [F.abs(weighted_sum(residuals, weights)) for weights in candidates]
    norms = iterates.agg(
        *(norm(col) for col in abs_residuals for norm in (F.sum, F.max))
    ).first()
    norms = np.nan_to_num(np.array(norms, float)).reshape(2, 2)
    best = int(norms[:, 0].argmin())
    return (
        iterates.select("id", weighted_sum(values[1:], candidates[best]).alias("x0")),
        *norms[best],
    )
