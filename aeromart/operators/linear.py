"""Solve sparse linear systems, keeping both the matrix and the solution vector distributed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from aeromart.sources.scratch import materialize

MAX_STEPS = 1_000


def conjugate_gradients(
    entries: DataFrame, equations: DataFrame, tolerance: float
) -> DataFrame:
    """Solve a symmetric positive definite system and return the `value` of each `node`.

    `equations` holds each node's `diagonal` entry and right-hand side, `total`. `entries` holds the
    off-diagonal entries as `node`, `other` and `weight`. Uses Jacobi preconditioning and one
    matrix-vector product per iteration (Chronopoulos and Gear, 1989). Raises `ArithmeticError` if
    the true residual, relative to the right-hand side, ends up above ten times `tolerance`.
    """
    entries = materialize(entries)

    def multiply_by_matrix(df: DataFrame, vector_sql: str) -> DataFrame:
        joined = entries.join(
            df.selectExpr("node AS other", f"{vector_sql} AS factor"), "other"
        )
        row_sums = joined.groupBy("node").agg(expr("sum(weight * factor) AS product"))
        product = expr(f"diagonal * ({vector_sql}) + zeroifnull(product)")
        return (
            df.drop("product")
            .join(row_sums, "node", "left")
            .withColumn("product", product)
        )

    zeros = dict.fromkeys(["value", "direction", "effect"], lit(0.0))
    state = equations.withColumns({"residual": col("total").cast("double"), **zeros})
    terms = ("total * total", "residual * residual", "product * residual")
    prev_residual_sq = alpha = float("inf")
    for _ in range(MAX_STEPS):
        state = materialize(multiply_by_matrix(state, "residual / diagonal"))
        rhs_sq, residual_sq, curvature = state.selectExpr(
            *(f"sum({term} / diagonal)" for term in terms)
        ).first()
        if not residual_sq or residual_sq <= tolerance**2 * rhs_sq:
            break
        beta = residual_sq / prev_residual_sq
        prev_residual_sq = residual_sq
        alpha = residual_sq / (curvature - beta * residual_sq / alpha)
        direction = expr("residual / diagonal") + beta * col("direction")
        direction_product = col("product") + beta * col("effect")
        state = state.withColumns(
            {
                "direction": direction,
                "effect": direction_product,
                "value": col("value") + alpha * direction,
                "residual": col("residual") - alpha * direction_product,
            }
        )
    final_state = multiply_by_matrix(state, "value")
    (true_residual_sq,) = final_state.selectExpr(
        "sum(pow(total - product, 2) / diagonal)"
    ).first()
    if true_residual_sq and true_residual_sq > (10 * tolerance) ** 2 * rhs_sq:
        raise ArithmeticError(
            f"a relative residual of {(true_residual_sq / rhs_sq) ** 0.5:.1e} is left"
        )
    return state.select("node", "value")
