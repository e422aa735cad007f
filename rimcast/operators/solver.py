"""A solver for large symmetric positive definite linear systems with one unknown per DataFrame row."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.runtime import materialize

TOLERANCE = 1e-9
MAX_ITERATIONS = 10_000


def conjugate_gradients(
    unknowns: DataFrame, with_pull: Callable[[DataFrame], DataFrame], penalty: float
) -> DataFrame:
    """Solve the system whose right-hand side is the ``residual`` column, and add the solution as ``effect``.

    ``with_pull`` adds ``scaled``, the preconditioned residual, and ``pull``, the system matrix times ``scaled``.
    ``penalty`` is the regularization term on the diagonal, so a residual divided by it estimates the error.
    Uses the Chronopoulos-Gear variant, which needs only one global aggregation per iteration.
    """
    state = unknowns.withColumns(
        dict.fromkeys(("effect", "direction", "image"), F.lit(0.0))
    )
    prev_gamma, alpha = math.inf, 1.0
    for _ in range(MAX_ITERATIONS):
        state = materialize(with_pull(state))
        gamma, delta, max_residual, max_effect = state.selectExpr(
            "sum(residual * scaled)",
            "sum(pull * scaled)",
            "max(abs(residual))",
            "max(abs(effect))",
        ).first()
        if max_residual is None or max_residual / penalty <= TOLERANCE * max(
            1.0, max_effect
        ):
            return state
        if not math.isfinite(gamma):
            raise ArithmeticError("The values are too large to solve for")
        beta = gamma / prev_gamma
        prev_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction = F.col("scaled") + beta * F.col("direction")
        direction_matvec = F.col("pull") + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_matvec,
        }
        state = state.withColumns(
            {"direction": direction, "image": direction_matvec, **updates}
        ).drop("scaled", "pull")
    raise ArithmeticError(f"The effects did not converge in {MAX_ITERATIONS} steps")
