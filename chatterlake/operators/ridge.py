"""Ridge regression on sparse binary features, with the weights stored in a distributed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.sources.scratch import IterationCheckpointer, materialize


def fit_ridge(examples: DataFrame, l2_penalty: float, tolerance: float) -> DataFrame:
    """Fit a ``weight`` per ``feature``, minimising squared error plus ``l2_penalty`` times the squared weights.

    ``examples`` has one row per ``example`` and active ``feature``. Each example represents ``repeats`` identical
    rows whose targets sum to ``target``. No intercept is fitted.

    Solves the normal equations by conjugate gradients with a Jacobi (diagonal) preconditioner. The normal matrix is
    never built, so no feature pairs are generated, and each iteration collects only a few sums to the driver.
    Iteration stops when every weight is provably within ``tolerance`` of the optimum.
    """
    with_counts = materialize(
        examples.selectExpr("*", "count(*) OVER (PARTITION BY example) AS features")
    )
    multi_feature_examples = with_counts.filter("features > 1").select(
        "example", "feature", "repeats"
    )

    # Single-feature examples contribute only to the diagonal. That term, `alone`, is a lower bound on the matrix.
    state = with_counts.groupBy("feature").agg(
        F.expr(f"{l2_penalty}D + sum(repeats) AS diagonal"),
        F.expr(f"{l2_penalty}D + sum(IF(features = 1, repeats, 0)) AS alone"),
        F.expr("sum(target) AS residual"),
    )
    checkpointer = IterationCheckpointer()
    state = checkpointer.materialize(state).selectExpr(
        "*", "0D AS weight", "residual / diagonal AS direction"
    )
    while True:
        state = checkpointer.materialize(
            _with_normal_matrix_product(state, multi_feature_examples)
        )
        error_bound, residual_sq, curvature, cross_term, product_sq = state.selectExpr(
            "coalesce(sum(residual * residual / alone), 0)",
            "sum(residual * residual / diagonal)",
            "sum(direction * product)",
            "sum(residual * product / diagonal)",
            "sum(product * product / diagonal)",
        ).first()
        if error_bound <= l2_penalty * tolerance**2:
            return state.select("feature", "weight")
        step_size = residual_sq / curvature
        beta = (
            max(
                residual_sq - 2 * step_size * cross_term + step_size**2 * product_sq,
                0.0,
            )
            / residual_sq
        )
        residual = f"residual - {step_size!r}D * product"
        state = state.selectExpr(
            "feature",
            "diagonal",
            "alone",
            f"{residual} AS residual",
            f"weight + {step_size!r}D * direction AS weight",
            f"({residual}) / diagonal + {beta!r}D * direction AS direction",
        )


def _with_normal_matrix_product(
    state: DataFrame, multi_feature_examples: DataFrame
) -> DataFrame:
    """Add ``product``, the normal matrix multiplied by the ``direction`` vector."""
    predictions = multi_feature_examples.join(
        state.select("feature", "direction"), "feature"
    ).selectExpr(
        "feature", "repeats * sum(direction) OVER (PARTITION BY example) AS prediction"
    )
    prediction_sums = predictions.groupBy("feature").agg(
        F.expr("sum(prediction) AS pull")
    )
    product = "alone * direction + coalesce(pull, 0) AS product"
    return state.join(prediction_sums, "feature", "left").selectExpr(
        "* EXCEPT (pull)", product
    )
