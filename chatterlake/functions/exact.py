"""Fixed-point aggregation and rounding.

Floating-point sums depend on row order, and rounding a double can break ties incorrectly. Scores have six
decimal places, so they are summed as integer millionths and divided with integer arithmetic. This makes
results deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _to_millionths(score: str) -> str:
    return f"CAST(rint(({score}) * 1e6) AS BIGINT)"


def fixed_point_divide(numerator: str, denominator: str, scale: int) -> Column:
    """Divide two integers, round half away from zero and scale the result down by ``10 ** scale``.

    Returns null if the denominator is zero.
    """
    rounding_offset = f"IF(({numerator}) < 0, -1, 1) * abs({denominator})"
    return F.expr(
        f"((2 * ({numerator}) + {rounding_offset}) div nullif(2 * ({denominator}), 0)) / 1e{scale}"
    )


def score_total(score: str, weight: str = "1") -> Column:
    """Aggregate function: sum ``score * weight`` in millionths. Partial sums can be combined later."""
    return F.expr(f"sum({_to_millionths(score)} * ({weight}))")


def mean_from_total(total: str, count: str) -> Column:
    """Compute the mean score, to three decimal places, from a :func:`score_total` and a count."""
    return fixed_point_divide(total, f"1000 * ({count})", 3)


def mean_score(score: str) -> Column:
    """Aggregate function: compute the mean score to three decimal places."""
    return mean_from_total(f"sum({_to_millionths(score)})", f"count({score})")


def percentage(count: str, total: str) -> Column:
    """Return ``count`` as a percentage of ``total``, to one decimal place."""
    return fixed_point_divide(f"1000 * ({count})", total, 1)


def percent_of_max(value: str, max_value: str) -> Column:
    """Return a bar width as an integer percentage of ``max_value``, rounded half up, or 0 if ``max_value`` is 0."""
    rounded = f"floor(try_divide(200L * ({value}) + ({max_value}), 2L * ({max_value})))"
    return F.expr(f"coalesce(try_cast({rounded} AS INT), 0)")


def row_count(df: DataFrame, condition: str = "true") -> Column:
    """Aggregate function: count rows matching a condition, weighted by ``repeats`` in a pre-aggregated table."""
    count_expr = "sum(repeats)" if "repeats" in df.columns else "count(*)"
    return F.expr(f"coalesce({count_expr} FILTER (WHERE {condition}), 0)")
