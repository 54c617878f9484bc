"""Define the holdout week that is excluded from training."""

from pyspark.sql import DataFrame

from chatterlake.plans.audience import WEEK_DAYS


def first_held_out_day(df: DataFrame, day_expr: str = "day") -> int:
    """Return the start of the seven-day period ending on the latest day in ``df``, in days since 1970-01-01."""
    return df.selectExpr(f"coalesce(max({day_expr}), 0)").first()[0] - WEEK_DAYS + 1
