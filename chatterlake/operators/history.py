"""Type 2 slowly changing dimension (SCD2) histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import HOUR
from chatterlake.sources.scratch import materialize


def build_scd2_history(
    observations: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per run of equal values: 1-based ``version_no``, ``valid_from``, ``valid_to`` (null if current).

    ``observations`` must have one non-null value per key and ``ts``. Runs are detected within each hour and then
    merged using one summary row per hour, so even a frequently changing hot key is distributed across tasks.
    """
    key_list = ", ".join(keys)
    hour_window = f"PARTITION BY {key_list}, hour ORDER BY ts"
    runs = materialize(
        observations.selectExpr(*keys, "ts", value_col, f"floor(ts / {HOUR}) AS hour")
        .selectExpr(
            "*", f"lag({value_col}) OVER ({hour_window}) <=> {value_col} AS repeats"
        )
        .filter("NOT repeats")
        .selectExpr(
            "* EXCEPT (repeats)",
            f"row_number() OVER ({hour_window}) AS run",
            f"lead(ts) OVER ({hour_window}) AS ends",
        )
    )
    hourly = runs.groupBy(*keys, "hour").agg(
        F.expr("count(*) AS runs"),
        F.expr(f"min_by({value_col}, ts) AS opening"),
        F.expr(f"max_by({value_col}, ts) AS closing"),
        F.expr("min(ts) AS first_run"),
        F.expr("min(ends) AS second_run"),
    )
    key_window = f"PARTITION BY {key_list} ORDER BY hour"
    later_hours_window = (
        f"{key_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = hourly.selectExpr(
        "*", f"int(lag(closing) OVER ({key_window}) <=> opening) AS continued"
    ).selectExpr(
        *keys,
        "hour",
        "continued",
        f"sum(runs - continued) OVER ({key_window}) - runs AS shift",
        f"min(IF(continued = 1, second_run, first_run)) OVER ({later_hours_window}) AS next_change",
    )
    changes = runs.join(offsets, [*keys, "hour"]).filter("run > continued")
    return changes.selectExpr(
        *keys,
        "shift + run AS version_no",
        value_col,
        "ts AS valid_from",
        "coalesce(ends, next_change) AS valid_to",
    )
