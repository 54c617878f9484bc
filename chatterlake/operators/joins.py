"""Joins and unions for tables with nullable keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The join keys appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``current``, replacing rows with matching keys and inserting the rest."""
    unchanged = null_safe_join(current, changes.select(*keys), keys, "left_anti")
    return unchanged.unionByName(changes.select(*current.columns))


def lookup_array_items(
    df: DataFrame, items: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Look up each array element in a table of any size whose first column is its unique key.

    The matching rows are added as an array column, which is never longer than the input array.
    """
    key = lookup.columns[0]
    keyed = df.withColumn("_items", items).selectExpr(
        "*", "sha2(to_json(_items), 256) AS _list"
    )
    exploded = (
        keyed.select("_list", "_items")
        .distinct()
        .selectExpr("_list", f"explode(_items) AS {key}")
    )
    matches = (
        exploded.join(lookup, key)
        .groupBy("_list")
        .agg(F.collect_list(F.struct(*lookup.columns)).alias(output_col))
    )
    return keyed.join(matches, "_list", "left").drop("_items", "_list")


def densify_time_series(
    observations: DataFrame, series: DataFrame, time_axis: DataFrame, value_col: str
) -> DataFrame:
    """Return one row per series and time point, filling values missing from ``observations`` with 0.

    ``time_axis`` has a single column whose cardinality is bounded by the time range, not the data volume. Its values
    are sent to the tasks as one array and exploded per series. ``observations`` grows with the number of series, so
    it is never broadcast.
    """
    (time_col,) = time_axis.columns
    time_points = time_axis.select(F.collect_set(F.struct(time_col))).scalar()
    grid = series.withColumn("_points", time_points).selectExpr(
        *series.columns, "inline(_points)"
    )
    return null_safe_join(
        grid, observations.hint("merge"), grid.columns, "left"
    ).fillna({value_col: 0})
