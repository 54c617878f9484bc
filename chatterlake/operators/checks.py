"""Key constraint checks for any table and column.

Each check returns one row per violating value, with ``bad_value`` (cast to string) and its ``row_count``. An empty
result means the check passed.
"""

from pyspark.sql import DataFrame

from chatterlake.functions.exact import row_count


def check_unique(table: DataFrame, column: str) -> DataFrame:
    """Return non-null values that occur more than once."""
    return _format_violations(
        _value_counts(table, column).filter("value IS NOT NULL AND count > 1")
    )


def check_not_null(table: DataFrame, column: str) -> DataFrame:
    """Return a single violation row if the column contains nulls."""
    return _format_violations(_value_counts(table, column).filter("value IS NULL"))


def check_relationship(
    table: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign keys missing from the parent table. Aggregating before the join avoids skew."""
    counts = _value_counts(table, column).filter("value IS NOT NULL")
    return _format_violations(
        counts.join(
            parent.select(parent[parent_key].alias("value")), "value", "left_anti"
        )
    )


def _value_counts(table: DataFrame, column: str) -> DataFrame:
    return table.groupBy(table[column].alias("value")).agg(
        row_count(table).alias("count")
    )


def _format_violations(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("string(value) AS bad_value", "count AS row_count")
