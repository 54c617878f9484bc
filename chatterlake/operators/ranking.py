"""Skew-safe sorting, row numbering and ranking that never send an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlake.operators.joins import null_safe_join
from chatterlake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

MAX_RUNS_PER_KEY = 100_000
"""Maximum number of runs per key in a log before falling back to a sort, since one task sums all of a key's runs."""


def skew_safe_sort(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally while distributing large sets of tied rows across tasks.

    Ties are broken by source partition ID, which, unlike a random salt, is stable when a failed task is
    retried.
    """
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def number_rows_by_file_order(
    parquet_df: DataFrame,
    keys: Sequence[str],
    name: str,
    offsets: DataFrame | None = None,
) -> DataFrame:
    """Assign 1-based row numbers per key, in the physical order of a Parquet directory sorted by those keys.

    The row number is the row's position in its file plus the key's row count in earlier files, so the only window
    runs over one count per key and file. If ``parquet_df`` scans several directories, each is numbered separately.
    For rows that are not ordered by file name, ``offsets`` gives the amount to add to the positions in each run.
    """
    indexed = _with_file_position(parquet_df)
    offsets = _compute_file_offsets(indexed, keys) if offsets is None else offsets
    joined = null_safe_join(indexed, offsets, offsets.drop("_shift").columns)
    return joined.selectExpr(*parquet_df.columns, f"_index + _shift AS {name}")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    name: str,
    is_log: bool = False,
) -> DataFrame:
    """Add a bigint ``row_number`` for groups of any size. With no keys, number the entire table.

    Set ``is_log`` when ``rows`` scans Parquet files and ``order_by`` lists column names, ending in an integer offset.
    If each key is stored in runs of consecutive offsets, the rows are then neither sorted nor copied.
    """
    if is_log:
        *leading_cols, offset_col = order_by
        # Within a run, the difference between the log offset and the file row index is constant.
        log = rows.selectExpr(
            "*", f"try_subtract({offset_col}, _metadata.row_index) AS _run"
        )
        if (
            run_offsets := _compute_run_offsets(
                _with_file_position(log), keys, leading_cols
            )
        ) is not None:
            return number_rows_by_file_order(log, keys, name, run_offsets).drop("_run")
    return number_rows_by_file_order(
        materialize(skew_safe_sort(rows, [*keys, *order_by])), keys, name
    )


def _with_file_position(parquet_df: DataFrame) -> DataFrame:
    """Add each row's file path, its index in that file, and a hashed file ID for use as a compact join key."""
    indexed = parquet_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    return indexed.withColumn("_file_id", F.xxhash64("_file"))


def _compute_file_offsets(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    file_stats = indexed.groupBy("_file", *keys).agg(
        F.expr("count(*) AS _rows"), F.expr("max(_index) AS _last")
    )
    partition_by = ", ".join([r"regexp_replace(_file, r'[^/]+\z', '')", *keys])
    file_order = (
        r"int(regexp_extract(_file, r'/part-([0-9]+)[^/]*\z')), length(_file), _file"
    )
    return file_stats.selectExpr(
        "_file",
        *keys,
        f"sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY {file_order}) - _last AS _shift",
    )


def _compute_run_offsets(
    indexed: DataFrame, keys: Sequence[str], leading_cols: Sequence[str]
) -> DataFrame | None:
    """Return each log run's row number offset, or ``None`` if any key's runs have gaps, overlap or are too many."""
    run_keys = ["_file_id", *keys, *leading_cols, "_run"]
    agg_exprs = ("count(*) AS _rows", "min(_index) AS _first", "max(_index) AS _last")
    runs = materialize(indexed.groupBy(*run_keys).agg(*map(F.expr, agg_exprs)))
    is_fragmented = F.expr(
        f"bool_or(_run IS NULL OR _rows <= _last - _first) OR count(*) > {MAX_RUNS_PER_KEY}"
    )
    if (
        not runs.groupBy(*keys)
        .agg(is_fragmented.alias("_scattered"))
        .filter("_scattered")
        .isEmpty()
    ):
        return None

    start, end = (
        F.struct(*leading_cols, F.expr(f"_run + {bound} AS _offset"))
        for bound in ("_first", "_last")
    )
    window = Window.partitionBy(*keys).orderBy(start)
    offset = F.sum("_rows").over(window) - F.col("_last")
    overlaps = F.lag(end).over(window) >= start
    offsets = runs.withColumns({"_shift": offset, "_overlaps": overlaps})
    return (
        offsets.select(*run_keys, "_shift")
        if offsets.filter("_overlaps").isEmpty()
        else None
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, size: int
) -> DataFrame:
    """Return the top ``size`` rows per group, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {size}")


def top_n_with_share(
    rows: DataFrame, key: str, measure: str, tiebreaker: str, size: int, share: str
) -> DataFrame:
    """Return the top ``size`` rows per group by ``measure``, with each row's share of the group total."""
    rows = materialize(rows)
    totals = rows.groupBy(key).agg(F.expr(f"sum({measure}) AS _total"))
    top_rows = top_n_per_group(rows, [key], [F.desc(measure), tiebreaker], size)
    return (
        top_rows.join(totals, key)
        .withColumn(share, F.expr(f"{measure} / _total"))
        .drop("_total")
    )


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return the count (``size``) and exact ``median`` of the non-null values per key.

    Avoids Spark's built-in median, which holds all of a group's values in memory.
    """
    numbered = number_rows(
        rows.select(key, value).dropna(), [key], [value], "_position"
    )
    sizes = numbered.groupBy(key).agg(F.expr("count(*) AS size"))
    middle_rows = numbered.join(sizes, key).filter(
        "2 * _position BETWEEN size AND size + 2"
    )
    return middle_rows.groupBy(key, "size").agg(F.expr(f"avg({value}) AS median"))
