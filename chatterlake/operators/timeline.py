"""As-of joins, range aggregations and interval joins on DataFrames with a time column ``ts``.

Partitioning a window by key alone would send a hot key to a single task. These windows are partitioned by key *and*
time block, with one row per timestamp, so their size is bounded regardless of data volume. Everything else is an
equi-join, whose skewed partitions Spark can split. Except for :func:`join_intervals`, which outputs every matching
pair, these operators scale linearly even when both sides are dense.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import HOUR
from chatterlake.operators.joins import union_all
from chatterlake.session import get_shuffle_partitions
from chatterlake.sources.scratch import materialize

BLOCK_SECONDS = 900
SPANS_PER_BUCKET = 32
MAX_BUCKETS_PER_INTERVAL = 1000
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _block_id_expr(time_expr: str, width: float = BLOCK_SECONDS) -> str:
    return f"floor(({time_expr}) / {width}D)"


def _explode_blocks_expr(start: str, end: str, width: float = BLOCK_SECONDS) -> str:
    return f"explode(sequence({_block_id_expr(start, width)}, {_block_id_expr(end, width)}))"


def asof_join(
    df: DataFrame,
    samples: DataFrame,
    key: str,
    value_col: str,
    tolerance: int,
    strictly_before: bool = False,
) -> DataFrame:
    """Add to each row the value of its key's latest sample, looking back at most ``tolerance`` seconds.

    ``samples`` must have one row per key and timestamp. Rows with no match, a null key or a null timestamp get null.

    Each sample is valid for a time span, and rows are joined to spans by time bucket. Dense samples are assigned to
    a level with narrower buckets, so each row is compared with few spans regardless of the sampling rate. Each level
    in use costs one join; regular polling needs only the first level.
    """
    with_leads = _with_lead_times(
        samples.dropna(subset=[key, "ts"]),
        key,
        tolerance,
        _next=1,
        _crowd=SPANS_PER_BUCKET,
    )
    level_expr = (
        f"coalesce(ceil(log({SPANS_PER_BUCKET}, {tolerance} / (_crowd - ts))), 0)"
    )
    spans = materialize(
        with_leads.selectExpr(
            f"{key} AS _key",
            f"{value_col} AS _value",
            "ts AS _from",
            "_next",
            f"{level_expr} AS _level",
        )
    )
    start_op, end_op = (">", "<=") if strictly_before else (">=", "<")
    in_span = f"ts {start_op} _from AND ts - _from <= {tolerance} AND (_next IS NULL OR ts {end_op} _next)"
    matched = df.withColumn(
        value_col, F.lit(None).cast(samples.schema[value_col].dataType)
    )
    for (level,) in sorted(spans.select("_level").distinct().collect()):
        width = tolerance / SPANS_PER_BUCKET**level
        buckets_expr = _explode_blocks_expr(
            "_from", f"coalesce(_next, _from + {tolerance})", width
        )
        bucketed = spans.filter(f"_level = {level}").selectExpr(
            "*", f"{buckets_expr} AS _cell"
        )
        joined = matched.join(
            bucketed,
            F.expr(
                f"{key} = _key AND {_block_id_expr('ts', width)} = _cell AND {in_span}"
            ),
            "left",
        )
        matched = joined.selectExpr(
            *df.columns, f"coalesce({value_col}, _value) AS {value_col}"
        )
    return matched


def with_next_time(samples: DataFrame, key: str, tolerance: int) -> DataFrame:
    """Add ``next_ts``, the timestamp of the key's next sample if it is within ``tolerance`` seconds."""
    return _with_lead_times(samples, key, tolerance, next_ts=1)


def _with_lead_times(
    samples: DataFrame, key: str, tolerance: int, **offsets: int
) -> DataFrame:
    """Add a ``lead(ts, n)`` column for each ``name=n`` in ``offsets``, null if more than ``tolerance`` ahead."""
    exploded = samples.selectExpr(
        "*", f"{_explode_blocks_expr(f'ts - {tolerance}', 'ts')} AS _block"
    )
    window = f"PARTITION BY {key}, _block ORDER BY ts"
    with_leads = exploded.selectExpr(
        "*",
        *(f"lead(ts, {n}) OVER ({window}) AS {name}" for name, n in offsets.items()),
    )
    bounded_leads = (
        f"IF({name} - ts <= {tolerance}, {name}, NULL) AS {name}" for name in offsets
    )
    return with_leads.filter(f"_block = {_block_id_expr('ts')}").selectExpr(
        *samples.columns, *bounded_leads
    )


def cumulative_sums_asof(
    probes: DataFrame, points: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Add to each probe row the cumulative sums of ``measures`` over all earlier points with the same key.

    Each probe has a ``ts`` and an ``inclusive`` flag that controls whether points at exactly ``ts`` are included.
    The sum over any range is the difference between two probes. Keys and timestamps must not be null.
    """
    point_sums = points.groupBy(key, "ts").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in measures)
    )
    events = union_all(
        [
            probes.selectExpr("*", "IF(inclusive, 1, -1) AS _turn"),
            point_sums.selectExpr("*", "0 AS _turn"),
        ]
    )
    events = events.selectExpr("*", f"{_block_id_expr('ts')} AS _block")
    window = f"PARTITION BY {key}, _block ORDER BY ts, _turn"
    running_sums = events.selectExpr(
        *probes.columns,
        "_block",
        "_turn <> 0 AS _is_probe",
        f"lead(_turn) OVER ({window}) IS NULL AS _is_last",
        *(
            f"sum(coalesce({name}, 0)) OVER ({window} {_CUMULATIVE_FRAME}) AS {name}"
            for name in measures
        ),
    )
    partial_sums = materialize(running_sums.filter("_is_probe OR _is_last"))
    block_offsets = partial_sums.filter("_is_last").selectExpr(
        key,
        "_block",
        *(
            f"sum({name}) OVER (PARTITION BY {key} ORDER BY _block) - {name} AS _carried_{name}"
            for name in measures
        ),
    )
    totals = (f"{name} + _carried_{name} AS {name}" for name in measures)
    return (
        partial_sums.filter("_is_probe")
        .join(block_offsets, [key, "_block"])
        .selectExpr(*probes.columns, *totals)
    )


def sum_in_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    measure: str,
    start: str,
    end: str,
    include_end: bool,
) -> DataFrame:
    """Sum ``measure`` over the points that fall in each range and share its key. ``ranges`` must be distinct.

    ``start`` and ``end`` are SQL expressions evaluated on ``ranges``. The start is always exclusive.
    """
    probes = ranges.selectExpr(
        key,
        "struct(*) AS _range",
        f"double({start}) AS _after",
        f"double({end}) AS _until",
    )
    endpoints_expr = f"stack(2, -1, _after, true, 1, _until, {include_end}) AS (_sign, ts, inclusive)"
    probes = probes.selectExpr(key, "_range", endpoints_expr)
    totals = cumulative_sums_asof(probes, points, key, [measure]).selectExpr(
        "_range.*", f"_sign * {measure} AS _signed"
    )
    return totals.groupBy(*ranges.columns).agg(F.expr(f"sum(_signed) AS {measure}"))


def max_in_spans(
    spans: DataFrame, points: DataFrame, key: str, value_col: str, width: int
) -> DataFrame:
    """Add to each span the maximum value of its key's points in ``[ts, ts + width)``. ``spans`` must be distinct.

    Blocks have the same width as spans, so each span covers a suffix of one block and a prefix of the next. Their
    maxima are computed as running maxima, one in each direction.
    """
    endpoints = spans.selectExpr(
        key,
        "struct(*) AS _span",
        f"stack(2, true, ts, false, ts + {width}) AS (_opens, _at)",
    )
    events = union_all([endpoints, points.selectExpr(key, "ts AS _at", value_col)])
    events = events.selectExpr(
        "*", f"{_block_id_expr('_at', width)} AS _block", "_opens IS NULL AS _is_point"
    )
    prefix_max = f"max({value_col}) OVER (PARTITION BY {key}, _block ORDER BY _at, _is_point {_CUMULATIVE_FRAME})"
    suffix_max = f"max({value_col}) OVER (PARTITION BY {key}, _block ORDER BY _at DESC, _is_point DESC {_CUMULATIVE_FRAME})"
    maxima = events.selectExpr(
        "_span.*", "_is_point", f"IF(_opens, {suffix_max}, {prefix_max}) AS _part"
    ).filter("NOT _is_point")
    return maxima.groupBy(*spans.columns).agg(F.expr(f"max(_part) AS {value_col}"))


def join_intervals(
    df: DataFrame, intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Join each row to its key's intervals where ``start <= ts < end``, using an equi-join on hourly buckets.

    Intervals spanning months or years, such as those caused by outlier timestamps, use wider buckets, so none is
    replicated more than about ``MAX_BUCKETS_PER_INTERVAL`` times. ``intervals`` is read twice, so materialize it first.
    """
    level_expr = f"greatest(floor(log({MAX_BUCKETS_PER_INTERVAL}, {end} / {HOUR} - {start} / {HOUR})), 0)"
    with_width = intervals.selectExpr(
        "*", f"{HOUR} * pow({MAX_BUCKETS_PER_INTERVAL}, {level_expr}) AS _width"
    )
    widths = [
        width for (width,) in with_width.select("_width").distinct().collect()
    ] or [float(HOUR)]
    bucketed = with_width.selectExpr(
        "*",
        f"explode(sequence(floor({start} / _width), floor({end} / _width))) AS _cell",
    )
    probes = df.withColumn("_width", F.explode(F.lit(widths))).selectExpr(
        "*", "floor(ts / _width) AS _cell"
    )
    joined = probes.join(bucketed, [key, "_width", "_cell"])
    return joined.filter(f"ts >= {start} AND ts < {end}").drop("_width", "_cell")


def with_preceding_max(
    df: DataFrame, key: str, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over the key's preceding rows, ordered by the unique numeric ``order_col``.

    The range of ``order_col`` is split into blocks, as time is in the other operators. ``df`` is read three times,
    so materialize or cache it first.
    """
    min_order, max_order = df.selectExpr(
        f"coalesce(min({order_col}), 0)", f"coalesce(max({order_col}), 0)"
    ).first()
    width = (max_order - min_order) // (8 * get_shuffle_partitions(df.sparkSession)) + 1
    with_block = df.selectExpr("*", f"{order_col} div {width} AS _block")
    block_maxima = with_block.groupBy(key, "_block").agg(
        F.expr(f"max({value_col}) AS _peak")
    )
    prior_blocks_window = f"PARTITION BY {key} ORDER BY _block {_PRECEDING_FRAME}"
    prior_maxima = block_maxima.selectExpr(
        key, "_block", f"max(_peak) OVER ({prior_blocks_window}) AS _carried"
    )
    local_max = f"max({value_col}) OVER (PARTITION BY {key}, _block ORDER BY {order_col} {_PRECEDING_FRAME})"
    return with_block.join(prior_maxima, [key, "_block"]).selectExpr(
        *df.columns, f"greatest(_carried, {local_max}) AS {output_col}"
    )
