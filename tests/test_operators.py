"""Test generic operators against brute-force results on multi-partition inputs with a hot key, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatterlake.operators import checks, graph, joins, ranking, sessions, timeline
from chatterlake.operators.history import build_scd2_history
from chatterlake.operators.overlap import (
    find_most_similar_groups,
    find_overlapping_groups,
)
from chatterlake.operators.ridge import fit_ridge
from tests.support import assert_same_rows, create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")

POINT_SCHEMA = "key string, ts double, value int"


def generate_points(seed, count=400):
    """Generate rows on a 30-second grid so timestamps tie and fall exactly on the operators' block boundaries."""
    rng = random.Random(seed)
    return [
        (rng.choice("aaabc"), 30.0 * rng.randrange(-40, 300), rng.randrange(5))
        for _ in range(count)
    ]


def deduplicate_by_key_and_ts(rows):
    return sorted({row[:2]: row for row in rows}.values())


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_matches_row_number(spark, keys):
    df = create_df(spark, POINT_SCHEMA, generate_points(1) + [(None, None, 1)] * 200)
    order_by = [F.desc("value"), "ts", "key"]
    expected = df.withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_same_rows(ranking.number_rows(df, keys, order_by, "n"), expected)


def test_skew_safe_sort_spreads_duplicates_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr(
        "sign(id + 1) AS key"
    )
    partition_sizes = (
        ranking.skew_safe_sort(duplicates_df, ["key"]).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000


def test_exact_median(spark):
    rows = [*generate_points(2), ("one", 4.0, 0), ("two", 1.0, 0), ("two", 2.0, 0)]
    groups = {
        key: [ts for row_key, ts, _ in rows if row_key == key] for key, _, _ in rows
    }
    expected = [
        (key, len(timestamps), statistics.median(timestamps))
        for key, timestamps in groups.items()
    ]
    assert_same_rows(
        ranking.exact_median(
            create_df(spark, POINT_SCHEMA, [*rows, ("two", None, 0)]), "key", "ts"
        ),
        expected,
    )


def test_upsert_matches_null_keys(spark):
    target_df = create_df(
        spark, "key string, value int", [("a", 1), ("b", 1), (None, 1)]
    )
    updates_df = create_df(
        spark, "key string, value int", [(None, 2), ("b", 2), ("c", 2)]
    )
    assert_same_rows(
        joins.upsert(target_df, updates_df, ["key"]),
        [("a", 1), ("b", 2), ("c", 2), (None, 2)],
    )


def test_quality_checks_work_on_any_table(spark):
    child_df = create_df(
        spark, "count int", [(1,), (1,), (2,), (2,), (2,), (3,), (None,), (None,)]
    )
    parent_df = create_df(spark, "id int", [(1,), (1,), (None,)])
    assert_same_rows(checks.check_unique(child_df, "count"), [("1", 2), ("2", 3)])
    assert_same_rows(checks.check_not_null(child_df, "count"), [(None, 2)])
    assert_same_rows(
        checks.check_relationship(child_df, "count", parent_df, "id"),
        [("2", 3), ("3", 1)],
    )


def test_merge_spans_measures_gap_from_running_max_end(spark):
    rows = [
        ("a", 0.0, 500.0, 1),
        ("a", 10.0, 20.0, 2),
        ("a", 530.0, 540.0, 4),
        ("a", 570.5, 571.0, 8),
    ]
    spans_df = create_df(
        spark, "key string, first_ts double, last_ts double, n int", rows
    )
    assert_same_rows(
        sessions.merge_spans(spans_df, ["key"], 30, ["n"]),
        [("a", 1, 0, 540, 7), ("a", 2, 570.5, 571, 8)],
    )


@pytest.mark.parametrize(
    ("tolerance", "strict"), [(300, False), (300, True), (4200, False)]
)
def test_asof_join(spark, tolerance, strict):
    samples = deduplicate_by_key_and_ts(generate_points(3, 60))
    probes = [row[:2] for row in generate_points(4)]

    def get_latest_value(key, as_of):
        values = [
            v
            for k, ts, v in samples
            if k == key
            and 0 <= as_of - ts <= tolerance
            and not (strict and ts == as_of)
        ]
        return values[-1] if values else None

    null_probes = [("a", None), (None, 0.0)]
    probes_df = create_df(spark, "key string, ts double", probes + null_probes)
    samples_df = create_df(spark, POINT_SCHEMA, [*samples, (None, 0, 1)])
    expected = [(*probe, get_latest_value(*probe)) for probe in probes] + [
        (*probe, None) for probe in null_probes
    ]
    assert_same_rows(
        timeline.asof_join(probes_df, samples_df, "key", "value", tolerance, strict),
        expected,
    )


def test_asof_join_with_sample_gaps_from_microseconds_to_hours(spark):
    rng = random.Random(15)
    timestamps = list(accumulate(10 ** rng.uniform(-6, 4) for _ in range(300)))
    probes = [
        ("a", ts + offset)
        for ts in timestamps
        for offset in (0, 1e-5, -1e-3, 0.2, 300, 301)
    ]

    def get_latest_value(as_of):
        return max(
            (i for i, ts in enumerate(timestamps) if 0 <= as_of - ts <= 300),
            default=None,
        )

    samples_df = create_df(
        spark, POINT_SCHEMA, [("a", ts, i) for i, ts in enumerate(timestamps)]
    )
    joined_df = timeline.asof_join(
        create_df(spark, "key string, ts double", probes),
        samples_df,
        "key",
        "value",
        300,
    )
    assert_same_rows(joined_df, [(key, ts, get_latest_value(ts)) for key, ts in probes])


@pytest.mark.parametrize("include_end", [False, True])
def test_sum_in_ranges(spark, include_end):
    rows = generate_points(5)
    ranges = {
        (key, ts, ts + 30 + 900 * length)
        for key, ts, length in [*generate_points(6, 80), ("lonely", 0.0, 1)]
    }

    def sum_range(key, start, end):
        return sum(
            v
            for k, ts, v in rows
            if k == key and start < ts and (ts < end or include_end and ts == end)
        )

    ranges_df = create_df(spark, "key string, lo double, hi double", ranges)
    actual = timeline.sum_in_ranges(
        ranges_df,
        create_df(spark, POINT_SCHEMA, rows),
        "key",
        "value",
        "lo",
        "hi",
        include_end,
    )
    assert_same_rows(actual, [(*span, sum_range(*span)) for span in ranges])


def test_interval_join_handles_intervals_of_any_length(spark):
    rows = [row[:2] for row in generate_points(16)] + [("a", 1e12), ("a", None)]
    intervals = [
        (key, ts, ts + 1800 * length) for key, ts, length in generate_points(17, 20)
    ]
    intervals += [("a", 60, 2e12), ("b", -1e300, 90)]
    expected = [
        (*row, lo, hi)
        for row in rows[:-1]
        for key, lo, hi in intervals
        if key == row[0] and lo <= row[1] < hi
    ]
    intervals_df = create_df(spark, "key string, lo double, hi double", intervals)
    joined_df = timeline.join_intervals(
        create_df(spark, "key string, ts double", rows), intervals_df, "key", "lo", "hi"
    )
    assert_same_rows(joined_df, expected)


def test_max_in_spans(spark):
    rows = generate_points(7, 120)
    spans = {row[:2] for row in generate_points(8)}
    expected = [
        (
            key,
            lo,
            max(
                (v for k, ts, v in rows if k == key and lo <= ts < lo + 300),
                default=None,
            ),
        )
        for key, lo in spans
    ]
    starts_df = create_df(spark, "key string, ts double", spans)
    assert_same_rows(
        timeline.max_in_spans(
            starts_df, create_df(spark, POINT_SCHEMA, rows), "key", "value", 300
        ),
        expected,
    )


def test_with_preceding_max(spark):
    rows = [
        (key, (i - 100) ** 3, ts) for i, (key, ts, _) in enumerate(generate_points(9))
    ]
    expected = [
        (
            *row,
            max(
                (ts for k, seq, ts in rows if k == row[0] and seq < row[1]),
                default=None,
            ),
        )
        for row in rows
    ]
    df = create_df(spark, "key string, seq bigint, ts double", rows)
    assert_same_rows(
        timeline.with_preceding_max(df, "key", "seq", "ts", "high"), expected
    )


def test_scd2_history_merges_versions_across_hour_boundaries(spark):
    rows = deduplicate_by_key_and_ts(
        [(key, ts * 9, value // 4) for key, ts, value in generate_points(10)]
    )
    expected = []
    for key, key_rows in groupby(rows, key=lambda row: row[0]):
        starts = [next(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, version, run[2], run[1], end)
            for version, (run, end) in enumerate(zip(starts, ends), start=1)
        ]
    assert_same_rows(
        build_scd2_history(create_df(spark, POINT_SCHEMA, rows), ["key"], "value"),
        expected,
    )


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_overlaps_are_exact_with_high_degree_members(spark, min_shared):
    rng = random.Random(11)
    degrees = [40, 38, 20, 20] + [rng.choice([1, 2, 2, 3, 6]) for _ in range(150)]
    rows = [
        (group, member)
        for member, degree in enumerate(degrees)
        for group in rng.sample(range(40), degree)
    ]
    members = defaultdict(set)
    for group, member in rows:
        members[group].add(member)
    pairs = [
        (a, b, len(members[a] & members[b]), len(members[a]), len(members[b]))
        for a, b in combinations(range(40), 2)
    ]
    actual = find_overlapping_groups(
        create_df(spark, "grp int, member int", rows + rows[:50]),
        min_shared,
        tile_groups=5,
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= min_shared])


def test_find_forest_roots_on_long_chain(spark):
    parents_df = spark.range(3000).selectExpr(
        "id AS node", "IF(id IN (0, 2990), id, id - 1) AS parent"
    )
    expected = [
        (node, root := 0 if node < 2990 else 2990, node - root) for node in range(3000)
    ]
    assert_same_rows(graph.find_forest_roots(parents_df), expected)


def test_connected_components_on_shuffled_path_star_and_isolated_node(spark):
    path = random.Random(12).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 700),
        (400, 999),
    ]
    expected = [(node, 0, 300) for node in path] + [
        (node, 400, 201) for node in [*range(400, 600), 999]
    ]
    assert_same_rows(
        graph.connected_components(create_df(spark, "a int, b int", edges)),
        [*expected, (700, 700, 1)],
    )


def test_page_rank_matches_closed_form_solution(spark):
    rng = random.Random(13)
    slow_mixing_cycles = [(20, 21), (21, 20), (22, 23), (23, 24), (24, 22), (0, 20)]
    edges = Counter(
        [(rng.randrange(15), rng.choice([0, rng.randrange(20)])) for _ in range(60)]
        + slow_mixing_cycles
    )
    nodes = sorted({node for edge in edges for node in edge})
    transitions = np.array(
        [[edges[source, target] for target in nodes] for source in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    edges_df = create_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, n) for edge, n in edges.items()],
    )
    assert dict(graph.page_rank(edges_df).collect()) == pytest.approx(
        dict(zip(nodes, expected)), abs=1e-9
    )


def test_ridge_converges_with_collinear_features(spark):
    rng = np.random.default_rng(14)
    design = rng.random((200, 12)) < 0.2
    design[:, 1] = design[:, 0]
    design[:, 2] = True
    repeats = rng.choice([1, 2, 500], 200)
    targets = rng.uniform(-1, 1, 200) * repeats
    expected = np.linalg.solve(
        (design.T * repeats) @ design + 10 * np.eye(12), design.T @ targets
    )

    rows = [
        (int(row), int(feature), int(repeats[row]), targets[row])
        for row, feature in np.argwhere(design)
    ]
    weights_df = fit_ridge(
        create_df(
            spark, "example int, feature int, repeats bigint, target double", rows
        ),
        10,
        1e-4,
    )
    assert [
        weight for _, weight in sorted(collect_tuples(weights_df))
    ] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("wide_reach", [4, 12])
def test_most_similar_groups_match_brute_force_for_any_degree_threshold(
    spark, wide_reach
):
    rng = random.Random(wide_reach)
    groups = defaultdict(set)
    for member, degree in enumerate(
        [40, 40, 30, 20, 13, *(rng.randrange(1, 8) for _ in range(40))]
    ):
        for group in rng.sample(range(40), degree):
            groups[group].add(member)
    expected = []
    for group, ids in groups.items():
        scores = [
            (-len(ids & other) / len(ids | other), key)
            for key, other in groups.items()
            if len(ids & other) >= 3
        ]
        expected += [(group, key) for _, key in sorted(scores) if key != group][:1]
    df = create_df(
        spark,
        "grp int, member int",
        [(group, member) for group, ids in groups.items() for member in ids],
    )
    assert_same_rows(find_most_similar_groups(df, 3, wide_reach), expected)
