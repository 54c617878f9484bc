"""Tests for date functions, exact arithmetic and pseudonymization."""

import hashlib
from datetime import date

from chatterlake.functions import clock, exact
from chatterlake.functions.identity import pseudonymize
from tests.support import create_df, collect_tuples


def test_epoch_to_date_uses_utc_and_never_rounds_up(spark):
    timestamps_df = create_df(
        spark,
        "ts double",
        [(1781222399.9999998,), (1781222400.0,), (-0.5,), (1e300,), (None,)],
    )
    expected = [date(2026, 6, 11), date(2026, 6, 12), date(1969, 12, 31), None, None]
    assert [
        row[0] for row in timestamps_df.select(clock.epoch_to_date("ts")).collect()
    ] == expected


def test_time_bucket_and_hour_of_day_round_down(spark):
    timestamps_df = create_df(spark, "ts double", [(29.999,), (30.0,), (-0.5,)])
    assert collect_tuples(
        timestamps_df.select(clock.time_bucket("ts", 15), clock.hour_of_day("ts"))
    ) == [(15, 0), (30, 0), (-15, 23)]


def test_weeks_start_on_sunday(spark):
    dates_df = create_df(spark, "dt date", [(date(2026, 6, 14),), (date(2026, 6, 20),)])
    assert collect_tuples(dates_df.select(clock.calendar_parts("dt"))) == [
        (0, 2026, 6),
        (6, 2026, 6),
    ]


def test_mean_score_rounds_half_away_from_zero(spark):
    rows = [
        (1, 0.5005),
        (2, -0.5005),
        (3, -0.0004),
        (4, 0.1),
        (4, 0.2),
        (4, -0.2985),
        (5, None),
    ]
    means_df = (
        create_df(spark, "grp int, score double", rows)
        .groupBy("grp")
        .agg(exact.mean_score("score"))
    )
    expected = {1: "0.501", 2: "-0.501", 3: "0.0", 4: "0.001", 5: "None"}
    assert {grp: repr(mean) for grp, mean in means_df.collect()} == expected


def test_percentages(spark):
    counts_df = create_df(
        spark, "part bigint, whole bigint", [(1, 16), (1, 200), (0, 0), (2**31, 2**31)]
    )
    percentages_df = counts_df.select(
        exact.percentage("part", "whole"), exact.percent_of_max("part", "whole")
    )
    assert collect_tuples(percentages_df) == [
        (6.3, 6),
        (0.5, 1),
        (None, 0),
        (100.0, 100),
    ]


def test_pseudonyms_are_salted_hashes(spark):
    # Dummy salt, used only in this test.
    salt = "it's \\ é:"
    ids_df = create_df(spark, "user_id string", [("42",), ("",), (None,)])
    expected = [
        hashlib.sha256(f"{salt}{user_id}".encode()).hexdigest()[:12]
        for user_id in ("42", "")
    ]
    assert [
        row[0] for row in ids_df.select(pseudonymize("user_id", salt)).collect()
    ] == [*expected, None]
