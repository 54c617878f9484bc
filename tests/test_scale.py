"""Test query plan properties needed at scale: pruning, predicate pushdown and map-side reduction."""

import re

import pytest

from chatterlake.jobs.warehouse import build_warehouse
from chatterlake.learning.recommend import recommend_channels
from chatterlake.plans import reports, silver
from chatterlake.plans.networks import audience_communities
from chatterlake.queries import all_queries
from chatterlake.queries.inputs import SALT, Inputs
from tests.support import (
    MANY_TASKS_CONF,
    DuckDBReference,
    get_physical_plan,
    create_session,
    collect_tuples,
)

QUERIES = all_queries()


@pytest.fixture(scope="module")
def verbose(spark):
    return create_session(
        spark, {**MANY_TASKS_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    )


@pytest.fixture(scope="module")
def plan_of(verbose, awkward_data):
    return lambda name, data_dir=awkward_data: get_physical_plan(
        QUERIES[name](verbose, data_dir)
    )


@pytest.fixture(scope="module")
def warehouse(spark, awkward_data, tmp_path_factory):
    inputs = Inputs(spark, awkward_data)
    chat_df = inputs.scorer.score(inputs.table("chat_raw"))
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    return build_warehouse(
        chat_df, inputs.table("viewers_raw"), output_dir, SALT, "scale_tests"
    )


def get_scanned_columns(plan):
    return {
        name
        for fields in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", fields)
    }


def test_silver_shuffles_once_with_map_side_deduplication(plan_of):
    post_shuffle, pre_shuffle = plan_of("silver_chat").split("Exchange")
    assert (
        re.search("WindowGroupLimit.*Partial", pre_shuffle)
        and "IsNotNull(text)" in pre_shuffle
    )
    assert post_shuffle.count("ArrowEvalPython") == 1


def test_million_duplicates_shuffle_one_row_per_task(spark, capsys):
    columns = [
        "double(sign(id + 1)) AS ts",
        "'7' AS user_id",
        "'spam' AS text",
        "'chat' AS msg_type",
        "id AS seq",
    ]
    deduped_df = silver.dedup_messages(
        spark.range(1_000_000, numPartitions=4).selectExpr(*columns), ["seq"]
    )
    assert [row.seq for row in deduped_df.collect()] == [0]
    deduped_df.explain("formatted")
    assert re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
    ) == ["4"]


def test_models_scan_only_required_columns(plan_of):
    assert get_scanned_columns(plan_of("dim_channel")) == {
        *silver.MESSAGE_KEY,
        "channel",
        "room_id",
    }
    assert get_scanned_columns(plan_of("dim_date")) == {"ts", "text"}
    assert get_scanned_columns(plan_of("dim_game")) == {"viewer_count", "game"}


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("fact_event", "Not(In(msg_type"),
        ("recent_metrics", "GreaterThanOrEqual(window_s"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name", ["decode_records", "batch_chat_metrics", "batch_latest_viewers"]
)
def test_records_are_decoded_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("unbase64(") == plan.count("from_json(") == 1


def test_facts_are_aggregated_before_dimension_join(warehouse):
    tables = warehouse.read_all()
    plan = get_physical_plan(
        reports.daily_trend(tables["fact_message"], tables["dim_channel"])
    )
    assert "partial_count" in plan.partition("Join")[2]


def test_date_filter_prunes_fact_partitions(warehouse):
    single_day_df = (
        warehouse.table("fact_message").read().filter("date_key = '2026-01-02'")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2026-01-02",
        get_physical_plan(reports.daily_totals(single_day_df)),
    )


@pytest.mark.parametrize(
    "name",
    ["kpi_totals", "channel_summary", "retention_cohorts", "game_chat_sentiment"],
)
def test_queries_on_stored_warehouse_skip_deduplication_and_scoring(
    spark, awkward_data, warehouse, name
):
    result_df = QUERIES[name](spark, warehouse.folder)
    assert not re.search("WindowGroupLimit|EvalPython", get_physical_plan(result_df))
    assert "text" not in get_scanned_columns(get_physical_plan(result_df))
    DuckDBReference(awkward_data).assert_matches(name, result_df)


@pytest.mark.parametrize(
    "name", ["fact_message", "dim_user", "kpi_totals", "daily_trend", "revenue_events"]
)
def test_reports_on_stored_warehouse_read_only_gold(plan_of, warehouse, name):
    assert re.search(
        f"{warehouse.folder}/(fact|dim)_", plan := plan_of(name, warehouse.folder)
    )
    assert "silver_" not in plan


@pytest.mark.parametrize("model", [audience_communities, recommend_channels])
def test_users_in_every_channel_do_not_cause_join_explosion(spark, model):
    # An all-pairs join of these channels would produce 200 million rows.
    num_channels = 20_000
    visits_df = spark.range(4 * num_channels).selectExpr(
        f"id % {num_channels} + 1 AS channel_key",
        f"string(IF(id < {3 * num_channels}, id div {num_channels}, id)) AS user_key",
        "date_add(DATE'2026-01-01', IF(id = 0, 30, 0)) AS date_key",
    )
    if model is audience_communities:
        assert collect_tuples(
            model(visits_df).groupBy("community_key", "community_size").count()
        ) == [(1, num_channels, num_channels)]
    else:
        assert model(visits_df).count() == 5 * num_channels + 1
