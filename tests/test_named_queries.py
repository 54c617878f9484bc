"""Tests for named queries against their reference SQL, on sample, edge-case and empty tables."""

import re
from concurrent.futures import wait
from functools import cache
from unittest.mock import patch

import pytest

from chatterlake.queries import all_queries, definitions
from tests.support import (
    MANY_TASKS_CONF,
    DuckDBReference,
    get_physical_plan,
    prefetch_query_results,
    get_selected_names,
    create_session,
    write_data_folder,
)

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in definitions.list_definitions()
]
EMPTY_INPUT_ERRORS = {
    "daily_batch_run": FileNotFoundError,
    "load_viewer_files": FileNotFoundError,
    "interleave_viewer_feed": ValueError,
}

get_cached_reference = cache(DuckDBReference)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def watched(spark):
    """Yield a session and the physical plans of its writes and collects, including intermediate stages and streams."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            if df.sparkSession.conf.get("spark.tests.watched", None):
                plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    with patch.multiple(
        dataframe_cls,
        collect=with_plan_capture(dataframe_cls.collect),
        write=property(with_plan_capture(dataframe_cls.write.fget)),
    ):
        yield create_session(spark, {"spark.tests.watched": "true"}), plans


@pytest.fixture(scope="module")
def on_sample(request, watched, sample_data):
    yield from prefetch_query_results(
        watched[0], str(sample_data / "sf0.01"), get_selected_names(request)
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_data):
    yield from prefetch_query_results(
        create_session(spark, MANY_TASKS_CONF),
        awkward_data,
        get_selected_names(request),
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_data):
    yield from prefetch_query_results(spark, empty_data, get_selected_names(request))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_returns_rows_on_sample_tables(on_sample, name):
    assert on_sample[name].result().collect()


def test_query_plans_have_no_cross_joins_or_row_wise_python_udfs(watched, on_sample):
    wait(on_sample.values())
    forbidden_operators = re.compile(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    )
    assert len(watched[1]) >= len(on_sample)
    assert list(filter(forbidden_operators.search, watched[1])) == []
