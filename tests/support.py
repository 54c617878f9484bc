"""Test helpers for building small inputs and comparing results."""

import base64
import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatterlake.queries import all_queries, definitions
from chatterlake.sources.stored import StoredTable, empty_dataframe
from chatterlake.sources.tables import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

BASE_MIDNIGHT_TS = 1_767_225_600
"""2026-01-01 00:00 UTC."""

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "4096",
}
"""Makes small tables behave like large ones: small file splits, no partition coalescing, no auto-broadcast joins."""


def create_session(spark, conf):
    session = spark.newSession()
    for name, value in conf.items():
        session.conf.set(name, value)
    return session


@dataclass(frozen=True)
class QueryResult:
    """A collected query result that can replace its source DataFrame in comparisons."""

    dtypes: list
    rows: list

    def collect(self):
        return self.rows

    def to_pandas(self):
        return pd.DataFrame(collect_tuples(self.rows), columns=list(dict(self.dtypes)))


@contextmanager
def logged_events(spark, folder):
    """Yield a list that is populated on exit with the Spark events logged during the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    log_conf = (
        jvm.SparkConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_bytes().splitlines()))


@contextmanager
def shuffled_rows(spark, folder):
    """Yield a counter that is populated on exit with the shuffle records written per job description."""
    totals = Counter()
    with logged_events(spark, folder) as events:
        yield totals

    descriptions = {}
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            descriptions[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "spark.job.description"
            )
        elif metrics := event.get("Task Metrics"):
            totals[descriptions.get(event["Stage ID"])] += metrics[
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]


@contextmanager
def task_bytes(spark, folder):
    """Yield a counter that is populated on exit with the bytes 'shuffled', 'written' and 'returned' by tasks."""
    totals = Counter()
    with logged_events(spark, folder) as events:
        yield totals

    for metrics in filter(None, (event.get("Task Metrics") for event in events)):
        totals["shuffled"] += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        totals["written"] += metrics["Output Metrics"]["Bytes Written"]
        totals["returned"] += metrics["Result Size"]


@contextmanager
def scanned_rows(spark, folder):
    """Yield a counter that is populated on exit with the number of rows read from files per stage."""
    totals = Counter()
    with logged_events(spark, folder) as events:
        yield totals

    for event in events:
        if (metrics := event.get("Task Metrics")) and (
            records_read := metrics["Input Metrics"]["Records Read"]
        ):
            totals[event["Stage ID"]] += records_read


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_selected_names(request):
    """Return the distinct ``name`` parameters of the selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(
        dict.fromkeys(
            item.callspec.params["name"]
            for item in dependent_tests
            if hasattr(item, "callspec")
        )
    )


def prefetch_query_results(spark, data_dir, names):
    """Yield futures by query name for use in a fixture. Queries run concurrently as small ones leave most cores idle."""
    queries = all_queries()

    def run_query(name):
        result_df = queries[name](spark, data_dir)
        return QueryResult(result_df.dtypes, result_df.collect())

    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (missing keys are null). ``schema`` is a mapping or 'name type, ...'."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_data_folder(folder, **tables):
    """Write every input table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def write_files(folder, lines_by_path):
    for name, lines in lines_by_path.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{to_json_line(line)}\n" for line in lines).encode())
    return str(folder)


def to_json_line(content):
    return content if isinstance(content, str) else json.dumps(content)


def chat(**overrides):
    """Build a synthetic chat row."""
    defaults = {
        "ts": float(BASE_MIDNIGHT_TS),
        "channel": "alpha",
        "room_id": 1,
        "msg_type": "chat",
        "user_id": "7",
    }
    return {
        **defaults,
        "text": "hello",
        "emotes": "",
        "is_sub": False,
        "is_mod": False,
        "bits": 0,
        **overrides,
    }


def make_stream_record(seq, content, batch_id=None, arrived=BASE_MIDNIGHT_TS):
    """Build a stream record with ``content`` (a dict, JSON text or raw bytes) as its payload."""
    payload = content if isinstance(content, bytes) else to_json_line(content).encode()
    return {
        "seq": seq,
        "stream_name": "chat",
        "partition_key": "0",
        "batch_id": seq if batch_id is None else batch_id,
        "arrived_at": datetime.fromtimestamp(arrived, UTC),
        "payload": base64.b64encode(payload).decode(),
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_while_writing(table):
    """Simulate a crash mid-overwrite, after the table's old files are deleted but before the new ones are written."""
    original_write = StoredTable._write

    def write_empty_and_crash(self, df, folder, partitions):
        if folder != table.path:
            return original_write(self, df, folder, partitions)
        original_write(
            self, empty_dataframe(self.spark, self.schema), folder, partitions
        )
        raise SimulatedCrash

    with patch.object(StoredTable, "_write", write_empty_and_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def collect_tuples(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Floats use a tolerance because summation order affects rounding."""

    def sort_rows(rows):
        def sort_key(value):
            return (
                value is None,
                round(value, 6) if isinstance(value, float) else value,
            )

        return sorted(
            collect_tuples(rows), key=lambda row: [sort_key(value) for value in row]
        )

    def values_match(left, right):
        both_doubles = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-14, abs_tol=1e-9)
            if both_doubles
            else left == right
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


class DuckDBReference:
    """Evaluates the SQL definitions in DuckDB over a data directory. ``table_overrides`` replaces input tables."""

    def __init__(self, data_dir, **table_overrides):
        self._database = duckdb.connect()
        self._built = set()
        for name in INPUT_TABLES:
            self._database.register(
                name,
                table_overrides.get(name, pq.read_table(f"{data_dir}/{name}.parquet")),
            )

    def __getitem__(self, name):
        for step, sql in definitions.resolve_steps(name).items():
            if step not in self._built:
                self._database.sql(f"CREATE TABLE {step} AS {sql}")
                self._built.add(step)
        return self._database.table(name)

    def assert_matches(self, name, result):
        duckdb_to_spark_types = {
            "VARCHAR": "string",
            "INTEGER": "int",
            "VARCHAR[]": "array<string>",
        }
        expected = self[name]
        expected_types = [
            duckdb_to_spark_types.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result, expected.fetchall())
