"""End-to-end tests for the daily batch, warehouse tables and snapshot export, using synthetic chat data."""

import json
from pathlib import Path

import pytest

from chatterlake import schemas
from chatterlake.jobs import snapshot
from chatterlake.jobs.daily import run_daily
from chatterlake.jobs.warehouse import TABLE_LAYOUTS, Warehouse, build_warehouse
from chatterlake.queries.ingest import daily_batch_run
from chatterlake.queries.inputs import SALT, Inputs
from tests.support import (
    BASE_MIDNIGHT_TS,
    DuckDBReference,
    assert_same_rows,
    chat,
    stop_while_writing,
    write_files,
)

LANDING_FILES = {
    "chat_a.jsonl": [
        chat(channel="día", text="Pog", emotes="1:0-2", is_sub=True),
        chat(channel="día", user_id="8", msg_type="cheer", bits=100),
        chat(
            channel="día",
            user_id="9",
            msg_type="raid",
            text="",
            event_info={"viewerCount": "n/a"},
        ),
    ],
    "viewers_a.jsonl": [
        {"ts": BASE_MIDNIGHT_TS, "channel": "día", "viewer_count": 5, "game": "物語"}
    ],
}
EXPECTED_SNAPSHOT = {
    "generated_note": snapshot.DEFAULT_NOTE,
    "kpis": {"msgs": 2, "users": 3, "channels": 1, "days": 1, "raids": 1, "bits": 100},
    "by_channel": [
        {"channel": "día", "msgs": 2, "dau": 2, "sub_pct": 50.0, "avg_sent": 0.15}
    ],
    "daily": [{"dt": "2026-01-01", "channel": "día", "msgs": 2, "avg_sent": 0.15}],
    "revenue": [{"channel": "día", "subs": 0, "resubs": 0, "gifts": 0}],
    "raids": [{"channel": "día", "viewers": None}],
    "viewers": [{"channel": "día", "peak": 5, "game": "物語"}],
}


def test_interrupted_run_resumes_and_failed_quality_check_preserves_snapshot(
    spark, tmp_path, caplog
):
    landing_dir = write_files(tmp_path / "drop", LANDING_FILES)
    lake_dir = f"{tmp_path}/lake"
    with stop_while_writing(
        Warehouse(spark, f"{lake_dir}/warehouse").table("fact_message")
    ):
        run_daily(spark, landing_dir, lake_dir, SALT)

    run = run_daily(spark, landing_dir, lake_dir, SALT)
    snapshot_json = Path(run.snapshot_path).read_text(encoding="utf-8")
    assert (
        run.verdict.passed
        and json.loads(snapshot_json) == EXPECTED_SNAPSHOT
        and "物語" in snapshot_json
    )
    assert spark.table("chatterlake.fact_message").count() == 2

    write_files(landing_dir, {"chat_b.jsonl": [chat(room_id=0, text="orphan")]})
    failed_run = run_daily(spark, landing_dir, lake_dir, SALT)
    assert not failed_run.verdict.passed and "Quality checks failed" in caplog.text
    assert Path(run.snapshot_path).read_text(encoding="utf-8") == snapshot_json
    assert {row.section for row in failed_run.summary().collect()} == {
        "tables",
        "checks",
    }
    assert spark.table("chatterlake.fact_message").count() == 3


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_daily_run_matches_reference_sql(spark, sample_data, awkward_data, data):
    data_dir = str(sample_data / "sf0.01") if data == "sample" else awkward_data
    ingest_reference = DuckDBReference(data_dir)
    warehouse_reference = DuckDBReference(
        data_dir,
        chat_raw=ingest_reference["score_chat_files"]
        .select(*schemas.CHAT)
        .to_arrow_table(),
        viewers_raw=ingest_reference["load_viewer_files"]
        .select(*schemas.HEARTBEAT)
        .to_arrow_table(),
    )
    checks = warehouse_reference["quality_gate"].fetchall()
    expected = [
        ("tables", 1, name, len(warehouse_reference[name]), None)
        for name in TABLE_LAYOUTS
    ]
    expected += [("checks", 1, ".".join(check[:3]), check[3], None) for check in checks]
    if all(check[4] for check in checks):
        expected += warehouse_reference["export_snapshot"].fetchall()
    assert_same_rows(daily_batch_run(spark, data_dir), expected)


def test_catalog_tables_match_reference_models(spark, awkward_data, tmp_path):
    inputs = Inputs(spark, awkward_data)
    reference = DuckDBReference(awkward_data)
    scored_df = inputs.scorer.score(inputs.table("chat_raw"))
    build_warehouse(
        scored_df.union(scored_df),
        inputs.table("viewers_raw"),
        str(tmp_path),
        SALT,
        "warehouse_tests",
    )
    for name, layout in TABLE_LAYOUTS.items():
        table_df = spark.table(f"warehouse_tests.{name}")
        assert set(table_df.columns) == set(layout.schema)
        reference.assert_matches(name, table_df.select(*layout.schema))


def test_empty_warehouse_overwrites_snapshot_with_zeros_and_empty_arrays(
    spark, tmp_path
):
    path = tmp_path / "snapshot.json"
    path.write_text("earlier")
    snapshot.export_snapshot(
        Warehouse(spark, f"{tmp_path}/none").read_all(),
        str(path),
        note='a "note"\n{"x": 1}',
    )
    sections = dict.fromkeys(snapshot.SECTIONS, []) | {
        "kpis": dict.fromkeys(snapshot.SECTIONS["kpis"], 0)
    }
    assert json.loads(path.read_text()) == {
        "generated_note": 'a "note"\n{"x": 1}',
        **sections,
    }
