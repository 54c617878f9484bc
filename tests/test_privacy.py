"""Test chat log anonymization and user erasure. All users and messages are synthetic."""

import hashlib
import json
from datetime import date
from pathlib import Path

import pytest

from chatterlake.functions.clock import epoch_to_date
from chatterlake.jobs import privacy
from chatterlake.jobs.warehouse import build_warehouse
from chatterlake.plans import gold
from chatterlake.schemas import CHAT, HEARTBEAT
from chatterlake.sources.stored import store
from tests.support import (
    BASE_MIDNIGHT_TS,
    assert_same_rows,
    chat,
    create_df,
    scanned_rows,
    stop_while_writing,
    task_bytes,
    write_files,
)


def key(user_id):
    return hashlib.sha256(f"salt{user_id}".encode()).hexdigest()[:12]


def test_anonymization_removes_user_identifiers(spark, tmp_path):
    lines = [
        chat(
            text="hi @Zoë😀@x,\tand a@b @",
            display_name="Somebody",
            secret="unknown field",
        ),
        chat(
            text=None,
            user_id=81234,
            event_info={"recipientId": "95678", "more": {"recipientId": 1, "n": None}},
        ),
        chat(text="", user_id=None, event_info={"recipientId": 5}),
        chat(text="x", event_info=["recipientId"]),
        "",
        '{"cut',
        chat(bits="many"),
    ]
    landing_dir = write_files(tmp_path / "drop", {"chat_a.jsonl": lines})
    assert (
        privacy.anonymize_chat_logs(spark, landing_dir, f"{tmp_path}/shared", "salt")
        == 2
    )
    rows = privacy.read_anonymized(spark, f"{tmp_path}/shared").collect()
    assert {
        row.text: (
            row.user_key,
            json.loads(row.event_info or "null"),
            row.recipient_key,
        )
        for row in rows
    } == {
        "hi @*******\tand a@* @": (key(7), None, None),
        None: (key(81234), {"more": {"recipientId": 1, "n": None}}, key(95678)),
        "": (None, {}, None),
        "x": (key(7), ["recipientId"], None),
    }
    output_text = "".join(path.read_text() for path in tmp_path.glob("shared/part-*"))
    assert not any(
        secret in output_text
        for secret in ("81234", "95678", "Somebody", "unknown field", "salt")
    )


def test_erasure_recovers_from_crash_and_skips_unaffected_partitions(
    spark, scorer, tmp_path
):
    second_day = BASE_MIDNIGHT_TS + 86_400.0
    third_day = BASE_MIDNIGHT_TS + 172_800.0
    gift = chat(msg_type="subgift", event_info='{"recipientId": "42", "months": 3}')
    rows = [
        chat(),
        gift,
        chat(user_id="42"),
        chat(user_id="42", ts=second_day, room_id=2),
        chat(ts=third_day),
    ]
    raw_df = create_df(spark, CHAT, rows)
    bronze = store(
        raw_df.withColumn("dt", epoch_to_date("ts")), f"{tmp_path}/bronze", "dt"
    )
    warehouse = build_warehouse(
        scorer.score(raw_df),
        create_df(spark, HEARTBEAT, []),
        f"{tmp_path}/w",
        "salt",
        "erasures",
    )
    unaffected_files = set(Path(tmp_path).rglob("*=2026-01-03/*"))

    requests_df = create_df(
        spark, "user_id string", [("42",), ("42",), (None,), ("4",)]
    )
    with stop_while_writing(warehouse.table("fact_message")):
        privacy.erase_users(bronze, warehouse, requests_df, "salt")
    report_df = privacy.erase_users(bronze, warehouse, requests_df, "salt").filter(
        "table_name = 'silver_chat'"
    )
    days = [date(2026, 1, day) for day in (1, 2, 3)]
    assert_same_rows(
        report_df.drop("table_name"),
        [(days[0], 3, 2, 1), (days[1], 1, 0, 0), (days[2], 1, 1, 0)],
    )

    assert set(Path(tmp_path).rglob("*=2026-01-03/*")) == unaffected_files
    assert_same_rows(
        bronze.read().select("user_id", "event_info"),
        [("7", None), ("7", '{"months":3}'), ("7", None)],
    )
    tables = warehouse.read_all()
    for model in gold.CHAT_FACTS + gold.CHAT_DIMENSIONS:
        assert_same_rows(tables[model.__name__], model(tables["silver_chat"]))


@pytest.mark.parametrize("strangers", [0, 300_000])
def test_small_erasure_list_avoids_shuffle_and_large_list_gives_same_result(
    spark, scorer, tmp_path, strangers
):
    texts = [hashlib.sha512(bytes(i)).hexdigest() for i in range(6000)]
    rows = [
        chat(ts=BASE_MIDNIGHT_TS + 20.0 * i, user_id=str(i % 6), text=text)
        for i, text in enumerate(texts)
    ]
    raw_df = create_df(
        spark,
        CHAT,
        [*rows, chat(msg_type="subgift", event_info='{"recipientId": "3"}')],
    )
    bronze = store(
        raw_df.withColumn("dt", epoch_to_date("ts")), f"{tmp_path}/bronze", "dt"
    )
    warehouse = build_warehouse(
        scorer.score(raw_df),
        create_df(spark, HEARTBEAT, []),
        f"{tmp_path}/w",
        "salt",
        "erasures",
    )
    requests_df = spark.range(strangers + 1).selectExpr(
        "string(3 + 10 * id) AS user_id"
    )
    with task_bytes(spark, tmp_path) as byte_counts:
        report_df = privacy.erase_users(bronze, warehouse, requests_df, "salt")
    assert strangers or byte_counts["shuffled"] < sum(map(len, texts)) / 10
    totals_df = (
        report_df.filter("dt IS NOT NULL")
        .groupBy("table_name")
        .sum("rows_before", "rows_after", "redacted")
    )
    chat_totals = [(name, 6001, 5001, 1) for name in ("bronze_chat", "silver_chat")]
    assert_same_rows(
        totals_df,
        [*chat_totals, ("fact_message", 6000, 5000, 0), ("fact_event", 1, 1, 0)],
    )


def build_bronze_and_warehouse(spark, scorer, base_dir, rows):
    raw_df = create_df(spark, CHAT, rows)
    bronze = store(
        raw_df.withColumn("dt", epoch_to_date("ts")), f"{base_dir}/bronze", "dt"
    )
    return bronze, build_warehouse(
        scorer.score(raw_df),
        create_df(spark, HEARTBEAT, []),
        f"{base_dir}/w",
        "salt",
        "erasures",
    )


def test_updating_dimensions_needs_no_extra_silver_scan(spark, scorer, tmp_path):
    rows = [chat(user_id=str(i % 10), text=str(i)) for i in range(1000)]
    bronze, warehouse = build_bronze_and_warehouse(spark, scorer, tmp_path, rows)
    with scanned_rows(spark, tmp_path) as row_counts:
        privacy.erase_users(
            bronze, warehouse, create_df(spark, "user_id string", [("3",)]), "salt"
        )
    # Bronze, Silver and fact_message are each scanned three times: to count, stage and copy back.
    assert sum(count > len(rows) / 2 for count in row_counts.values()) == 9


def test_erasure_handles_nulls_duplicates_and_escaped_keys(spark, scorer, tmp_path):
    gifts = [
        '{"recipientId": "42"}',
        r'{"\u0072ecipientId": "42"}',
        r'{"recipientId": "\u00342"}',
    ]
    non_matching = [
        None,
        "",
        "{}",
        '{"recipientId": 42}',
        '{"recipientId": "42"',
        '{"RecipientId": "42"}',
    ]
    retained = [
        chat(text=str(i), event_info=payload)
        for i, payload in enumerate(gifts + non_matching)
    ]
    retained += [
        chat(user_id=None, ts=None, room_id=2, channel=None),
        chat(room_id=None),
    ]
    erased = [
        chat(user_id="42"),
        chat(
            user_id="42",
            ts=BASE_MIDNIGHT_TS + 86_400.0,
            channel="renamed",
            event_info=gifts[0],
        ),
    ]
    bronze, warehouse = build_bronze_and_warehouse(
        spark, scorer, tmp_path, 2 * (retained + erased)
    )

    report_df = privacy.erase_users(
        bronze,
        warehouse,
        create_df(spark, "user_id string", [("42",), ("42",), (None,)]),
        "salt",
    )
    expected = [
        (date(2026, 1, 1), 22, 20, 6),
        (date(2026, 1, 2), 2, 0, 0),
        (None, 2, 2, 0),
    ]
    assert_same_rows(
        report_df.filter("table_name = 'bronze_chat'").drop("table_name"), expected
    )
    assert_same_rows(warehouse.table("dim_channel").read(), [(1, "alpha"), (2, None)])
    assert_same_rows(
        warehouse.table("dim_date").read().select("date_key"),
        [(date(2026, 1, 1),), (None,)],
    )
