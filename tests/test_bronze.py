"""Tests for ingesting, scoring and auditing landing files. All file contents are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from chatterlake.jobs import bronze
from chatterlake.schemas import ARCHIVED_LINE
from chatterlake.sources.archive import restore_files
from tests.support import assert_same_rows, chat, create_df, collect_tuples, write_files

CHAT_PATHS = [
    "chat_.jsonl",
    "_inbox/chat_a.jsonl",
    "_inbox/x/_deeper/.hidden/a/b/chat_a.jsonl",
    "day=1/chat_a.jsonl",
    "_day=1/chat_a.jsonl",
    "backup/2026-01-08T05:00/_x/chat_b.jsonl",
    "chat_05:00.jsonl",
    "chat_folder.jsonl/chat_a.jsonl",
    "odd [1] {a,b}/chat_é 100%+%20*.jsonl",
]
OTHER_PATHS = [
    "Chat_a.jsonl",
    "old_chat_a.jsonl",
    "chat_a.jsonl.tmp",
    "_chat_a.jsonl",
    "chat_folder.jsonl/notes.txt",
]
OTHER_PATHS += ["notes 05:00.txt"]


def reconstruct_source_files(bronze_dir):
    """Reassemble the bytes of each source file from its Bronze chunks, keyed by file path."""
    bytes_by_path = {}
    for row in (
        pq.read_table(bronze_dir)
        .sort_by([("offset", "ascending"), ("position", "ascending")])
        .to_pylist()
    ):
        bytes_by_path[row["file_path"]] = (
            bytes_by_path.get(row["file_path"], b"") + row["content"].encode()
        )
    return bytes_by_path


def test_ingests_every_chat_file_byte_for_byte(spark, tmp_path, many_tasks):
    lines = [
        "",
        "  ",
        "same",
        "same",
        '{"cut',
        "é😀",
        *(f"line {number}" for number in range(1500, 0, -1)),
    ]
    landing_dir = write_files(
        tmp_path / "drop {1}, a",
        {path: [path, *lines] for path in CHAT_PATHS + OTHER_PATHS},
    )
    for _ in range(2):
        bronze.ingest_chat_files(spark, landing_dir, f"{tmp_path}/bronze")
        assert reconstruct_source_files(tmp_path / "bronze") == {
            path: Path(landing_dir, path).read_bytes() for path in CHAT_PATHS
        }
    expected_sizes = [
        (path, len(lines) + 1, Path(landing_dir, path).stat().st_size)
        for path in CHAT_PATHS
    ]
    assert_same_rows(
        bronze.summarize_bronze_files(spark, f"{tmp_path}/bronze"), expected_sizes
    )


def test_leading_bom_is_preserved_in_bronze_and_ignored_by_loader_and_audit(
    spark, tmp_path, scorer
):
    lines_by_path = {"chat_a.jsonl": ["\ufeff{}", "\ufeff{}"], "chat_b.jsonl": ["{}"]}
    landing_dir = write_files(tmp_path / "drop", lines_by_path)
    bronze.ingest_chat_files(spark, landing_dir, f"{tmp_path}/bronze")
    assert reconstruct_source_files(tmp_path / "bronze") == {
        path: Path(landing_dir, path).read_bytes() for path in lines_by_path
    }
    expected_sizes = [("chat_a.jsonl", 2, 12), ("chat_b.jsonl", 1, 3)]
    assert_same_rows(
        bronze.summarize_bronze_files(spark, f"{tmp_path}/bronze"), expected_sizes
    )

    scored_df = bronze.score_chat_files(
        spark, landing_dir, f"{tmp_path}/scored", scorer, "bronze_tests.marked"
    ).scored.read()
    rows = [
        (path, number, line)
        for path, lines in lines_by_path.items()
        for number, line in enumerate(lines, start=1)
    ]
    audit_df = bronze.audit_lines(
        create_df(spark, ARCHIVED_LINE, rows), f"{tmp_path}/quarantine"
    )
    for counts_df in (
        scored_df.groupBy("file_path").count(),
        audit_df.select("file_path", "good_lines"),
    ):
        assert_same_rows(counts_df, [(path, 1) for path in lines_by_path])


def test_ingests_files_with_long_paths(spark, tmp_path):
    long_path = "a-folder-with-a-long-name/" * 14 + "chat_a.jsonl"
    landing_dir = write_files(
        tmp_path / "drop", {long_path: ["one", "two"], "chat_a.jsonl": ["three"]}
    )
    bronze.ingest_chat_files(spark, landing_dir, f"{tmp_path}/bronze")
    assert_same_rows(
        bronze.summarize_bronze_files(spark, f"{tmp_path}/bronze"),
        [(long_path, 2, 8), ("chat_a.jsonl", 1, 6)],
    )


def test_restore_recreates_archived_files(spark, tmp_path):
    files = {path: [path, "", "é"] for path in CHAT_PATHS}
    files |= {"long.jsonl": [str(n) for n in range(25_000)], "one": [""]}
    rows = [
        (path, number, line)
        for path, lines in files.items()
        for number, line in enumerate(lines, start=1)
    ]
    restore_files(create_df(spark, ARCHIVED_LINE, rows[::-1]), f"{tmp_path}/a b")
    restored = {
        str(p.relative_to(tmp_path / "a b")): p.read_text()
        for p in tmp_path.rglob("*")
        if p.is_file()
    }
    assert restored == {
        path: "".join(f"{line}\n" for line in lines) for path, lines in files.items()
    }


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leaves the folder"):
        restore_files(
            create_df(spark, ARCHIVED_LINE, [("../outside", 1, "x")]),
            f"{tmp_path}/drop",
        )
    assert not (tmp_path / "outside").exists()


def test_scoring_overwrites_target_table_and_quarantines_invalid_lines(
    spark, tmp_path, scorer
):
    lines = [
        chat(text="great"),
        chat(text=None, user_id=5),
        "",
        '{"cut',
        chat(bits="many"),
    ]
    landing_dir = write_files(tmp_path / "drop", {"_in/chat_a.jsonl": lines})
    result = bronze.score_chat_files(
        spark, landing_dir, f"{tmp_path}/scored", scorer, "bronze_tests.chat"
    )
    assert_same_rows(
        spark.sql("SELECT user_id, sign(sentiment_score) FROM bronze_tests.chat"),
        [("7", 1), ("5", 0)],
    )
    rejected_df = result.rejected.read().selectExpr(
        "file_path", "left(line_text, 5)", "reason"
    )
    assert_same_rows(
        rejected_df,
        [
            ("_in/chat_a.jsonl", '{"cut', "malformed"),
            ("_in/chat_a.jsonl", '{"ts"', "mistyped"),
        ],
    )

    write_files(landing_dir, {"_in/chat_a.jsonl": ["nothing good"]})
    bronze.score_chat_files(
        spark, landing_dir, f"{tmp_path}/scored", scorer, "bronze_tests.chat"
    )
    assert spark.table("bronze_tests.chat").isEmpty()


def test_loads_heartbeats_only_from_expected_directories(spark, tmp_path):
    ignored_paths = [
        "viewers_demo.jsonl",
        "backup/viewers_a.jsonl",
        "_inbox/partner-1/x/data/viewers_a.jsonl",
    ]
    landing_dir = write_files(
        tmp_path / "drop", {path: [{"viewer_count": 1}] for path in ignored_paths}
    )
    with pytest.raises(FileNotFoundError, match="no heartbeat file"):
        bronze.load_viewer_files(spark, landing_dir, f"{tmp_path}/viewers")

    write_files(
        landing_dir,
        {
            "_inbox/partner-1/data/viewers_a.jsonl": [
                {"viewer_count": 0},
                "",
                {"viewer_count": "n/a"},
            ]
        },
    )
    bronze.load_viewer_files(spark, landing_dir, f"{tmp_path}/viewers")
    viewers_df = spark.table("viewers_bronze").select("file_path", "viewer_count")
    assert collect_tuples(viewers_df) == [("_inbox/partner-1/data/viewers_a.jsonl", 0)]


def test_audit_quarantines_invalid_lines_with_path_and_line_number(spark, tmp_path):
    rows = [
        ("chat_a.jsonl", 1, '{"viewer_count": "x"}'),
        ("chat_a.jsonl", 2, "7"),
        ("viewers_a.jsonl", 1, '{"viewer_count": "x"}'),
        ("notes.txt", 1, "7"),
    ]
    bronze.audit_lines(create_df(spark, ARCHIVED_LINE, rows), f"{tmp_path}/quarantine")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(*rows[1], "malformed"), (*rows[2], "mistyped")],
    )
