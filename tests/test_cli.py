"""Tests for the CLI commands, invoked as a scheduler would run them. The chat data and salt are synthetic."""

import hashlib
import json
import re
import shlex
from pathlib import Path

import pytest

from chatterlake import cli
from chatterlake.jobs.metrics_store import overwrite_store, open_store
from chatterlake.queries import all_queries
from tests.support import BASE_MIDNIGHT_TS, chat, collect_tuples, write_files

LANDING_FILES = {
    "chat_a.jsonl": [
        chat(text="good"),
        chat(user_id="8", channel="beta", room_id=2),
        "not json",
    ],
    "viewers_a.jsonl": [
        {"ts": BASE_MIDNIGHT_TS, "channel": "alpha", "viewer_count": 5, "game": "Chess"}
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding '@' to the test's temporary directory."""
    write_files(tmp_path / "drop", LANDING_FILES)
    (tmp_path / "salt").write_text("pepper\n")
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)], spark
    )


def test_list_command_prints_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_documentation_lists_every_query():
    text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(all_queries())


def test_builds_refreshes_checks_and_queries_warehouse(spark, run, tmp_path, capsys):
    def read_snapshot_message_count(path):
        return json.loads((tmp_path / path).read_text())["kpis"]["msgs"]

    target_args = "--output @/lake --salt-file @/salt --database cli_tests"
    assert run(f"daily --input @/drop {target_args}") == 0
    assert read_snapshot_message_count("lake/snapshot.json") == 2
    user_keys = {row.user_key for row in spark.table("cli_tests.dim_user").collect()}
    assert hashlib.sha256(b"pepper7").hexdigest()[:12] in user_keys

    write_files(
        tmp_path / "next",
        {"chat_b.jsonl": [chat(text="good"), chat(ts=BASE_MIDNIGHT_TS + 86_400)]},
    )
    (tmp_path / "other").write_text("sugar")
    assert run("refresh --input @/next --output @/lake --salt-file @/other") == 1
    assert run(f"refresh --input @/next {target_args}") == 0
    assert (
        read_snapshot_message_count("lake/snapshot.json")
        == spark.table("cli_tests.fact_message").count()
        == 3
    )

    write_files(tmp_path / "bad", {"chat_c.jsonl": [chat(room_id=-77, text="orphan")]})
    assert run(f"refresh --input @/bad {target_args}") == cli.CHECKS_FAILED
    assert read_snapshot_message_count("lake/snapshot.json") == 3
    assert run("check --warehouse @/lake/warehouse") == cli.CHECKS_FAILED
    assert "-77" in capsys.readouterr().out

    assert run("snapshot --warehouse @/lake/warehouse --output @/unchecked.json") == 0
    assert read_snapshot_message_count("unchecked.json") == 4
    assert run("query channel_summary --data @/lake/warehouse --output @/summary") == 0
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert dict(summary_df.select("channel", "messages").collect()) == {
        "alpha": 2,
        "beta": 1,
    }
    assert run("sql --warehouse @/lake/warehouse 'SELECT game_name FROM dim_game'") == 0
    assert "Chess" in capsys.readouterr().out


def test_published_data_appears_on_board_and_expires(
    spark, run, tmp_path, awkward_data, capsys
):
    assert run("publish --input @/drop --output @/sinks") == 0
    assert (
        run(
            f"live --published @/sinks --output @/live --words {awkward_data}/word_lexicon.parquet"
        )
        == 0
    )
    item = (
        spark.read.parquet(f"{tmp_path}/live/store").filter("channel = 'alpha'").first()
    )
    assert item.sent_sum == 0.4404

    overwrite_store(
        open_store(spark, f"{tmp_path}/store"),
        spark.read.parquet(f"{tmp_path}/live/store"),
    )
    for source_args in ("--live @/live", f"--store @/store --now {item.window_s}"):
        assert run(f"board {source_args} --channel alpha") == 0
        stdout = capsys.readouterr().out
        assert "Chess" in stdout and "beta" not in stdout
    assert run(f"expire --store @/store --now {item.expire_at}") == 0
    assert not list(tmp_path.glob("store/*/*.parquet"))


def test_anonymizes_chat_from_landing_files(run, tmp_path, caplog):
    assert run("anonymize --input @/drop --output @/shared --salt-file @/salt") == 0
    assert hashlib.sha256(b"pepper7").hexdigest()[:12] in "".join(
        map(Path.read_text, tmp_path.glob("shared/part-*"))
    )
    assert "Left 1 bad lines out" in caplog.text


def test_writes_viewer_feed_from_landing_files(spark, run, tmp_path):
    assert (
        run(
            "viewer-feed --input @/drop --output @/feed --channels beta alpha --start 100"
        )
        == 0
    )
    assert collect_tuples(
        spark.read.json(f"{tmp_path}/feed").select("ts", "channel")
    ) == [(100, "alpha")]


@pytest.mark.parametrize(
    "line",
    [
        "check --warehouse @/typo",
        "refresh --input @/drop --output @/typo --salt-file @/salt",
    ],
)
def test_missing_path_fails_instead_of_reading_empty_table(run, capsys, line):
    assert run(line) == 1
    assert "typo" in capsys.readouterr().err
