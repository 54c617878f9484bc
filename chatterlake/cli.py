"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chatterlake.jobs import daily, feeds, metrics_store, privacy, snapshot
from chatterlake.jobs.warehouse import DEFAULT_DATABASE, Warehouse
from chatterlake.plans import board, quality
from chatterlake.plans.scoring import ChatScorer
from chatterlake.queries import all_queries
from chatterlake.session import build_session
from chatterlake.sources import files
from chatterlake.streaming import archive, feed, live

CHECKS_FAILED = 3
"""Exit code for a job that completed but failed its quality checks, so no snapshot was published."""

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def _daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the warehouse from a drop folder, validate it and publish the snapshot."""
    return _run_batch(daily.run_daily, spark, options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge new chat files into the warehouse, validate it and publish the snapshot."""
    return _run_batch(daily.run_increment, spark, options)


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check the key constraints of a stored warehouse and show any keys that violate them."""
    tables = _load_tables(spark, options)
    quality_result = quality.quality_gate(tables)
    _show(quality_result.report, options)
    if quality_result.passed:
        return 0
    _show(
        quality.quality_violations(tables).orderBy("row_count", ascending=False),
        options,
    )
    return CHECKS_FAILED


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a stored warehouse's reports as one JSON document, skipping quality checks."""
    snapshot.export_snapshot(_load_tables(spark, options), options.output)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a drop folder's chat and heartbeats to the sinks as keyed records, ordered by time within each room."""
    feeds.publish_keyed(
        feeds.read_drop_folder(spark, _require_existing_path(spark, options.input)),
        options.output,
        options.number,
    )


def _anonymize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of a drop folder's chat with pseudonyms and masked mentions."""
    privacy.anonymize_chat_logs(
        spark,
        _require_existing_path(spark, options.input),
        options.output,
        _salt(spark, options),
    )


def _viewer_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Interleave the selected channels' heartbeats round-robin into one feed with evenly spaced timestamps."""
    heartbeats = feeds.read_drop_folder(
        spark, _require_existing_path(spark, options.input)
    )["viewers"]
    feeds.write_viewer_feed(
        heartbeats, options.channels, options.output, options.start, options.gap
    )


def _live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume the record streams into the metrics store and keep the dashboard up to date."""
    job = live.LiveBoard(spark, options.output, _scorer(spark, options))
    job.start(*_read_streams(spark, options), every=options.every).awaitTermination()


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive the record streams as a drop folder for the daily batch."""
    job = archive.ArchiveRecords(spark, options.output)
    job.start(*_read_streams(spark, options), every=options.every).awaitTermination()


def _board(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a dashboard panel from the live job's latest output or from a backfilled metrics store."""
    if options.live:
        published_board = live.read_published_board(
            spark, _require_existing_path(spark, options.live)
        )
        panel = board.extract_panel(published_board, options.panel, options.channel)
    else:
        store = metrics_store.open_store(
            spark, _require_existing_path(spark, options.store)
        )
        panel = board.build_panel(
            store.read(), options.panel, options.now, options.channel
        )
    _show(
        panel.orderBy(
            [name for name in ("tab", "place", "bucket_s") if name in panel.columns]
        ),
        options,
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove the expired items from a backfilled metrics store."""
    metrics_store.expire_items(
        metrics_store.open_store(spark, _require_existing_path(spark, options.store)),
        options.now,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of raw tables or on a stored warehouse."""
    _write_or_show(
        all_queries()[options.name](spark, _require_existing_path(spark, options.data)),
        options,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run ad hoc Spark SQL against the nine tables of a stored warehouse."""
    for name, table in _load_tables(spark, options).items():
        table.createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df, options)


def _run_batch(
    job: Callable[..., daily.DailyRun], spark: SparkSession, options: argparse.Namespace
) -> int:
    input_folder = _require_existing_path(spark, options.input)
    run = job(
        spark,
        input_folder,
        options.output,
        _salt(spark, options),
        _scorer(spark, options),
        options.database,
    )
    _show(run.verdict.report, options)
    return 0 if run.verdict.passed else CHECKS_FAILED


def _salt(spark: SparkSession, options: argparse.Namespace) -> str:
    return files.read_text(
        spark, _require_existing_path(spark, options.salt_file)
    ).removesuffix("\n")


def _read_streams(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    if options.published:
        return [
            feed.read_published_records(spark, options.published, name)
            for name in feeds.STREAM_NAMES
        ]
    return [feed.read_records(spark, folder) for folder in options.records]


def _scorer(spark: SparkSession, options: argparse.Namespace) -> ChatScorer:
    words, emotes = (
        spark.read.parquet(path) if path else None
        for path in (options.words, options.emotes)
    )
    return ChatScorer.create(words, emotes)


def _load_tables(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.exists():
        raise FileNotFoundError(f"there is no warehouse in {options.warehouse}")
    return warehouse.read_all()


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return the path or raise if it is missing, so that a mistyped path is not read as an empty table."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="chatterlake", description="Batch and live analytics for stream chat."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Command, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    input_help = "the drop folder of JSON Lines files"
    output_help = "the folder for Bronze, the warehouse and the snapshot"
    salt_help = "a file that holds the salt of the pseudonyms"
    batch_parsers = [
        add_command(
            name, handler, input=input_help, output=output_help, salt_file=salt_help
        )
        for name, handler in (("daily", _daily), ("refresh", _refresh))
    ]
    for subparser in batch_parsers:
        subparser.add_argument(
            "--database",
            default=DEFAULT_DATABASE,
            help="where the tables are registered",
        )

    add_command("check", _check, warehouse="the warehouse folder")
    add_command(
        "snapshot", _snapshot, warehouse="the warehouse folder", output="the JSON file"
    )
    add_command(
        "anonymize",
        _anonymize,
        input=input_help,
        output="the folder for the copy, which is replaced",
        salt_file=salt_help,
    )
    publish_parser = add_command(
        "publish", _publish, input=input_help, output="the folder for the two sinks"
    )
    publish_parser.add_argument(
        "--number",
        type=int,
        help="this publish's number from 1, which makes a retry harmless",
    )

    viewer_feed_parser = add_command(
        "viewer-feed", _viewer_feed, input=input_help, output="the folder for the feed"
    )
    viewer_feed_parser.add_argument(
        "--channels", nargs="+", required=True, help="in the order of their turns"
    )
    viewer_feed_parser.add_argument(
        "--start", type=float, default=time.time(), help="the first row's epoch second"
    )
    viewer_feed_parser.add_argument(
        "--gap", type=float, default=feeds.FEED_GAP_SECONDS, help="seconds between rows"
    )

    live_parser = add_command(
        "live", _live, output="the folder for the store, the board and the checkpoint"
    )
    archive_parser = add_command(
        "archive",
        _archive,
        output="the folder for the archive, the rejects and the checkpoint",
    )
    for subparser in (live_parser, archive_parser):
        stream_source_group = subparser.add_mutually_exclusive_group(required=True)
        stream_source_group.add_argument(
            "--records", nargs="+", help="folders that stream records are delivered to"
        )
        stream_source_group.add_argument(
            "--published", help="the output folder of the publish command"
        )
        subparser.add_argument(
            "--every",
            help="such as '2 seconds'; without it the job stops once it has caught up",
        )
    for subparser in [*batch_parsers, live_parser]:
        subparser.add_argument(
            "--words",
            help="a Parquet table of (token, kind, weight); the default is tiny",
        )
        subparser.add_argument("--emotes", help="a Parquet table of (emote, weight)")

    board_parser = add_command("board", _board)
    expire_parser = add_command("expire", _expire, store="the metrics store")
    board_source_group = board_parser.add_mutually_exclusive_group(required=True)
    board_source_group.add_argument(
        "--live", help="the output folder of the live command"
    )
    board_source_group.add_argument(
        "--store", help="a backfilled metrics store, which is shown as of --now"
    )
    board_parser.add_argument("--panel", choices=board.PANELS, default="tiles")
    board_parser.add_argument("--channel", help="show only this channel's tab")
    for subparser in (board_parser, expire_parser):
        subparser.add_argument(
            "--now",
            type=int,
            default=int(time.time()),
            help="an epoch second; by default the clock",
        )

    query_parser = add_command(
        "query", _query, data="a folder of raw tables, or a warehouse folder"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    sql_parser = add_command("sql", _sql, warehouse="the warehouse folder")
    sql_parser.add_argument("statement", metavar="SQL")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command in the given Spark session or a new one, and return its exit code."""
    options = build_parser().parse_args(argv)
    if options.run is None:
        for name, query in all_queries().items():
            print(f"{name:27} {_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(options.master), options) or 0
    except (FileNotFoundError, daily.SaltMismatchError) as error:
        print(f"chatterlake: {error}", file=sys.stderr)
        return 1
