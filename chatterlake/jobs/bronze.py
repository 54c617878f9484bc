"""Bronze ingestion from a drop folder: ingest and score chat files, load heartbeats and audit the input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.operators.joins import union_all
from chatterlake.plans.parsing import CHAT_FIELDS, parse_lines
from chatterlake.plans.scoring import ChatScorer
from chatterlake.sources import files
from chatterlake.sources.drop_folder import (
    BYTE_ORDER_MARK,
    CHAT_FILES,
    VIEWER_FILES,
    FileSet,
    strip_byte_order_mark,
    read_lines,
)
from chatterlake.sources.scratch import materialize
from chatterlake.sources.stored import StoredTable, store

_BRONZE_SCHEMA = {
    "file_path": "string",
    "offset": "bigint",
    "position": "bigint",
    "content": "string",
}
_IS_INVALID = "status IN ('malformed', 'mistyped')"


def ingest_chat_files(
    spark: SparkSession,
    drop_folder: str,
    bronze_folder: str,
    file_set: FileSet = CHAT_FILES,
) -> None:
    """Overwrite Bronze with the raw content of the drop folder's chat files.

    Bronze is a Parquet table whose file sizes follow task partitioning, not the number or size of source files. To
    reconstruct a source file, concatenate its rows' ``content`` ordered by ``offset`` and ``position``: the byte
    order mark (BOM) if it had one, then each line with a trailing newline.
    """
    lines_df = read_lines(spark, drop_folder, file_set).selectExpr(
        "* EXCEPT (line_text)",
        "monotonically_increasing_id() AS position",
        r"concat(line_text, '\n') AS content",
        "octet_length(line_text) + 1 AS size",
    )
    # The line reader strips the BOM, which shows up as three missing bytes (two if the file has no trailing newline).
    by_file = store(lines_df, bronze_folder).read().groupBy("file_path")
    bom_files_df = by_file.agg(F.expr("max(file_size) - sum(size) AS missing")).filter(
        "missing >= 2"
    )
    if not bom_files_df.isEmpty():
        bom_rows_df = bom_files_df.selectExpr(
            "file_path",
            "0L AS offset",
            "-1L AS position",
            f"'{BYTE_ORDER_MARK}' AS content",
        )
        StoredTable(spark, bronze_folder, _BRONZE_SCHEMA).append(bom_rows_df)


def read_bronze_lines(spark: SparkSession, bronze_folder: str) -> DataFrame:
    """Read the lines in Bronze, each with its source ``file_path``."""
    lines_df = (
        StoredTable(spark, bronze_folder, _BRONZE_SCHEMA).read().filter("position >= 0")
    )
    return lines_df.selectExpr(
        "file_path", r"substring_index(content, '\n', 1) AS line_text"
    )


def summarize_bronze_files(spark: SparkSession, bronze_folder: str) -> DataFrame:
    """Return the line and byte counts for each source file in Bronze."""
    return (
        StoredTable(spark, bronze_folder, _BRONZE_SCHEMA)
        .read()
        .groupBy("file_path")
        .agg(
            F.expr("count_if(position >= 0) AS line_count"),
            F.expr("sum(octet_length(content)) AS byte_count"),
        )
    )


def score_lines(lines_df: DataFrame, scorer: ChatScorer) -> DataFrame:
    """Parse and score chat lines. ``outcome`` is 'scored', or 'rejected' with the raw line and a ``reason``."""
    parsed_df = parse_lines(lines_df, CHAT_FIELDS).filter("status <> 'blank'")
    return scorer.score(parsed_df).selectExpr(
        *schemas.SCORED_CHAT,
        f"IF({_IS_INVALID}, line_text, NULL) AS line_text",
        f"IF({_IS_INVALID}, status, NULL) AS reason",
        f"IF({_IS_INVALID}, 'rejected', 'scored') AS outcome",
    )


@dataclass(frozen=True)
class ScoredChat:
    """Output tables of chat scoring: the scored rows and the lines that failed to parse."""

    scored: StoredTable
    rejected: StoredTable


def store_scored_lines(
    lines_df: DataFrame, folder: str, scorer: ChatScorer, table_name: str
) -> ScoredChat:
    """Overwrite the scored and rejected datasets in a single pass, and register the scored one as ``table_name``."""
    spark = lines_df.sparkSession
    store(score_lines(lines_df, scorer), folder, partition_by="outcome")
    scored_table = StoredTable(spark, f"{folder}/outcome=scored", schemas.SCORED_CHAT)
    files.make_folder(spark, scored_table.path)
    scored_table.register(table_name)
    return ScoredChat(
        scored_table,
        StoredTable(spark, f"{folder}/outcome=rejected", schemas.REJECTED_LINE),
    )


def score_chat_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    scorer: ChatScorer,
    table_name: str = "chat_scored",
) -> ScoredChat:
    """Score every chat file under ``input_folder`` and write the result to a Parquet table."""
    return store_scored_lines(
        read_lines(spark, input_folder, CHAT_FILES), output_folder, scorer, table_name
    )


def load_viewer_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    table_name: str = "viewers_bronze",
    file_set: FileSet = VIEWER_FILES,
) -> StoredTable:
    """Load valid heartbeat records into a registered table. Raise ``FileNotFoundError`` if no file matches."""
    if not any(file_set.find(spark, input_folder)):
        raise FileNotFoundError(
            f"no heartbeat file in {input_folder} matches {file_set}"
        )
    parsed_df = parse_lines(
        read_lines(spark, input_folder, file_set), schemas.HEARTBEAT
    )
    table = store(
        parsed_df.filter("status = 'good'").select("file_path", *schemas.HEARTBEAT),
        output_folder,
    )
    table.register(table_name)
    return table


def audit_lines(lines_df: DataFrame, quarantine_folder: str) -> DataFrame:
    """Count each input file's lines by parse status, and quarantine invalid lines with their line number and reason."""
    feed = (
        F.when(CHAT_FILES.holds(), "chat")
        .when(VIEWER_FILES.holds(), "viewers")
        .otherwise("ignored")
    )
    routed_df = strip_byte_order_mark(lines_df).withColumn("feed", feed)
    classified_df = union_all(
        [
            parse_lines(routed_df.filter("feed = 'chat'"), CHAT_FIELDS),
            parse_lines(routed_df.filter("feed = 'viewers'"), schemas.HEARTBEAT),
            routed_df.filter("feed = 'ignored'"),
        ]
    )
    bad_line = F.expr(
        f"IF({_IS_INVALID}, struct(line_no, line_text), NULL) AS bad_line"
    )
    audit_df = materialize(
        classified_df.groupBy("file_path", "feed", "status", bad_line).count()
    )
    store(
        audit_df.filter(_IS_INVALID).selectExpr(
            "file_path", "bad_line.*", "status AS reason"
        ),
        quarantine_folder,
    )
    status_counts = (
        F.expr(f"sum(count * int(status = '{status}')) AS {status}_lines")
        for status in ("blank", "malformed", "mistyped", "good")
    )
    return audit_df.groupBy("file_path", "feed").agg(
        F.expr("sum(count) AS line_count"), *status_counts
    )
