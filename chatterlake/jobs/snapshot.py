"""Export and read the dashboard snapshot: six reports in one nested JSON document.

Reports such as the raid list grow with the data, so the document is never held in memory. Tasks write the sorted
reports as text part files, which are then streamed into a single file. Each object is on its own line, so Spark
can also read the document back in parallel.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions import strict_json
from chatterlake.operators.ranking import number_rows
from chatterlake.plans import reports
from chatterlake.session import run_concurrently
from chatterlake.sources import files
from chatterlake.sources.scratch import create_scratch_folder

DEFAULT_NOTE = "Computed from the Gold tables of the chat warehouse."

# The document's sections and their field names, in the order of each report's columns.
SECTIONS = {
    "kpis": ("msgs", "users", "channels", "days", "raids", "bits"),
    "by_channel": ("channel", "msgs", "dau", "sub_pct", "avg_sent"),
    "daily": ("dt", "channel", "msgs", "avg_sent"),
    "revenue": ("channel", "subs", "resubs", "gifts"),
    "raids": ("channel", "viewers"),
    "viewers": ("channel", "peak", "game"),
}


def export_snapshot(
    gold_tables: Mapping[str, DataFrame], path: str, note: str = DEFAULT_NOTE
) -> None:
    """Write the snapshot to ``path``, replacing any existing one only once the new one is complete."""
    messages_df = gold_tables["fact_message"]
    events_df = gold_tables["fact_event"]
    channels_df = gold_tables["dim_channel"]
    report_dfs = {
        "kpis": reports.kpi_totals(gold_tables),
        "by_channel": reports.channel_summary(messages_df, channels_df),
        "daily": reports.daily_trend(messages_df, channels_df),
        "revenue": reports.revenue_events(events_df, channels_df),
        "raids": reports.raid_sizes(events_df, channels_df),
        "viewers": reports.peak_viewers(gold_tables["fact_viewer"]),
    }
    spark = messages_df.sparkSession
    staging_folder = create_scratch_folder(spark, "snapshot")

    def write_section(section: str) -> None:
        section_df = report_dfs[section].toDF(*SECTIONS[section])
        lines_df = section_df.selectExpr(
            "concat(',', to_json(struct(*), map('ignoreNullFields', 'false')))"
        )
        lines_df.write.text(f"{staging_folder}/{section}", compression="none")

    run_concurrently(spark, [partial(write_section, section) for section in SECTIONS])
    with files.replacing(spark, path) as writer:
        writer.write(f'{{\n"generated_note":{json.dumps(note, ensure_ascii=False)}')
        for section in SECTIONS:
            prefix, suffix = ("", "") if section == "kpis" else ("[", "]")
            writer.write(f',\n"{section}":{prefix}\n')
            _append_section(spark, f"{staging_folder}/{section}", writer)
            writer.write(suffix)
        writer.write("\n}\n")


def _append_section(
    spark: SparkSession, folder: str, writer: files.FileBuilder
) -> None:
    """Append a section's part files in order, skipping the leading comma of the first object."""
    has_written = False
    for part_file in sorted(
        files.glob(spark, f"{files.escape_glob(folder)}/part-*"),
        key=lambda name: (len(name), name),
    ):
        has_written |= writer.copy(part_file, skip=0 if has_written else 1)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot as one row per field: ``section``, 1-based ``place``, ``field``, and ``num`` or ``txt``."""
    # Each section has a unique set of fields, so an object's keys identify its section.
    cases = " ".join(
        f"WHEN '{','.join(fields)}' THEN '{section}'"
        for section, fields in SECTIONS.items()
    )
    objects_df = (
        spark.read.text(files.escape_glob(path), lineSep="\n")
        .filter("""value RLIKE '^,?[{]"'""")
        .selectExpr(
            "trim(LEADING ',' FROM value) AS object",
            "_metadata.file_block_start AS offset",
            "monotonically_increasing_id() AS position",
        )
        .selectExpr(
            "*",
            f"CASE array_join(json_object_keys(object), ',') {cases} END AS section",
        )
    )
    numbered_df = number_rows(objects_df, ["section"], ["offset", "position"], "place")
    fields_df = numbered_df.select(
        "section",
        "place",
        F.inline(strict_json.object_entries("object")).alias("field", "value"),
    )
    value_cols = {
        "num": strict_json.as_type("value", "double"),
        "txt": strict_json.as_type("value", "string"),
    }
    return fields_df.withColumns(value_cols).drop("value")
