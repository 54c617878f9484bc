"""Daily batch pipeline: build the warehouse from a drop folder, validate it and publish a snapshot.

The output folder contains ``bronze/``, ``warehouse/``, ``quality_report/``, ``snapshot.json`` and ``salt.sha256``.
"""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatterlake.jobs import bronze
from chatterlake.jobs.increments import refresh_warehouse
from chatterlake.jobs.snapshot import export_snapshot, read_snapshot
from chatterlake.jobs.warehouse import DEFAULT_DATABASE, Warehouse, build_warehouse
from chatterlake.plans.quality import QualityGateResult, quality_gate
from chatterlake.plans.scoring import ChatScorer
from chatterlake.plans.silver import silver_chat
from chatterlake.session import run_concurrently
from chatterlake.sources import files
from chatterlake.sources.stored import StoredTable, store

logger = logging.getLogger(__name__)


class SaltMismatchError(ValueError):
    """The salt differs from the one used to build the warehouse, so every existing user would get a second key."""


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run. The snapshot was published if and only if ``verdict.passed``."""

    warehouse: Warehouse
    verdict: QualityGateResult
    snapshot_path: str

    def summary(self) -> DataFrame:
        """Return table row counts, check failures and the snapshot (if published), all in the snapshot's row schema."""
        row_counts_df = self.warehouse.row_counts().selectExpr(
            "'tables' AS section", "table_name AS field", "row_count"
        )
        checks_df = self.verdict.report.selectExpr(
            "'checks'", "concat_ws('.', table_name, column_name, test)", "failures"
        )
        summary_df = row_counts_df.union(checks_df).selectExpr(
            "section",
            "1L AS place",
            "field",
            "double(row_count) AS num",
            "string(NULL) AS txt",
        )
        if not self.verdict.passed:
            return summary_df
        return summary_df.unionByName(
            read_snapshot(self.warehouse.spark, self.snapshot_path)
        )


def run_daily(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    salt: str,
    scorer: ChatScorer | None = None,
    database: str = DEFAULT_DATABASE,
) -> DailyRun:
    """Ingest, score, model, validate and publish all data in ``input_folder``.

    Each stage rebuilds its output from the previous stage, so the job is safe to rerun after any interruption.
    If a quality check fails, the previous snapshot is kept and the failure is logged and saved in ``quality_report``.
    """
    bronze_folder = f"{output_folder}/bronze"

    def load_chat() -> StoredTable:
        bronze.ingest_chat_files(spark, input_folder, f"{bronze_folder}/chat")
        lines_df = bronze.read_bronze_lines(spark, f"{bronze_folder}/chat")
        table_name = f"{database}.chat_scored"
        return bronze.store_scored_lines(
            lines_df,
            f"{bronze_folder}/chat_scored",
            scorer or ChatScorer.create(),
            table_name,
        ).scored

    def load_heartbeats() -> StoredTable:
        return bronze.load_viewer_files(
            spark,
            input_folder,
            f"{bronze_folder}/viewers",
            f"{database}.viewers_bronze",
        )

    logger.info("Loading %s into Bronze.", input_folder)
    chat, heartbeats = run_concurrently(spark, [load_chat, load_heartbeats])
    logger.info("Building the warehouse.")
    warehouse = build_warehouse(
        chat.read(), heartbeats.read(), f"{output_folder}/warehouse", salt, database
    )
    files.write_text(spark, f"{output_folder}/salt.sha256", _fingerprint(salt))
    return _check_and_publish(warehouse, output_folder)


def run_increment(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    salt: str,
    scorer: ChatScorer | None = None,
    database: str = DEFAULT_DATABASE,
) -> DailyRun:
    """Merge new, late and redelivered chat from ``input_folder`` into the :func:`run_daily` warehouse, and publish.

    Heartbeats have no deduplication key, so only the full run loads them. Like the full run, this job is safe to
    rerun after an interruption.
    """
    warehouse = Warehouse(spark, f"{output_folder}/warehouse")
    if not warehouse.exists():
        raise FileNotFoundError(
            f"there is no warehouse in {output_folder} to merge into"
        )
    if files.read_text(spark, f"{output_folder}/salt.sha256") != _fingerprint(salt):
        raise SaltMismatchError(
            f"no full run in {output_folder} has finished with this salt"
        )
    logger.info("Scoring the chat in %s.", input_folder)
    increment_folder = f"{output_folder}/bronze/chat_increment"
    table_name = f"{database}.chat_increment"
    chat = bronze.score_chat_files(
        spark, input_folder, increment_folder, scorer or ChatScorer.create(), table_name
    ).scored
    changes = refresh_warehouse(warehouse, silver_chat(chat.read(), salt))
    logger.info("Changed days: %s.", ", ".join(sorted(changes.days)) or "none")
    warehouse.register(database)
    return _check_and_publish(warehouse, output_folder)


def _fingerprint(salt: str) -> str:
    return hashlib.sha256(salt.encode()).hexdigest()


def _check_and_publish(warehouse: Warehouse, output_folder: str) -> DailyRun:
    tables = warehouse.read_all()
    run = DailyRun(warehouse, quality_gate(tables), f"{output_folder}/snapshot.json")
    report = store(run.verdict.report, f"{output_folder}/quality_report")
    if run.verdict.passed:
        export_snapshot(tables, run.snapshot_path)
        logger.info("All checks passed. Published %s.", run.snapshot_path)
    else:
        logger.warning(
            "Quality checks failed, so the snapshot was not replaced. See %s.",
            report.path,
        )
    return run
