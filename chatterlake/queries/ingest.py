"""File ingestion and export: the daily batch, its Bronze stages, and feeds for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.jobs import bronze, feeds, privacy
from chatterlake.jobs.daily import run_daily
from chatterlake.queries.inputs import Inputs

FEED_START = 1_781_200_000


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the archived drop folder; return table sizes, check results and any snapshot."""
    inputs = Inputs(spark, data_dir)
    run = run_daily(
        spark,
        inputs.drop_folder(),
        inputs.folder("lake"),
        inputs.salt,
        inputs.scorer,
        inputs.database,
    )
    return run.summary()


def land_bronze_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder's chat files into Bronze; return line and byte counts per file."""
    inputs = Inputs(spark, data_dir)
    bronze.ingest_chat_files(spark, inputs.drop_folder(), inputs.folder("bronze"))
    return bronze.summarize_bronze_files(spark, inputs.folder("bronze"))


def score_chat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and score the drop folder's chat files; return the resulting catalog table."""
    inputs = Inputs(spark, data_dir)
    table_name = f"{inputs.database}.chat_scored"
    bronze.score_chat_files(
        spark,
        inputs.drop_folder(),
        inputs.folder("chat_scored"),
        inputs.scorer,
        table_name,
    )
    return spark.table(table_name)


def load_viewer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folder's heartbeat files; return the resulting catalog table."""
    inputs = Inputs(spark, data_dir)
    table_name = f"{inputs.database}.viewers_bronze"
    bronze.load_viewer_files(
        spark, inputs.drop_folder(), inputs.folder("viewers"), table_name
    )
    return spark.table(table_name)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed, type-mismatched and valid lines per landing file, and quarantine invalid lines."""
    inputs = Inputs(spark, data_dir)
    return bronze.audit_lines(inputs.lines(), inputs.folder("quarantine"))


def anonymize_chat_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a shareable copy of the landing chat files with pseudonyms and masked mentions; return its lines."""
    inputs = Inputs(spark, data_dir)
    privacy.anonymize_chat_logs(
        spark, inputs.drop_folder(), inputs.folder("shared"), inputs.salt
    )
    return privacy.read_anonymized(spark, inputs.folder("shared"))


def publish_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish chat and heartbeats as JSON records in time order per room; return the published records."""
    inputs = Inputs(spark, data_dir)
    sinks_dir = inputs.folder("sinks")
    publish_no = feeds.publish_keyed(
        {"chat": inputs.table("chat_raw"), "viewers": inputs.table("viewers_raw")},
        sinks_dir,
    )
    return feeds.read_published(spark, sinks_dir, publish_no)


def interleave_viewer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fixed-interval heartbeat feed that interleaves all channels with chat in round-robin order."""
    inputs = Inputs(spark, data_dir)
    channels = inputs.table("chat_raw").select("channel")
    return feeds.write_viewer_feed(
        inputs.table("viewers_raw"), channels, inputs.folder("feed"), FEED_START
    )
