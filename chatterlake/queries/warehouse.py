"""Warehouse queries: the full build, each of the nine tables, and the data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake import schemas
from chatterlake.jobs import warehouse
from chatterlake.plans import quality
from chatterlake.queries.inputs import Inputs


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all nine tables, and return the row and null counts for every stored column."""
    inputs = Inputs(spark, data_dir)
    chat_df = inputs.scorer.score(inputs.chat())
    heartbeats_df = inputs.table("viewers_raw")
    result = warehouse.build_warehouse(
        chat_df, heartbeats_df, inputs.folder("warehouse"), inputs.salt, inputs.database
    )
    return result.column_profile()


def silver_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chat message or event, with a sentiment score, pseudonymized user and date."""
    return Inputs(spark, data_dir).silver()


def silver_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heartbeats that have a viewer count, with a date column added."""
    return Inputs(spark, data_dir).heartbeats()


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel dimension: one row per valid room ID and channel name."""
    return Inputs(spark, data_dir).channels()


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension: one row per pseudonymized user, with an ever-subscribed flag and first-seen date."""
    return Inputs(spark, data_dir).users()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: one row per date with chat activity, with its calendar attributes."""
    return Inputs(spark, data_dir).dates()


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the game dimension: one row per stream category."""
    return Inputs(spark, data_dir).games()


def fact_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message or cheer, with dimension keys, flags and text features."""
    return Inputs(spark, data_dir).messages(*schemas.FACT_MESSAGE)


def fact_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscription, raid or other event."""
    return Inputs(spark, data_dir).events(*schemas.FACT_EVENT)


def fact_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled viewer count."""
    return Inputs(spark, data_dir).viewers()


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failures for each of the eight key integrity checks that must pass before publishing."""
    return quality.quality_gate(Inputs(spark, data_dir).star()).report


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate, missing and orphaned keys that caused checks to fail."""
    return quality.quality_violations(Inputs(spark, data_dir).star())
