"""Read input tables from a data folder. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake import schemas
from chatterlake.sources import files

INPUT_TABLES = {
    "chat_raw": schemas.CHAT,
    "viewers_raw": schemas.HEARTBEAT,
    "landing_lines": schemas.ARCHIVED_LINE,
    "stream_records": schemas.STREAM_RECORD,
    "metrics_store": schemas.METRICS_ITEM,
    "emote_weights": schemas.EMOTE_WEIGHT,
    "word_lexicon": schemas.LEXICON_WORD,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, on_all_cores: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Set ``on_all_cores`` to parallelize expensive per-row work."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
        files.escape_glob(path)
    )
    return repartition_for_parallelism(df, path) if on_all_cores else df


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if ``path`` is a single file with too few row groups to use half of them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_row_groups = files.count_row_groups(df.sparkSession, path)
    return (
        df.repartition(parallelism)
        if num_row_groups and 2 * num_row_groups < parallelism
        else df
    )
