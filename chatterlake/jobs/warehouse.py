"""The stored warehouse: two Silver and seven Gold tables in one folder."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chatterlake import schemas
from chatterlake.operators.joins import union_all
from chatterlake.plans import gold, silver
from chatterlake.plans.parsing import payload_to_json
from chatterlake.session import run_concurrently
from chatterlake.sources import files
from chatterlake.sources.stored import StoredTable

DEFAULT_DATABASE = "chatterlake"


class TableLayout(NamedTuple):
    """How a table is stored."""

    schema: schemas.Schema
    partition_by: str | None = None


TABLE_LAYOUTS = {
    "silver_chat": TableLayout(schemas.SILVER_CHAT, "dt"),
    "silver_viewers": TableLayout(schemas.SILVER_VIEWERS, "dt"),
    "dim_channel": TableLayout(schemas.DIM_CHANNEL),
    "dim_user": TableLayout(schemas.DIM_USER),
    "dim_date": TableLayout(schemas.DIM_DATE),
    "dim_game": TableLayout(schemas.DIM_GAME),
    "fact_message": TableLayout(schemas.FACT_MESSAGE, "date_key"),
    "fact_event": TableLayout(schemas.FACT_EVENT, "date_key"),
    "fact_viewer": TableLayout(schemas.FACT_VIEWER, "date_key"),
}

# The Gold models that read each Silver table.
_MODELS = {
    "silver_chat": gold.CHAT_FACTS + gold.CHAT_DIMENSIONS,
    "silver_viewers": gold.VIEWER_MODELS,
}


@dataclass(frozen=True)
class Warehouse:
    """Access to the tables in a warehouse folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> StoredTable:
        """One of the nine tables."""
        return StoredTable(self.spark, f"{self.folder}/{name}", *TABLE_LAYOUTS[name])

    def exists(self) -> bool:
        """Whether a warehouse has been built in the folder."""
        return files.exists(self.spark, self.table("silver_chat").path)

    def read_all(self) -> dict[str, DataFrame]:
        """Every table by name."""
        return {name: self.table(name).read() for name in TABLE_LAYOUTS}

    def register(self, database: str = DEFAULT_DATABASE) -> None:
        """Make every table, with the days that it has now, queryable by name in ``database``."""
        for name in TABLE_LAYOUTS:
            self.table(name).register(f"{database}.{name}")

    def row_counts(self) -> DataFrame:
        """The ``row_count`` of every ``table_name``."""
        tables = self.read_all().items()
        return union_all(
            rows.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
            for name, rows in tables
        )

    def column_profile(self) -> DataFrame:
        """One row per stored column, with its table's rows and its own nulls."""
        return union_all(
            _profile_table(name, rows) for name, rows in self.read_all().items()
        )


def _profile_table(name: str, rows: DataFrame) -> DataFrame:
    nulls = ", ".join(
        f"'{column}', count_if({column} IS NULL)" for column in rows.columns
    )
    counts = rows.selectExpr(
        "count(*) AS row_count", f"explode(map({nulls})) AS (column_name, null_count)"
    )
    return counts.selectExpr(
        f"'{name}' AS table_name", "column_name", "row_count", "null_count"
    )


def build_warehouse(
    scored_chat: DataFrame,
    heartbeats: DataFrame,
    folder: str,
    salt: str,
    database: str = DEFAULT_DATABASE,
) -> Warehouse:
    """Replace all nine tables and register them in ``database``.

    Silver is written first and Gold is derived from the stored copy, so chat is scored and de-duplicated once.
    Silver's files are cut by day, so the facts keep that layout without another shuffle.
    """
    spark = scored_chat.sparkSession
    warehouse = Warehouse(spark, folder)
    cleaned = {
        "silver_chat": silver.silver_chat(payload_to_json(scored_chat), salt),
        "silver_viewers": silver.silver_viewers(heartbeats),
    }

    def publish(name: str, rows: DataFrame) -> None:
        table = warehouse.table(name)
        table.overwrite(rows)
        table.register(f"{database}.{name}")

    def build_branch(name: str) -> None:
        table = warehouse.table(name)
        publish(name, table.arrange(cleaned[name]))
        stored = table.read()
        run_concurrently(
            spark,
            [
                partial(publish, model.__name__, model(stored))
                for model in _MODELS[name]
            ],
        )

    run_concurrently(spark, [partial(build_branch, name) for name in cleaned])
    return warehouse
