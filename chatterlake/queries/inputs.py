"""Inputs for the named queries: source tables and the Silver and Gold tables derived from them."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chatterlake import schemas
from chatterlake.jobs.warehouse import Warehouse
from chatterlake.plans import gold, silver
from chatterlake.plans.parsing import CHAT_FIELDS, parse_valid_rows
from chatterlake.plans.scoring import ChatScorer
from chatterlake.session import configure
from chatterlake.sources.archive import restore_files
from chatterlake.sources.drop_folder import (
    CHAT_FILES,
    VIEWER_FILES,
    strip_byte_order_mark,
)
from chatterlake.sources.scratch import materialize, create_scratch_folder
from chatterlake.sources.tables import read_table

SALT = "chat-salt:"
"""Default salt for the named queries. It is public, so configure a secret salt for real data."""

SALT_CONFIG_KEY = "spark.chatterlake.secret.salt"
"""Session config key that overrides :data:`SALT`. Spark redacts values whose key contains 'secret'."""


@dataclass(frozen=True)
class Inputs:
    """Per-query access to the tables in a data directory. Derived tables include only the requested columns.

    The directory contains either raw input tables or a prebuilt warehouse, whose tables are read directly.
    """

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        configure(self.spark)

    @property
    def salt(self) -> str:
        """The salt used for pseudonymization."""
        return self.spark.conf.get(SALT_CONFIG_KEY, SALT)

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def chat(self) -> DataFrame:
        """Read raw chat, distributed across all cores for scoring."""
        return read_table(self.spark, self.data_dir, "chat_raw", on_all_cores=True)

    def records(self) -> DataFrame:
        """Read captured stream records, distributed across all cores for decoding."""
        return read_table(
            self.spark, self.data_dir, "stream_records", on_all_cores=True
        )

    def lines(self) -> DataFrame:
        """Read archived landing lines, distributed across all cores for parsing."""
        return read_table(self.spark, self.data_dir, "landing_lines", on_all_cores=True)

    @cached_property
    def scorer(self) -> ChatScorer:
        """The sentiment scorer built from the data directory's word and emote lexicons."""
        return ChatScorer.create(
            self.table("word_lexicon"), self.table("emote_weights")
        )

    def silver(self, *columns: str, by_day: bool = False) -> DataFrame:
        """Return Silver chat, optionally partitioned by day. Deduplication runs first to avoid scoring duplicates."""
        columns = columns or tuple(schemas.SILVER_CHAT)
        if self._warehouse:
            return self._stored("silver_chat").select(*columns)
        if "sentiment_score" not in columns:
            return silver.silver_chat(
                self.table("chat_raw"), self.salt, columns, by_day
            )
        input_columns = [
            name
            for name in dict.fromkeys([*columns, "text", "emotes"])
            if name != "sentiment_score"
        ]
        return self.scorer.score(self.silver(*input_columns, by_day=by_day)).selectExpr(
            *columns
        )

    def appearances(self) -> DataFrame:
        """Return Silver's ``user_key`` and ``dt`` columns, for queries that are unaffected by duplicates."""
        if self._warehouse:
            return self.silver("user_key", "dt")
        return silver.appearances(self.table("chat_raw"), self.salt)

    def heartbeats(self) -> DataFrame:
        """Return Silver heartbeats."""
        if self._warehouse:
            return self._stored("silver_viewers")
        return silver.silver_viewers(self.table("viewers_raw"))

    def messages(self, *columns: str) -> DataFrame:
        """Return the message fact table."""
        if self._warehouse:
            return self._stored("fact_message").select(*columns)
        return gold.fact_message(
            self.silver(*gold.required_silver_columns(columns)), columns
        )

    def events(self, *columns: str) -> DataFrame:
        """Return the event fact table."""
        if self._warehouse:
            return self._stored("fact_event").select(*columns)
        return gold.fact_event(
            self.silver(*gold.required_silver_columns(columns)), columns
        )

    def viewers(self) -> DataFrame:
        """Return the viewer fact table."""
        return (
            self._stored("fact_viewer")
            if self._warehouse
            else gold.fact_viewer(self.heartbeats())
        )

    def channels(self) -> DataFrame:
        """Return the channel dimension."""
        return (
            self._stored("dim_channel")
            if self._warehouse
            else gold.dim_channel(self.silver("room_id", "channel"))
        )

    def users(self) -> DataFrame:
        """Return the user dimension."""
        return (
            self._stored("dim_user")
            if self._warehouse
            else gold.dim_user(self.silver("user_key", "is_sub", "dt"))
        )

    def dates(self) -> DataFrame:
        """Return the date dimension."""
        return (
            self._stored("dim_date")
            if self._warehouse
            else gold.dim_date(self.appearances())
        )

    def games(self) -> DataFrame:
        """Return the game dimension."""
        return (
            self._stored("dim_game")
            if self._warehouse
            else gold.dim_game(self.heartbeats())
        )

    def messages_and_channels(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the message fact table (pre-aggregated if derived) and channel dimension in one pass over chat."""
        if self._warehouse:
            return self.messages(*columns), self.channels()
        chat = self._folded(*columns, "channel", "channel_key")
        return gold.fact_message(
            chat, _preaggregated_columns(columns)
        ), gold.dim_channel(chat)

    def star(self, *measures: str) -> dict[str, DataFrame]:
        """Return the star schema's chat facts and dimensions in one pass, with keys and the given message measures."""
        if self._warehouse:
            return {
                model.__name__: self._stored(model.__name__)
                for model in gold.CHAT_FACTS + gold.CHAT_DIMENSIONS
            }
        keys = ("channel_key", "user_key", "date_key")
        chat = self._folded(*keys, "channel", "is_sub", *measures)
        return {
            "fact_message": gold.fact_message(
                chat, _preaggregated_columns([*keys, *measures])
            ),
            "fact_event": gold.fact_event(
                chat, _preaggregated_columns([*keys, "event_type"])
            ),
            **{model.__name__: model(chat) for model in gold.CHAT_DIMENSIONS},
        }

    def dropped_chat(self) -> DataFrame:
        """Parse the valid lines of the archived chat files into raw chat rows."""
        return parse_valid_rows(
            strip_byte_order_mark(self.lines()).filter(CHAT_FILES.holds()), CHAT_FIELDS
        )

    def dropped_heartbeats(self) -> DataFrame:
        """Parse the valid lines of the archived heartbeat files into raw heartbeat rows."""
        return parse_valid_rows(
            strip_byte_order_mark(self.lines()).filter(VIEWER_FILES.holds()),
            schemas.HEARTBEAT,
        )

    def drop_folder(self) -> str:
        """Restore the archived files to a drop folder and return its path."""
        folder = self.folder("drop")
        restore_files(self.table("landing_lines"), folder)
        return folder

    def folder(self, name: str) -> str:
        """Return a job output path under this query's own directory in shared scratch storage."""
        return f"{self._workspace}/{name}"

    @cached_property
    def database(self) -> str:
        """A catalog database name unique to this query."""
        return f"chatterlake_{uuid.uuid4().hex}"

    @cached_property
    def _workspace(self) -> str:
        return create_scratch_folder(self.spark, "query")

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, self.data_dir)
        return warehouse if warehouse.exists() else None

    def _stored(self, name: str) -> DataFrame:
        return self._warehouse.table(name).read()

    def _folded(self, *fact_columns: str) -> DataFrame:
        """Pre-aggregate and materialize Silver so that downstream consumers do not each recompute it from raw chat."""
        return materialize(
            gold.preaggregate(self.silver(*gold.required_silver_columns(fact_columns)))
        )


def _preaggregated_columns(columns: Sequence[str]) -> list[str]:
    return [
        *("mood" if name == "sentiment_score" else name for name in columns),
        "repeats",
    ]
