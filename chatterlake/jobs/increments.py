"""Bring stored tables up to date with a new drop of chat, without rebuilding them.

Tables that are derived from Silver are written before Silver itself. Once Silver holds an increment, a repeated
merge finds nothing to change, and could not know that they were still due.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chatterlake.jobs.warehouse import Warehouse
from chatterlake.operators.joins import null_safe_join, upsert
from chatterlake.plans import gold
from chatterlake.plans.history import match_orphans
from chatterlake.plans.reports import daily_totals
from chatterlake.plans.silver import DEDUP_ORDER, SILVER_KEY
from chatterlake.session import run_concurrently
from chatterlake.sources.scratch import materialize
from chatterlake.sources.stored import (
    StoredTable,
    partition_names_agg,
    collect_partition_names,
    store,
)

# A resent payload may be spaced differently, which must not make it count as a correction.
_PRECEDENCE_SQL = ", ".join(
    f"{name} IS NULL, {name}" for name in DEDUP_ORDER if name != "event_info"
)

_IS_CORRECTION = "outcome = 'replaced'"


@dataclass(frozen=True)
class SilverChanges:
    """The ``rows`` that an increment adds to or corrects in stored Silver, each with its ``outcome``.

    ``days`` are all the days that they fall on, and ``corrected_days`` those on which a stored row is replaced.
    """

    silver: StoredTable
    rows: DataFrame
    days: set[str]
    corrected_days: set[str]

    def merged(self) -> DataFrame:
        """The changed days as they will be once the changes are applied."""
        only_added_to = self.silver.read(self.days - self.corrected_days)
        return (
            self._survivors()
            .unionByName(only_added_to)
            .unionByName(self.rows.drop("outcome"))
        )

    def apply(self) -> None:
        """Rewrite the corrected days. The others, such as old days with a few late rows, only get new files."""
        is_corrected = self.silver.in_partitions(self.corrected_days)
        rows = self.rows.drop("outcome")
        self.silver.rewrite(
            self._survivors().unionByName(rows.filter(is_corrected)),
            self.corrected_days,
        )
        if self.days - self.corrected_days:
            self.silver.append(rows.filter(~is_corrected))

    def replaced(self) -> DataFrame:
        """The stored rows that give way to a correction."""
        return self._against_corrections("left_semi")

    def _survivors(self) -> DataFrame:
        return self._against_corrections("left_anti")

    def _against_corrections(self, how: str) -> DataFrame:
        corrections = self.rows.filter(_IS_CORRECTION).select(*SILVER_KEY)
        return null_safe_join(
            self.silver.read(self.corrected_days), corrections, SILVER_KEY, how
        )


def find_silver_changes(silver: StoredTable, increment: DataFrame) -> SilverChanges:
    """Compare cleaned new chat with the stored days that it touches.

    A row is 'inserted' if its message is new, and 'replaced' if it is a preferred copy of a stored one. Copies
    share their time, so no other day can hold a match.
    """
    silver.recover()
    increment = materialize(increment)
    touched = silver.read(collect_partition_names(increment, "dt"))
    # Unlike the outer join below, this semi-join lets Spark leave the stored days in place if the increment is small.
    matches = null_safe_join(
        touched, increment.select(*SILVER_KEY), SILVER_KEY, "left_semi"
    )
    stored = matches.selectExpr(*SILVER_KEY, f"struct({_PRECEDENCE_SQL}) AS stored")
    days = Observation()
    changes = materialize(
        null_safe_join(increment, stored, SILVER_KEY, "left")
        .filter(f"stored IS NULL OR struct({_PRECEDENCE_SQL}) < stored")
        .selectExpr(
            *increment.columns, "IF(stored IS NULL, 'inserted', 'replaced') AS outcome"
        )
        .observe(
            days,
            partition_names_agg("dt").alias("all"),
            partition_names_agg("dt", _IS_CORRECTION).alias("corrected"),
        )
    )
    return SilverChanges(
        silver, changes, set(days.get["all"]), set(days.get["corrected"])
    )


def merge_silver(
    silver: StoredTable, increment: DataFrame, totals: StoredTable | None = None
) -> SilverChanges:
    """Upsert cleaned new chat into Silver, and refresh stored daily ``totals`` for the days that change."""
    changes = find_silver_changes(silver, increment)
    if totals:
        totals.overwrite(
            totals.arrange(daily_totals(gold.fact_message(changes.merged()))),
            changes.days,
        )
    changes.apply()
    return changes


def refresh_warehouse(warehouse: Warehouse, increment: DataFrame) -> SilverChanges:
    """Merge cleaned new chat into a built warehouse, which then equals one built from all the chat.

    The facts are replaced for the changed days only, and the dimensions are upserted from the changed rows. Other
    days are read only if a correction may have taken a name or a subscription out of a dimension.
    """
    changes = find_silver_changes(warehouse.table("silver_chat"), increment)

    def replace_days(model) -> None:
        table = warehouse.table(model.__name__)
        table.overwrite(table.arrange(model(changes.merged())), changes.days)

    def update(name: str, updated) -> None:
        table = warehouse.table(name)
        table.recover()
        table.rewrite(updated(table.read(), changes))

    if changes.days:
        dimensions = {
            "dim_user": _updated_users,
            "dim_channel": _updated_channels,
            "dim_date": _updated_dates,
        }
        updates = [partial(update, *dimension) for dimension in dimensions.items()]
        run_concurrently(
            warehouse.spark,
            [partial(replace_days, model) for model in gold.CHAT_FACTS] + updates,
        )
        changes.apply()
    return changes


def _updated_users(stored: DataFrame, changes: SilverChanges) -> DataFrame:
    sightings = _reload_stale_keys(
        stored.toDF("user_key", "is_sub", "dt"), changes, ["user_key"], "is_sub"
    )
    return gold.dim_user(sightings.unionByName(changes.rows.select(*sightings.columns)))


def _updated_channels(stored: DataFrame, changes: SilverChanges) -> DataFrame:
    sightings = _reload_stale_keys(
        stored.toDF("room_id", "channel"), changes, ["room_id", "channel"]
    )
    return gold.dim_channel(
        sightings.unionByName(changes.rows.select(*sightings.columns))
    )


def _updated_dates(stored: DataFrame, changes: SilverChanges) -> DataFrame:
    return stored.unionByName(gold.dim_date(changes.rows)).distinct()


def _reload_stale_keys(
    sightings: DataFrame, changes: SilverChanges, keys: list[str], *values: str
) -> DataFrame:
    """A dimension in Silver's columns, with Silver's own rows for each key that loses a value on the changed days."""
    if not changes.corrected_days:
        return sightings
    columns = [*keys, *values]
    lost = materialize(
        changes.replaced()
        .select(*columns)
        .subtract(changes.merged().select(*columns))
        .select(*keys)
    )
    if lost.isEmpty():
        return sightings
    whole = changes.silver.read(changes.silver.folders() - changes.days).unionByName(
        changes.merged()
    )
    afresh = null_safe_join(whole.select(*sightings.columns), lost, keys, "left_semi")
    return null_safe_join(sightings, lost, keys, "left_anti").unionByName(afresh)


def store_daily_totals(silver: StoredTable, folder: str) -> StoredTable:
    """Compute the daily totals of every room afresh, stored by day so that single days can be replaced."""
    return store(
        daily_totals(gold.fact_message(silver.read())).hint("rebalance", "dt"),
        folder,
        partition_by="dt",
    )


def merge_users(users: StoredTable, increment: DataFrame) -> DataFrame:
    """Upsert the user dimension from cleaned new chat alone. Returns the users 'inserted' or 'updated'."""
    users.recover()
    stored = users.read()
    known = stored.selectExpr("user_key", "struct(ever_sub, first_seen) AS stored")
    changes = materialize(
        null_safe_join(gold.dim_user(increment), known, ["user_key"], "left")
        .selectExpr(
            "user_key",
            "greatest(ever_sub, stored.ever_sub) AS ever_sub",
            "least(first_seen, stored.first_seen) AS first_seen",
            "IF(stored IS NULL, 'inserted', 'updated') AS outcome",
            "stored",
        )
        .filter("stored IS DISTINCT FROM struct(ever_sub, first_seen)")
        .drop("stored")
    )
    users.rewrite(upsert(stored, changes, ["user_key"]))
    return changes


def repair_channel_keys(
    silver_chat: DataFrame, silver_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write a Silver table in which every row has a valid room, and quarantine the rows that cannot get one.

    Returns all the orphans with their outcome. Hand in Silver as it is stored by day: it is read three times, and
    its sound rows are written in the layout that they have, without a shuffle.
    """
    orphans = materialize(match_orphans(silver_chat, gold.dim_channel(silver_chat)))
    repaired = orphans.filter("outcome = 'repaired'").withColumn(
        "room_id", F.col("channel_key")
    )
    restored = repaired.select(*silver_chat.columns).hint("rebalance", "dt")
    store(
        silver_chat.filter("room_id > 0").unionByName(restored),
        silver_folder,
        partition_by="dt",
    )
    unsound = orphans.filter("outcome <> 'repaired'").selectExpr(
        *silver_chat.columns, "outcome AS reason"
    )
    store(unsound, quarantine_folder)
    return orphans
