"""Plain Parquet tables that support full or per-partition overwrites and recovery from interrupted jobs."""

import json
import secrets
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.schemas import Schema, to_ddl
from chatterlake.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer can prune from a plan."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def collect_partition_names(df: DataFrame, column: str) -> set[str]:
    """Collect the distinct partition values as used in folder names. ``column`` must be a date or a time bucket."""
    names_df = df.select(column).distinct().select(_partition_name_expr(column))
    return {name for (name,) in names_df.collect()}


def partition_names_agg(column: str, condition: str = "true") -> Column:
    """Return the aggregate form of :func:`collect_partition_names`, for use as an observed metric during a write."""
    return F.collect_set(F.when(F.expr(condition), _partition_name_expr(column)))


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with an explicit schema, optionally partitioned by one column. Assumes one writer at a time.

    Use :meth:`overwrite` for data from other sources, and rerun it if it is interrupted. Use :meth:`rewrite` for
    data derived from the table itself: it stages the data first, so the folder being replaced never holds the only
    copy of a row.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: str | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. An interrupted rewrite is read as if it had completed."""
        state = self._state()
        if not state["pending"]:
            return self._scan(self.path, partitions)
        if state["partitions"] is None:
            return self._scan(self._staged, partitions)
        unchanged_partitions = set(
            self.folders() if partitions is None else partitions
        ) - set(state["partitions"])
        return self._scan(self.path, unchanged_partitions).unionByName(
            self._scan(self._staged, partitions)
        )

    def partitions(self, candidates: Collection[str] = ("*",)) -> set[str]:
        """Return the names of the non-empty partitions, optionally limited to ``candidates``."""
        return {_parse_partition_name(path) for path in self._data_files(candidates)}

    def folders(self) -> set[str]:
        """Return the names of all partitions, including empty ones, using a single directory listing."""
        pattern = f"{files.escape_glob(self.path)}/{self.partition_by}=*"
        return {path.rpartition("=")[2] for path in files.glob(self.spark, pattern)}

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate that is true for rows in the given partitions."""
        return _partition_name_expr(self.partition_by).isin(list(partitions))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. This is not atomic: an interrupted append may commit only some of the files."""
        # Use a random attempt ID. With the default, Hadoop would also commit files that a killed job left pending.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = self.arrange(df.selectExpr(*self.schema)).write.options(
            **attempt_options
        )
        writer.parquet(self.path, mode="append", partitionBy=self.partition_by)

    def clear(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions by overwriting them with an empty DataFrame."""
        for name in partitions:
            self._write(
                empty_dataframe(self.spark, self.schema),
                f"{self.path}/{self.partition_by}={name}",
                None,
            )

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or exactly the given partitions. ``df`` must not read from this table."""
        self.recover()
        self._write(df, self.path, partitions)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        version: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Like :meth:`overwrite`, for data derived from this table. Call :meth:`recover` before reading the table.

        The new rows are first written to a staging folder next to the table. Once staging completes, the change is
        committed together with ``version``, such as a micro-batch ID. Set ``arranged`` to skip the rebalance shuffle
        when ``df`` still has the partitioning it was read with.
        """
        if self._state()["pending"]:
            raise RuntimeError(f"recover {self.path} before computing new rows from it")
        if partitions is not None and not partitions:
            return
        self._write(df if arranged else self.arrange(df), self._staged, None)
        self._set_state(
            pending=True,
            partitions=None if partitions is None else sorted(partitions),
            version=version,
        )
        self.recover()

    def recover(self) -> None:
        """Complete any pending rewrite by copying its staged rows into the table."""
        state = self._state()
        if state["pending"]:
            self._write(self._scan(self._staged, None), self.path, state["partitions"])
            self._set_state(pending=False, partitions=None, version=state["version"])

    def clear_staging(self) -> None:
        """Complete any pending rewrite, then clear the staged data left by the last rewrite."""
        self.recover()
        if files.exists(self.spark, self._staged):
            self._write(empty_dataframe(self.spark, self.schema), self._staged, None)

    def version(self) -> int | None:
        """Return the version recorded by the last rewrite."""
        return self._state()["version"]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column, if any, to size files: coalesce small partitions and split skewed ones."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def register(self, name: str) -> None:
        """Register the folder in the catalog as an external table, given as ``name`` or ``database.name``."""
        catalog = self.spark.catalog
        location = files.qualify_path(self.spark, self.path)
        database = name.rpartition(".")[0]
        if database:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(location.rpartition('/')[0])}"
            )
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by a view or by a table that owns its data"
                )
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(self.schema)}) USING parquet {partition_clause} LOCATION {_quote_sql_string(location)}"
        )
        if self.partition_by:
            catalog.recoverPartitions(name)

    @property
    def _staged(self) -> str:
        return f"{self.path.rstrip('/')}.staging/rows"

    def _state(self) -> dict:
        text = files.read_text(self.spark, f"{self._staged}.json")
        return (
            json.loads(text)
            if text
            else {"pending": False, "partitions": None, "version": None}
        )

    def _set_state(self, **state) -> None:
        files.write_text(self.spark, f"{self._staged}.json", json.dumps(state))

    def _scan(self, folder: str, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            paths = [folder]
        else:
            paths = [
                f"{folder}/{self.partition_by}={name}" for name in sorted(partitions)
            ]
        paths = [
            files.escape_glob(path) for path in paths if files.exists(self.spark, path)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option("basePath", folder)
        return reader.parquet(*paths).selectExpr(*self.schema)

    def _data_files(self, partitions: Collection[str]) -> set[str]:
        names = ",".join(sorted(partitions))
        return set(
            files.glob(
                self.spark,
                f"{files.escape_glob(self.path)}/{self.partition_by}={{{names}}}/[!_.]*",
            )
        )

    def _write(
        self, df: DataFrame, folder: str, partitions: Collection[str] | None
    ) -> None:
        writer = df.selectExpr(*self.schema).write.mode("overwrite")
        if partitions is None:
            writer.option("partitionOverwriteMode", "static").parquet(
                folder, partitionBy=self.partition_by
            )
        elif partitions:
            old_files = self._data_files(partitions)
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                folder, partitionBy=self.partition_by
            )
            if old_files:
                # Dynamic partition overwrite leaves stale files in partitions that receive no new rows.
                self.clear(
                    {
                        _parse_partition_name(path)
                        for path in old_files & self._data_files(partitions)
                    }
                )


def store(df: DataFrame, path: str, partition_by: str | None = None) -> StoredTable:
    """Overwrite the table at ``path`` with ``df``, without repartitioning."""
    table = StoredTable(df.sparkSession, path, dict(df.dtypes), partition_by)
    table.overwrite(df)
    return table


def _partition_name_expr(column: str) -> Column:
    return F.expr(f"coalesce(string({column}), '{NULL_PARTITION}')")


def _parse_partition_name(data_file: str) -> str:
    return data_file.split("/")[-2].partition("=")[2]


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
