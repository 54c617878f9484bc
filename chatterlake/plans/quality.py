"""Key integrity checks that the star schema must pass before its reports are published."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators import checks
from chatterlake.operators.joins import union_all
from chatterlake.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A data quality test on one column.

    A 'relationships' test checks that the column's values exist in the same column of ``parent``.
    """

    table: str
    column: str
    test: str
    parent: str | None = None

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the values that violate the check, with their row counts."""
        df = tables[self.table]
        if self.test == "relationships":
            return checks.check_relationship(
                df, self.column, tables[self.parent], self.column
            )
        return {"unique": checks.check_unique, "not_null": checks.check_not_null}[
            self.test
        ](df, self.column)

    def failures(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return a single-row failure count: duplicated values for 'unique', violating rows otherwise."""
        count_expr = (
            "count(*)" if self.test == "unique" else "coalesce(sum(row_count), 0)"
        )
        return self.violations(tables).selectExpr(f"{count_expr} AS failures")

    def label(self, df: DataFrame) -> DataFrame:
        """Prepend the ``table_name``, ``column_name`` and ``test`` columns that identify this check."""
        labels = {
            "table_name": self.table,
            "column_name": self.column,
            "test": self.test,
        }
        return df.select(
            *(F.lit(value).alias(name) for name, value in labels.items()), "*"
        )


WAREHOUSE_CHECKS = (
    Check("dim_channel", "channel_key", "unique"),
    Check("dim_user", "user_key", "unique"),
    Check("dim_channel", "channel_key", "not_null"),
    Check("dim_user", "user_key", "not_null"),
    Check("fact_message", "channel_key", "not_null"),
    Check("fact_message", "channel_key", "relationships", parent="dim_channel"),
    Check("fact_event", "channel_key", "relationships", parent="dim_channel"),
    Check("fact_message", "user_key", "relationships", parent="dim_user"),
)


@dataclass(frozen=True)
class QualityGateResult:
    """The outcome of the quality gate, with one ``report`` row per check."""

    report: DataFrame

    @cached_property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.report.filter("NOT passed").isEmpty()


def quality_gate(
    tables: Mapping[str, DataFrame], suite: Sequence[Check] = WAREHOUSE_CHECKS
) -> QualityGateResult:
    """Run all checks in one job, so that one failure does not mask later ones."""
    failure_counts = union_all(check.label(check.failures(tables)) for check in suite)
    return QualityGateResult(
        materialize(failure_counts.selectExpr("*", "failures = 0 AS passed"))
    )


def quality_violations(
    tables: Mapping[str, DataFrame], suite: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return the violating values of every failed check."""
    return union_all(check.label(check.violations(tables)) for check in suite)
