"""Telling documents apart, and adding results to tables whose other columns are unknown."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """A key that tells documents apart and puts them in order. It is never null, so it can be joined on."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same names.

    The struct is computed once per row, even if a later filter and a later projection both read it.
    """
    packed = rows.withColumn(spare := _temp_column_name(), fields)
    others = rows.drop(*packed.schema[spare].dataType.names).columns
    return packed.select(
        *(f"`{name.replace('`', '``')}`" for name in others), F.inline(F.array(spare))
    )


def join_lookup(
    rows: DataFrame, key: Column, facts: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``facts`` by their first column. Returns the join and the unused name of the struct that holds a fact."""
    name = _temp_column_name()
    # The key is computed before the shuffle, which then need not carry a text that nothing reads afterwards.
    keyed = rows.withColumn(f"{name}_key", key)
    packed = facts.select(F.struct("*").alias(name))
    return (
        keyed.join(
            packed, F.col(f"{name}_key") == F.col(name)[facts.columns[0]], how
        ).drop(f"{name}_key"),
        name,
    )


def _temp_column_name() -> str:
    return f"spare_{uuid.uuid4().hex}"
