"""Parse a column of JSON objects into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions import strict_json
from chatterlake.schemas import Schema

IDENTIFIER = "identifier"
"""Field type that accepts a string, or an integer that is converted to a string."""

JSON_TEXT = "json"
"""Field type that accepts any value and keeps it as JSON text."""


def with_json_fields(
    df: DataFrame, json_col: str, fields: Schema, watched: Sequence[str] = ()
) -> DataFrame:
    """Add one column per field, null where the field is missing or has the wrong type. Unknown fields are ignored.

    Also adds validation flags: ``is_object`` (the text is exactly one JSON object), ``is_mistyped`` (at least one
    field has the wrong type) and ``has_<name>`` for each ``watched`` field (the field is present, even if null).
    """
    parse_schema = {
        name: "string" if field_type == JSON_TEXT else "variant"
        for name, field_type in fields.items()
    }
    # Spark inlines a projection into every downstream filter, but not across a generator. Exploding a
    # single-element array ensures that each JSON string is parsed only once.
    parsed = df.withColumn(
        "_json", F.explode(F.array(strict_json.object_fields(json_col, parse_schema)))
    )
    typed = parsed.withColumns(
        {
            name: _parse_field(json_col, name, field_type)
            for name, field_type in fields.items()
        }
    )
    type_mismatch_exprs = [
        f"({name} IS NULL AND _json.{name} IS NOT NULL AND NOT is_variant_null(_json.{name}))"
        for name, field_type in fields.items()
        if field_type != JSON_TEXT
    ]
    return typed.selectExpr(
        "* EXCEPT (_json)",
        "_json IS NOT NULL AS is_object",
        f"{' OR '.join(type_mismatch_exprs)} AS is_mistyped",
        *(f"_json.{name} IS NOT NULL AS has_{name}" for name in watched),
    )


def _parse_field(json_col: str, name: str, field_type: str) -> Column:
    field_path = f"_json.{name}"
    if field_type == IDENTIFIER:
        return strict_json.as_identifier(field_path)
    if field_type == JSON_TEXT:
        return strict_json.field_as_json(json_col, name, field_path)
    return strict_json.as_type(field_path, field_type)
