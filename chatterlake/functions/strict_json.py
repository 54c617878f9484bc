"""Strict, typed JSON parsing built on ``from_json`` and the variant type.

On its own ``from_json`` is too permissive to validate a feed: it ignores trailing content after the first value, and
it coerces any value into a string column, so ``"5"`` and ``5`` are indistinguishable. This module parses the text as
the first element of a two-element array, which succeeds only if it is exactly one value, and reads fields as variants
to preserve their JSON type. The ``as_*`` functions then cast a variant to a primitive column if its type matches.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatterlake.schemas import Schema

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"
_BIGINT_MAX = 2**63 - 1

_END_SENTINEL = secrets.token_hex(8)
"""End marker of the JSON wrapper. It is random so that input cannot close the wrapper and hide trailing content."""


def _let(value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``v`` in ``body``."""
    return f"transform(array({value}), v -> {body})[0]"


def _parse(text: str, data_type: str) -> str:
    """Build SQL that parses ``text``, yielding null unless it is exactly one valid value of ``data_type``."""
    wrapped = f"""concat('{{"items":[', {text}, ',null],"end":"{_END_SENTINEL}"}}')"""
    parsed = f"from_json({wrapped}, 'items ARRAY<{data_type}>, end STRING, bad STRING', {_OPTIONS})"
    return _let(
        parsed,
        f"IF(v.bad IS NULL AND v.end = '{_END_SENTINEL}' AND size(v.items) = 2, v.items[0], NULL)",
    )


def _extract_field(text: str, key: str) -> str:
    return f"{_parse(text, f'STRUCT<`{key}`: VARIANT>')}.`{key}`"


def _cast_variant(value: str, data_type: str) -> str:
    # A cast alone would also coerce "5" to a number and 5 to a string.
    type_checks = {
        "string": "= 'STRING'",
        "boolean": "= 'BOOLEAN'",
        "double": "NOT IN ('STRING', 'BOOLEAN')",
    }
    type_check = type_checks.get(data_type, "= 'BIGINT'")
    return f"IF(schema_of_variant({value}) {type_check}, try_cast({value} AS {data_type}), NULL)"


def json_value(text: str) -> Column:
    """Parse the text as a variant; null if it is not exactly one JSON value."""
    return F.expr(f"IF({text} = '{{}}', parse_json('{{}}'), {_parse(text, 'VARIANT')})")


def object_fields(text: str, schema: Schema) -> Column:
    """Parse a JSON object into a struct of 'variant' or 'string' fields; null unless the text is exactly one object."""
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in schema.items()
    )
    return F.expr(_parse(text, f"STRUCT<{fields_ddl}>"))


def object_entries(text: str) -> Column:
    """Return an object's top-level ``(key, value)`` pairs with variant values. Duplicate keys keep the last value."""
    is_last = "NOT array_contains(slice(map_keys(v), i + 2, size(v)), e.key)"
    has_duplicates = "size(array_distinct(map_keys(v))) < size(v)"
    entries = f"IF({has_duplicates}, filter(map_entries(v), (e, i) -> {is_last}), map_entries(v))"
    return F.expr(_let(_parse(text, "MAP<STRING, VARIANT>"), entries))


def type_name(value: str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return F.expr(f"""CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END""")


def as_type(value: str, data_type: str) -> Column:
    """Cast a variant to string, boolean, int, bigint or double; null if its JSON type does not match."""
    return F.expr(_cast_variant(value, data_type))


def as_identifier(value: str) -> Column:
    """Cast a string or integer variant to a string ID. Variants store integers beyond 64 bits as decimals."""
    exceeds_bigint = f"schema_of_variant({value}) LIKE 'DECIMAL(%,0)' AND abs(try_cast({value} AS DEC(38))) > {_BIGINT_MAX}"
    return F.expr(
        f"IF(schema_of_variant({value}) IN ('STRING', 'BIGINT') OR {exceeds_bigint}, string({value}), NULL)"
    )


def field_as_json(text: str, key: str, raw_value: str) -> Column:
    """Return an object's field of any type as compact JSON, preserving all its keys.

    ``raw_value``, the field read as a string, is already compact JSON, except that strings lose their quotes and
    emoji are escaped. The text is re-parsed only in those rare cases.
    """
    needs_reparse = (
        rf"""contains({raw_value}, r'\uD') OR {text} RLIKE r'"\Q{key}\E"\s*:\s*"'"""
    )
    return F.expr(
        f"IF({raw_value} IS NOT NULL AND ({needs_reparse}), to_json({_extract_field(text, key)}), {raw_value})"
    )


def json_string(text: str, key: str) -> Column:
    """Extract an object's top-level field if it is a JSON string, otherwise null."""
    return F.expr(_let(_extract_field(text, key), _cast_variant("v", "string")))


def json_uint(text: str, key: str) -> Column:
    """Extract a top-level string or number field as an int; null unless it is digits-only and within int range."""
    is_digits = r"schema_of_variant(v) IN ('STRING', 'BIGINT') AND string(v) RLIKE r'\A[0-9]+\z'"
    # The parser reads -0 as 0. Rewriting it as -1 preserves the sign without affecting digits-only values.
    sign_preserved_json = rf"regexp_replace({text}, r'(:\s*)-0(?![0-9])', '$1-1')"
    return F.expr(
        _let(
            _extract_field(sign_preserved_json, key),
            f"IF({is_digits}, try_cast(v AS INT), NULL)",
        )
    )


def drop_json_key(text: str, key: str) -> Column:
    """Remove a top-level key from a JSON object. Text that is not an object with that key is returned unchanged."""

    def serialize_without_key(entries: Column) -> Column:
        remaining_entries = F.filter(entries, lambda entry: entry["key"] != key)
        return F.when(
            F.size(remaining_entries) < F.size(entries),
            F.to_json(F.map_from_entries(remaining_entries)),
        )

    updated_json = F.when(
        F.expr(f"{text} <> '{{}}'"),
        F.transform(F.array(object_entries(text)), serialize_without_key)[0],
    )
    return F.coalesce(updated_json, F.expr(text))
