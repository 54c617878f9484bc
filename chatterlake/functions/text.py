"""Emote extraction, tokenization and text normalization for chat messages."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMOTE_SPAN_PATTERN = (
    r"(?:(?:\A|/)[^:/]*+:|\G(?!\A),)"  # start after an emote ID or the previous span
    r"(?:[^/]*?,)??"  # skip malformed spans
    r"([0-9]{1,9}+-[0-9]{1,9}+)(?![^,/])"
)


def extract_emotes(text: str = "text", spans: str = "emotes") -> Column:
    """Extract the emote names referenced by a span string, preserving span order and duplicates.

    Spans have the format ``id:start-end,start-end/id:start-end``, with inclusive, zero-based code point offsets.
    Malformed spans are skipped. A span is truncated at the end of the text, and a reversed span yields an
    empty string. The result is never null.
    """
    start = "int(substring_index(span, '-', 1))"
    end = "int(substring_index(span, '-', -1))"
    emote_name = f"substring(left(coalesce({text}, ''), {end} + 1), {start} + 1)"
    return F.expr(
        f"IF({spans} <> '', transform(regexp_extract_all({spans}, r'{_EMOTE_SPAN_PATTERN}'), span -> {emote_name}), array())"
    )


def words(text: str = "text") -> Column:
    """Split text on ASCII whitespace into non-empty tokens, without normalizing them."""
    return F.expr(rf"array_remove(split({text}, r'\s+'), '')")


def normalize_phrase(text: str = "text") -> Column:
    """Lowercase A-Z and collapse ASCII whitespace, so that messages differing only in case or spacing compare equal."""
    collapsed = rf"trim(regexp_replace({text}, r'\s{{2,}}|[\t-\r]', ' '))"
    return F.expr(f"translate({collapsed}, '{ascii_uppercase}', '{ascii_lowercase}')")


def is_blank(text: str) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return F.expr(rf"{text} RLIKE r'\A\p{{IsWhite_Space}}*+\z'")
