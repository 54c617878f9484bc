"""Detect licenses by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Sentences containing a legal keyword are normalized and mapped to the IDs of known
license sentences, and rules are then applied to the ID sequence in order. A license with an added, missing or
reordered clause matches no rule and is reported as unknown instead of being matched approximately.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.documents import with_struct_fields
from chatterlake.llm.license_catalog import (
    BOILERPLATE_SENTENCE_IDS,
    CUE_PATTERN,
    NEGATION_PATTERN,
    NORMALIZATION_RULES,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Notices are often wrapped inside comments, so a single line break ends a sentence only before a common opening phrase.
_SENTENCE_END = (
    r"(?<!\bv)[.!?][\x22\x27)]?\s|(?<=met|conditions):\s"
    r"|\n[ \t\r#*/;-]*+(?:\n|(?=Copyright \W?[Cc0-9]|Licen[cs]ed |Licen[cs]e:|Released |SPDX-|This |All [Rr]ights))"
)
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:.*"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Scan the full text of each document and add license columns, without a shuffle.

    ``sentence_ids`` lists the IDs of the legal sentences in order, with 'unknown' for any not in the catalog.
    ``licenses`` lists the distinct matched licenses in order of appearance. ``terms`` is their most restrictive
    category, 'unknown' if the legal sentences match no license, or 'none' if there are none (e.g. null or empty text).
    "All rights reserved" directly before a license is treated as part of its copyright notice, not as a restriction.
    """
    cue_regex = rf"(?i)\b(?:{cues})"
    sentences = F.split(
        F.regexp_replace("text", _SPDX_TAG_PATTERN, "$0\n\n"), _SENTENCE_END
    )
    legal_sentences = F.filter(sentences, lambda sentence: sentence.rlike(cue_regex))
    sentence_ids = F.flatten(
        F.transform(
            F.transform(legal_sentences, _normalize),
            lambda s: _match_sentence_ids(s, sentence_patterns),
        )
    )
    empty_result = F.expr(
        "struct(array() AS sentence_ids, array() AS licenses, 'none' AS terms)"
    )
    scan_result = F.when(
        F.col("text").rlike(cue_regex),
        _evaluate_once(sentence_ids, lambda ids: _apply_rules(ids, rules)),
    )
    return with_struct_fields(docs, scan_result.otherwise(empty_result))


def _normalize(sentence: Column) -> Column:
    sentence = F.lower(sentence)
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs matching a sentence. Several can match if it offers a choice of licenses or joins two clauses."""
    matched_ids = F.array_compact(
        F.array(
            *(
                F.when(sentence.rlike(pattern), name)
                for name, pattern in sentence_patterns.items()
            )
        )
    )
    non_negated_ids = F.when(~sentence.rlike(NEGATION_PATTERN), matched_ids)
    return _evaluate_once(
        non_negated_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialize the IDs as '<id><id>...' and apply the rules in order, replacing each match with '[rule index]'."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule_index, rule in enumerate(rules):
        required = "".join(f"<{re.escape(name)}>" for name in rule.sentences)
        pattern = f"(?:<rights-reserved>)?{required}(?:<(?:{'|'.join(BOILERPLATE_SENTENCE_IDS)})>)*+"
        sequence = F.regexp_replace(sequence, pattern, f"[{rule_index}]")
    matched_indices = F.regexp_extract_all(sequence, F.lit(r"\[([0-9]+)\]")).cast(
        "array<int>"
    )
    license_names = F.lit([rule.license for rule in rules])
    strictness = F.lit([TERMS.index(rule.terms) for rule in rules])

    def build_result(rule_indices: Column) -> Column:
        strictest = F.array_max(F.transform(rule_indices, lambda i: strictness[i]))
        return F.struct(
            sentence_ids.alias("sentence_ids"),
            F.array_distinct(
                F.transform(rule_indices, lambda i: license_names[i])
            ).alias("licenses"),
            F.when(F.size(rule_indices) > 0, F.lit(list(TERMS))[strictest])
            .otherwise(UNKNOWN)
            .alias("terms"),
        )

    return _evaluate_once(matched_indices, build_result)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how many times ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
