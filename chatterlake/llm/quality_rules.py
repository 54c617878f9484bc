"""Heuristic quality rules with results stored in a reusable metrics table.

Each text is scanned once to compute its metrics and a bitmask of failed rules. A policy is just a mask over those
bits, so persisting the table lets you evaluate other policies or run rule ablations without rereading the text. Most
thresholds follow Rae et al. (2021), appendix A.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.documents import with_struct_fields
from chatterlake.llm.texts import (
    WHITE_SPACE,
    Spans,
    TextBatch,
    struct_array,
    batched_text_udf,
)

REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines with a word",
    "n_dup_line_words": "words in lines that equal an earlier line",
    "n_letter_words": "words with an ASCII letter or any character beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
}
"""SQL failure condition for each rule. Order determines the bit positions in stored tables, so only append new rules."""

RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_WORD_CHARACTERS = bytes(range(0x80)).translate(None, WHITE_SPACE) + _UTF8_LEAD_BYTES
_LETTERS = string.ascii_letters.encode() + _UTF8_LEAD_BYTES


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def accepts(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return F.expr(f"failure_bits & {self.mask} = 0")


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
WORD_POLICY = QualityPolicy(
    2,
    (*BASE_POLICY.rules, "symbol_heavy", "odd_word_length", "few_letters", "shouting"),
)
PROSE_POLICY = QualityPolicy(
    3, (*WORD_POLICY.rules, "repeated_lines", "bullet_list", "trailing_ellipses")
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the :data:`MEASUREMENTS` columns and ``failure_bits``, without a shuffle.

    For null or blank text, all metrics are zero and only ``too_short`` fails.
    """
    metrics_udf = batched_text_udf(
        _measure_batch, ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    )
    bitmask_sql = " | ".join(
        f"IF({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return (
        with_struct_fields(docs, metrics_udf("text"))
        .drop("text")
        .withColumn("failure_bits", F.expr(bitmask_sql))
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` applied, and the names of the policy's ``failed_rules``."""
    names_sql = ", ".join(
        f"IF(failure_bits & {RULE_BITS[name]} = 0, NULL, '{name}')"
        for name in policy.rules
    )
    failed_rules = F.expr(f"array_compact(CAST(array({names_sql}) AS array<string>))")
    version = F.lit(policy.version)
    return metrics.withColumns(
        {
            "kept": policy.accepts(),
            "policy_version": version,
            "failed_rules": failed_rules,
        }
    )


def ablate_rules(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Report the impact of each ``rule`` in a policy from counts per bitmask. Rules with no failures are omitted.

    ``failed`` counts documents failing the rule. Removing it would recover ``regained`` documents and ``regained_words``
    words. ``implied_bits`` marks other policy rules that all failing documents also fail; if nonzero, it is redundant.
    """
    rules_sql = ", ".join(
        f"struct('{name}' AS rule, {RULE_BITS[name]}L AS bit)" for name in RULES
    )
    return (
        _count_failure_patterns(metrics, policy.mask)
        .selectExpr("*", f"inline(array({rules_sql}))")
        .filter("failure_bits & bit <> 0")
        .groupBy("rule")
        .agg(
            F.expr("sum(documents) AS failed"),
            F.expr("sum(IF(failure_bits = bit, documents, 0)) AS regained"),
            F.expr("sum(IF(failure_bits = bit, words, 0)) AS regained_words"),
            F.expr("bit_and(failure_bits ^ bit) AS implied_bits"),
        )
    )


def compare_policies(
    metrics: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count ``documents`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    return (
        _count_failure_patterns(metrics, old_policy.mask | new_policy.mask)
        .groupBy(
            old_policy.accepts().alias("kept_before"),
            new_policy.accepts().alias("kept_after"),
        )
        .agg(F.expr("sum(documents) AS documents"), F.expr("sum(words) AS words"))
    )


def _count_failure_patterns(metrics: DataFrame, mask: int) -> DataFrame:
    by_pattern = metrics.groupBy(F.expr(f"failure_bits & {mask} AS failure_bits"))
    return by_pattern.agg(
        F.expr("count(*) AS documents"), F.expr("sum(n_words) AS words")
    )


def _measure_batch(batch: pa.Array) -> pa.Array:
    texts = TextBatch(batch)
    words, lines = texts.words(), texts.lines()
    words_per_line = np.diff(
        np.searchsorted(words.starts, lines.starts), append=len(words)
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            _factorize_pairs(lines.owners(), lines.numbered()[0]), return_index=True
        )[1]
    ] = False
    line_texts = lines.strings().view(pa.large_string())

    def count_matching_lines(pattern: str) -> np.ndarray:
        return lines.totals(
            pc.match_substring_regex(line_texts, pattern).to_numpy(zero_copy_only=False)
        )

    return struct_array(
        n_words=words.counts(),
        word_chars=texts.count(_WORD_CHARACTERS),
        n_symbols=texts.count(SYMBOLS),
        n_dup_lines=lines.totals(is_duplicate & (words_per_line > 0)),
        n_repeat_words=words.totals(_in_repeated_window(words)),
        n_lines=lines.totals(words_per_line > 0),
        n_dup_line_words=lines.totals(is_duplicate * words_per_line),
        n_letter_words=words.totals(
            np.logical_or.reduceat(texts.marks(_LETTERS), words.starts)
        ),
        n_capitals=texts.count(string.ascii_uppercase.encode()),
        n_bullet_lines=count_matching_lines(r"^\s*[-*•‣◦]\s"),
        n_ellipsis_lines=count_matching_lines(r"(\.\.\.|…)\s*$"),
    )


def _in_repeated_window(words: Spans) -> np.ndarray:
    word_ids = words.numbered()[0]
    starts = words.windows(REPEAT_WINDOW)
    window_ids = words.owners()[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids = _factorize_pairs(window_ids, word_ids[starts + offset])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(window_ids)[window_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct pair. Values must be non-negative and fit in 32 bits."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
