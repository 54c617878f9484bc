"""Sentiment scoring for message text and emotes.

The text rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of
Social Media Text" (ICWSM 2014). They run as vectorized Arrow kernels over batches of texts, which is
several times faster than Spark's interpreted higher-order array functions and needs no shuffle.
"""

import json
import string
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from chatterlake.functions.exact import fixed_point_divide

TextScorer = Callable[[str], Column]
"""Maps a text column name to a score column with values from -1 to 1."""

# Constants from the published VADER model.
CAPITALS_BOOST = 0.733
DEGREE_DAMPING = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST = (0.0, 0.292, 0.584, 0.876, 1.168)
QUESTION_BOOST = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05

_LEXICON_ENTRY_TYPE = pa.struct(
    {"token": pa.string(), "kind": pa.string(), "weight": pa.float64()}
)


class LexiconEntry(NamedTuple):
    """A lexicon entry. ``kind`` is 'valence', 'degree' or 'negation'."""

    kind: str
    weight: float


def lexicon_scorer(lexicon: Mapping[str, LexiconEntry]) -> TextScorer:
    """Create the built-in scorer, which adjusts valences for capitals, degree words, negation, 'but' and emphasis."""
    entries = pa.array(
        [(token, *entry) for token, entry in lexicon.items()], _LEXICON_ENTRY_TYPE
    )

    @F.arrow_udf(DoubleType())
    def text_sentiment(texts: pa.Array) -> pa.Array:
        return _apply_rules(_TokenBatch(texts), entries)

    return text_sentiment


def lexicon_keys(text: str) -> Column:
    """Tokenize text into normalized lexicon lookup keys."""

    @F.arrow_udf(ArrayType(StringType()))
    def extract_keys(texts: pa.Array) -> pa.Array:
        tokens = _TokenBatch(texts)
        offsets = np.searchsorted(tokens.text_of, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, tokens.lowered.take(tokens.form_of))

    return extract_keys(text)


def score_with_entries(text: str, entries: str) -> Column:
    """Score text with the built-in rules, using a column of its matched ``(token, kind, weight)`` lexicon entries."""

    @F.arrow_udf(DoubleType())
    def text_sentiment(texts: pa.Array, matched_entries: pa.Array) -> pa.Array:
        return _apply_rules(_TokenBatch(texts), matched_entries.flatten())

    return text_sentiment(text, entries)


class _TokenBatch:
    """Dictionary-encoded tokens of a text batch. Chat is repetitive, so string operations run once per distinct token.

    ``written``, ``stripped`` and ``lowered`` are indexed by dictionary entry; ``form_of`` and ``text_of`` map each
    token to its dictionary index and text index.
    """

    def __init__(self, texts: pa.Array):
        # Arrow also splits on these four control characters, which are not Unicode whitespace.
        token_lists = pc.utf8_split_whitespace(
            pc.replace_substring_regex(texts.fill_null(""), "[\x1c-\x1f]", "\x01")
        )
        encoded = token_lists.flatten().dictionary_encode()
        is_non_empty = pc.not_equal(encoded.dictionary, "").take(encoded.indices)
        self.text_count = len(texts)
        self.text_of = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        self.form_of = encoded.indices.filter(is_non_empty).to_numpy()
        self.written = encoded.dictionary
        # Short tokens such as ':)' keep their punctuation.
        trimmed = pc.ascii_trim(self.written, string.punctuation)
        self.stripped = pc.if_else(
            pc.greater(pc.utf8_length(trimmed), 2), trimmed, self.written
        )
        self.lowered = pc.utf8_lower(self.stripped)

    def each(self, dictionary_values: pa.Array) -> np.ndarray:
        """Expand one value per dictionary entry into one value per token."""
        return dictionary_values.to_numpy(zero_copy_only=False)[self.form_of]

    def total(self, dictionary_values: pa.Array) -> np.ndarray:
        """Sum counts over each text's tokens, given one count per dictionary entry."""
        return np.bincount(
            self.text_of, self.each(dictionary_values), self.text_count
        ).astype(np.int64)


def _apply_rules(tokens: _TokenBatch, lexicon: pa.StructArray) -> pa.Array:
    def get_weights(kind: str, default: float) -> np.ndarray:
        """Return one weight per lexicon entry, plus a trailing default for out-of-vocabulary tokens."""
        return np.append(
            pc.if_else(
                pc.equal(lexicon.field("kind"), kind), lexicon.field("weight"), default
            ),
            default,
        )

    valence = get_weights("valence", 0.0)
    degree = get_weights("degree", 0.0)
    negation = get_weights("negation", 1.0)
    entry_indices = tokens.each(
        pc.index_in(tokens.lowered, lexicon.field("token")).fill_null(len(lexicon))
    )
    text_indices = tokens.text_of

    positions = np.flatnonzero(valence[entry_indices])
    boost = CAPITALS_BOOST * _is_caps_emphasized(tokens)[positions]
    factor = _contrast_factors(tokens, positions)
    for distance, damping in enumerate(DEGREE_DAMPING, start=1):
        prev_positions = np.maximum(positions - distance, 0)
        prev_entry_indices = np.where(
            (positions >= distance)
            & (text_indices[prev_positions] == text_indices[positions]),
            entry_indices[prev_positions],
            len(lexicon),
        )
        boost += damping * degree[prev_entry_indices]
        factor *= negation[prev_entry_indices]
    token_scores = (
        valence[entry_indices[positions]]
        + np.sign(valence[entry_indices[positions]]) * boost
    ) * factor
    return pa.array(
        _normalize(
            _sum_per_text(token_scores, text_indices[positions], tokens.text_count),
            tokens,
        )
    )


def _is_caps_emphasized(tokens: _TokenBatch) -> np.ndarray:
    """Return a mask of uppercase tokens in texts that are not entirely uppercase."""
    is_upper = pc.utf8_is_upper(tokens.stripped)
    return (
        tokens.each(is_upper) & (tokens.total(pc.invert(is_upper)) > 0)[tokens.text_of]
    )


def _contrast_factors(tokens: _TokenBatch, positions: np.ndarray) -> np.ndarray:
    """Return multipliers for the tokens at ``positions``, by whether they precede or follow the text's first 'but'."""
    not_found = len(tokens.text_of)
    but_positions = np.flatnonzero(tokens.each(pc.equal(tokens.lowered, "but")))
    first_but = np.full(tokens.text_count, not_found)
    np.minimum.at(first_but, tokens.text_of[but_positions], but_positions)
    pivot = first_but[tokens.text_of[positions]]
    return np.select(
        [pivot == not_found, positions < pivot, positions > pivot],
        [1.0, BEFORE_BUT, AFTER_BUT],
        1.0,
    )


def _sum_per_text(
    token_scores: np.ndarray, text_indices: np.ndarray, text_count: int
) -> np.ndarray:
    """Sum token scores per text. Scores that cancel must give exactly zero, or emphasis would amplify float error."""
    fixed_point_sums = np.zeros(text_count, np.int64)
    np.add.at(
        fixed_point_sums, text_indices, np.rint(token_scores * 1e12).astype(np.int64)
    )
    return np.where(
        fixed_point_sums == 0, 0.0, np.bincount(text_indices, token_scores, text_count)
    )


def _normalize(totals: np.ndarray, tokens: _TokenBatch) -> np.ndarray:
    """Apply the '!' and '?' emphasis boosts, normalize to (-1, 1) and round to four decimal places."""
    magnitude = np.abs(totals)
    for mark, boost in (("!", EXCLAMATION_BOOST), ("?", QUESTION_BOOST)):
        magnitude += np.take(
            boost, tokens.total(pc.count_substring(tokens.written, mark)), mode="clip"
        )
    scaled_scores = np.sign(totals) * np.floor(
        1e4 * magnitude / np.sqrt(magnitude * magnitude + NORMALIZATION_ALPHA) + 0.5
    )
    return scaled_scores.astype(np.int64) / 1e4


def function_scorer(score_fn: Callable[[str], float]) -> TextScorer:
    """Wrap a Python function as a text scorer. Nulls are passed as ''; duplicates in a batch are scored once."""

    @F.arrow_udf(DoubleType())
    def custom_sentiment(texts: pa.Array) -> pa.Array:
        return _score_batch(score_fn, texts)

    return custom_sentiment


class LookupScorer(NamedTuple):
    """A text scorer that joins ``lexicon`` on its first column, so the lexicon can be arbitrarily large.

    ``keys`` extracts the join keys from a text column, and ``score`` takes that column and the matched lexicon rows.
    """

    lexicon: DataFrame
    keys: Callable[[str], Column]
    score: Callable[[str, str], Column]


def function_lookup_scorer(
    lexicon: DataFrame,
    tokenize: Callable[[str], list[str]],
    build_scorer: Callable[[list[dict]], Callable[[str], float]],
) -> LookupScorer:
    """Create a lookup scorer from Python functions.

    Like :func:`function_scorer`, but ``build_scorer`` creates the scoring function from the lexicon rows that
    match the output of ``tokenize``.
    """

    @F.arrow_udf(ArrayType(StringType()))
    def extract_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(tokenize, texts.fill_null("").to_pylist()), pa.list_(pa.string())
        )

    @F.arrow_udf(DoubleType())
    def custom_sentiment(texts: pa.Array, matched_entries: pa.Array) -> pa.Array:
        return _score_batch(build_scorer(matched_entries.flatten().to_pylist()), texts)

    return LookupScorer(lexicon, extract_keys, custom_sentiment)


def _score_batch(score_fn: Callable[[str], float], texts: pa.Array) -> pa.Array:
    encoded = texts.fill_null("").dictionary_encode()
    scores = np.array(
        [score_fn(text) for text in encoded.dictionary.to_pylist()], dtype=float
    )
    if not np.all(np.abs(scores) <= 1):
        raise ValueError("a text scorer must return a number from -1 to 1")
    return pa.array(scores).take(encoded.indices)


def weight_map(weights: Mapping[str, float]) -> Column:
    """Return the emote weights as a literal map column."""
    return F.from_json(F.lit(json.dumps(dict(weights))), "MAP<STRING, DOUBLE>")


def aggregate_emote_weights(weights: str) -> Column:
    """Reduce an array of emote weights to their non-null count (``listed``) and sum in billionths (``total``)."""
    merge_expr = "IF(w IS NULL, t, struct(t.listed + 1 AS listed, t.total + bigint(rint(w * 1e9)) AS total))"
    return F.expr(
        f"aggregate(coalesce({weights}, array()), struct(0L AS listed, 0L AS total), (t, w) -> {merge_expr})"
    )


def emote_sentiment(emote_stats: str) -> Column:
    """Return the mean weight from :func:`aggregate_emote_weights` to six decimals; null if no emote has a weight."""
    return fixed_point_divide(f"{emote_stats}.total", f"1000 * {emote_stats}.listed", 6)


def blend_sentiment(text_score: str, emote_stats: str) -> Column:
    """Average the text and emote scores to six decimals, falling back to the text score if no emote has a weight."""
    scaled_text_score = f"CAST(rint({text_score} * 1e9) AS BIGINT)"
    blended = fixed_point_divide(
        f"{scaled_text_score} * {emote_stats}.listed + {emote_stats}.total",
        f"2000 * {emote_stats}.listed",
        6,
    )
    return F.coalesce(blended, fixed_point_divide(scaled_text_score, "1000", 6))


def sentiment_label(score: str) -> Column:
    """Label a score 'pos' or 'neg' if its magnitude exceeds ``NEUTRAL_THRESHOLD``, otherwise 'neu'."""
    value = F.expr(score)
    return (
        F.when(value > NEUTRAL_THRESHOLD, "pos")
        .when(value < -NEUTRAL_THRESHOLD, "neg")
        .otherwise("neu")
    )
