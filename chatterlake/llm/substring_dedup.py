"""Exact substring deduplication: remove passages seen earlier in the corpus using relative Lempel-Ziv parsing.

A *window* is a fixed number of consecutive words and sets the minimum match length. Documents are factorized against
exactly those reference blocks that could contain one of their windows:

1. A window's *anchor* is the minimum hash of its shorter n-grams (Schleimer, Wilkerson and Aiken, 2003). Identical
   windows have the same anchor, so a window whose anchor is unique in the corpus is a literal and needs no parsing.
2. The remaining windows are factorized locally, against the task's current block of documents. This removes most
   copies of a very common passage before the shuffle.
3. The remaining literals are repartitioned by anchor and factorized against all text with that anchor. Windows with
   a hot anchor are partitioned by their own hash instead, so that no block becomes too large for one task.

Hashes are only used for routing. Factors are found by comparing the actual words, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.documents import join_lookup, with_struct_fields
from chatterlake.llm.reference_block import POSITION_COLUMNS, ReferenceBlock
from chatterlake.llm.texts import (
    Spans,
    TextBatch,
    run_bounds,
    rebatch_by_size,
    struct_array,
    batched_text_udf,
)
from chatterlake.sources.scratch import materialize, materialize_from

WINDOW_WORDS = 20
HOT_ANCHOR_THRESHOLD = 1024

_DOC_KEY = "xxhash64(bigint(doc_id), xxhash64(text))"
"""A compact shuffle key. A hash collision only causes documents to share some candidates."""

_POSITION_SCHEMA = "unnamed boolean, doc_id bigint, text_hash bigint, start int"
_CLEANED_SCHEMA = "n_words bigint, n_removed bigint, duplicate_spans array<struct<start: int, end: int>>, kept_text string"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_factors(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find spans of at least ``window_words`` words that also occur at an earlier position in the corpus.

    Each row has ``doc_id``, the ``start`` and ``length`` in words, and the ``source_doc_id`` and ``source_start`` of
    an earlier occurrence; ``text_hash`` distinguishes texts with the same ID. Factors may overlap. Their boundaries
    depend on partitioning and on ``crowded``, the occurrence count above which an anchor is treated as hot, but the
    set of words they cover does not.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    parser = _Parser(window_words)
    shared_anchors_df = materialize_from(
        lambda: _find_shared_anchors(docs, parser, crowded)
    )
    candidates_df, lookup_col = join_lookup(
        docs, F.expr(_DOC_KEY), shared_anchors_df, "inner"
    )
    # Keeping all columns lets Spark reuse this shuffle of the corpus when factors are joined back to it.
    candidates_df = candidates_df.selectExpr(
        "doc_id IS NULL AS unnamed",
        "coalesce(bigint(doc_id), 0) AS doc_id",
        "xxhash64(text) AS text_hash",
        "0 AS start",
        "text",
        f"{lookup_col}.anchors",
        f"{lookup_col}.crowded",
        f"struct(* EXCEPT (text, {lookup_col})) AS others",
    )
    factor_schema = (
        f"{_POSITION_SCHEMA}, length int, source_doc_id bigint, source_start int"
    )
    return (
        candidates_df.mapInArrow(
            parser.parse_documents, f"route bigint, {factor_schema}, text binary"
        )
        .repartition("route")
        .sortWithinPartitions("route", *POSITION_COLUMNS)
        .mapInArrow(parser.parse_routed, factor_schema)
        .selectExpr("IF(unnamed, NULL, doc_id) AS doc_id", "* EXCEPT (unnamed, doc_id)")
    )


def remove_duplicate_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    crowded: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier, in the same or a preceding document.

    Adds ``n_words``, ``n_removed``, ``duplicate_spans`` (half-open word ranges) and ``kept_text``. Each span is
    removed with its trailing whitespace, or its leading whitespace if it ends the text; all other whitespace is
    preserved. Windows are matched against the original input, not the deduplicated output. Null text stays null, and
    text shorter than a window is never modified.
    """
    grouped_factors = find_factors(docs, window_words, crowded).groupBy(
        F.expr("xxhash64(doc_id, text_hash) AS doc_key")
    )
    factors_df = grouped_factors.agg(
        F.expr("collect_set(struct(start, length, doc_id)) AS factors")
    )
    joined_df, lookup_col = join_lookup(docs, F.expr(_DOC_KEY), factors_df)
    doc_factors = F.expr(
        f"filter({lookup_col}.factors, factor -> factor.doc_id <=> doc_id)"
    )
    return with_struct_fields(
        joined_df,
        batched_text_udf(_remove_factors, _CLEANED_SCHEMA)("text", doc_factors),
    ).drop(lookup_col)


def _find_shared_anchors(docs: DataFrame, parser: "_Parser", crowded: int) -> DataFrame:
    """Return each document's ``anchors`` that occur more than once in the corpus, and the hot subset as ``crowded``."""
    keyed_df = docs.selectExpr(f"{_DOC_KEY} AS doc_key", "text")
    anchors_df = materialize(
        keyed_df.mapInArrow(
            parser.list_anchors, "doc_key bigint, anchors array<bigint>"
        )
    )
    occurrences_df = anchors_df.selectExpr("doc_key", "explode(anchors) AS anchor")
    # Materialize the counts so that Spark can split partitions skewed by a hot anchor in the join.
    repeated_df = materialize(
        occurrences_df.groupBy("anchor").count().filter("count > 1")
    )
    return (
        occurrences_df.join(repeated_df, "anchor")
        .groupBy("doc_key")
        .agg(
            F.expr("collect_set(anchor) AS anchors"),
            F.expr(f"collect_set(anchor) FILTER (WHERE count > {crowded}) AS crowded"),
        )
    )


@dataclass(frozen=True)
class _Parser:
    """Parsing steps that run on the executors through ``mapInArrow``."""

    window_words: int

    def list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's anchors, with one entry per selected position."""
        for batch in rebatch_by_size(batches):
            words = TextBatch(batch["text"]).words()
            positions, anchors = self._anchors(
                words.hashes(), words.windows(self.window_words)
            )
            run_starts = run_bounds(positions)[:-1]
            anchor_lists = pa.ListArray.from_arrays(
                np.searchsorted(positions[run_starts], words.bounds),
                anchors[run_starts],
            )
            yield pa.record_batch(
                {"doc_key": batch["doc_key"], "anchors": anchor_lists}
            )

    def parse_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Factorize documents within each batch, yielding the factors and the literals with their ``text``."""
        for batch in rebatch_by_size(batches):
            batch = batch.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
            words = TextBatch(batch["text"]).words().single_spaced()
            word_hashes = words.hashes()
            windows = words.windows(self.window_words)
            _, anchors = self._anchors(word_hashes, windows)
            is_shared = _is_listed(anchors, batch["anchors"])
            windows = windows[is_shared]
            anchors = anchors[is_shared]
            window_hashes = _hash_ngrams(word_hashes, self.window_words)[windows]

            block = ReferenceBlock(batch, words, windows, self.window_words)
            literals = block.literals(
                np.where(_is_listed(anchors, batch["crowded"]), window_hashes, anchors)
            )
            factors = block.factors()
            # Resolved factors only pass through the shuffle, so any evenly distributed partition key works.
            factors = factors.add_column(
                0, "route", pc.add(factors["text_hash"], np.arange(len(factors)))
            )
            combined = pa.concat_tables(
                [pa.table(factors), pa.table(literals)], promote_options="default"
            )
            yield from combined.to_batches()

    def parse_routed(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Factorize passages sorted by ``route`` and position, one block at a time.

        A ``route`` key can span blocks, so its passages that introduced new windows are carried over as reference text.
        """
        carryover = []
        for batch in rebatch_by_size(batches):
            yield batch.filter(batch["text"].is_null()).drop_columns(["route", "text"])
            passages = batch.filter(batch["text"].is_valid())
            if len(passages):
                num_parsed = sum(map(len, carryover))
                passages = pa.concat_batches([*carryover, passages])
                words = TextBatch(passages["text"]).words()
                block = ReferenceBlock(
                    passages, words, words.windows(self.window_words), self.window_words
                )
                yield block.factors(first_passage=num_parsed)
                reference_passages = passages.take(
                    np.unique(block.owners[block.is_new])
                )
                carryover = [
                    reference_passages.filter(
                        pc.equal(reference_passages["route"], passages["route"][-1])
                    )
                ]

    def _anchors(
        self, word_hashes: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of each window's anchor.

        Longer n-grams repeat less often by chance, while shorter ones are shared by more windows. With a 20-word
        window, n-grams of two fifths the window size give about one anchor every seven words.
        """
        if not len(windows):
            return windows, windows
        ngram_size = max(2 * self.window_words // 5, 1)
        ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
        candidates = np.lib.stride_tricks.sliding_window_view(
            ngram_hashes, self.window_words - ngram_size + 1
        )
        positions = windows + candidates.argmin(axis=1)[windows]
        return positions, ngram_hashes[positions]


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a polynomial hash of every sequence of ``ngram_size`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def _is_listed(anchors: np.ndarray, anchor_lists: pa.Array) -> np.ndarray:
    return pc.is_in(anchors, anchor_lists.flatten()).to_numpy(zero_copy_only=False)


def _remove_factors(batch: pa.Array, factors: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent factors into spans and remove them."""
    texts = TextBatch(batch)
    words = texts.words()
    flat_factors = factors.flatten()
    starts = (
        np.repeat(words.bounds[:-1], factors.value_lengths().fill_null(0))
        + flat_factors.field("start").to_numpy()
    )
    ends = starts + flat_factors.field("length").to_numpy()
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(words) + 1)
        - np.bincount(ends, minlength=len(words) + 1)
    )
    is_duplicate = coverage[:-1] > 0
    text_indices = words.owners()

    runs = run_bounds(is_duplicate, text_indices)
    starts = runs[:-1][is_duplicate[runs[:-1]]]
    ends = runs[1:][is_duplicate[runs[:-1]]]
    base_offsets = words.bounds[text_indices[starts]]
    spans = struct_array(
        start=(starts - base_offsets).astype(np.int32),
        end=(ends - base_offsets).astype(np.int32),
    )
    cleaned_texts = _remove_spans(texts, words, starts, ends).view(pa.large_string())
    return struct_array(
        n_words=words.counts(),
        n_removed=words.totals(is_duplicate),
        duplicate_spans=pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds), spans
        ),
        kept_text=pc.if_else(batch.is_valid(), cleaned_texts, None).cast(batch.type),
    )


def _remove_spans(
    texts: TextBatch, words: Spans, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_prefix = starts == words.bounds[text_indices]
    is_suffix = ends == words.bounds[text_indices + 1]
    byte_starts = np.select(
        [is_prefix & is_suffix, is_suffix],
        [texts.offsets[text_indices], words.ends[starts - 1]],
        words.starts[starts],
    )
    byte_ends = np.where(
        is_suffix,
        texts.offsets[text_indices + 1] - 1,
        words.starts.take(ends, mode="clip"),
    )
    return texts.without(byte_starts, byte_ends)
