"""Word vectors built with random indexing (Kanerva, Kristoferson and Holst, 2000; Sahlgren, 2005).

Each word has a sparse *index vector* with a few +1 and -1 entries, derived from its hash and never stored. A word's
vector is the sum of the index vectors of its context words across the corpus. Words are hashed into a fixed number
of slots, so the table size is independent of the corpus and no word is out of vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatterlake.llm.texts import TextBatch, rebatch_by_size

SLOTS = 1 << 15
DIMENSIONS = 64
POOLED_WIDTH = 2 * DIMENSIONS

_INDEX_SIGNS = (1, -1, 1, -1)
_POOLING_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one vector per hash slot. The table is sent to every task and is always 8 MB."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, reach: int = 2) -> "WordVectors":
        """Train word vectors on all texts, using a context window of ``reach`` words on each side.

        Tasks sum integers, so the result is deterministic regardless of partitioning or retries.
        """
        schema = ", ".join(
            [
                "slot bigint",
                *(f"d{dimension} bigint" for dimension in range(DIMENSIONS)),
            ]
        )
        partial_sums = docs.select("text").mapInArrow(
            partial(_sum_contexts, reach), schema
        )
        slots, *columns = (
            partial_sums.groupBy("slot")
            .sum(*partial_sums.columns[1:])
            .toArrow()
            .columns
        )
        sums = np.column_stack(columns).astype(np.float64)
        # Every word co-occurs with the most frequent words. Subtract that common component to separate the vectors.
        table = np.zeros((SLOTS, DIMENSIONS), np.float32)
        table[slots.to_numpy()] = _l2_normalize(
            _l2_normalize(sums) - _l2_normalize(sums.sum(axis=0))
        )
        return cls(table)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return the mean and standard deviation of each text's word vectors, or zeros for a text with no words."""
        words = TextBatch(texts).words_and_marks()
        slots = _hashes_to_slots(words.hashes())
        sums, sums_of_squares = np.zeros((2, len(texts), DIMENSIONS))
        for text_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            for batch_start in range(start, end, _POOLING_BATCH_SIZE):
                vectors = self.table.take(
                    slots[batch_start : min(batch_start + _POOLING_BATCH_SIZE, end)],
                    axis=0,
                )
                sums[text_idx] += np.einsum("wd->d", vectors)
                sums_of_squares[text_idx] += np.einsum("wd,wd->d", vectors, vectors)
        counts = np.maximum(words.counts(), 1)[:, None]
        means = sums / counts
        return np.hstack(
            [means, np.sqrt(np.maximum(sums_of_squares / counts - means**2, 0))]
        ).astype(np.float32)


def _sum_contexts(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for batch in rebatch_by_size(batches):
        words = TextBatch(batch["text"]).words_and_marks()
        hashes = words.hashes()
        row_offsets = _hashes_to_slots(hashes) * DIMENSIONS
        for distance in range(1, reach + 1):
            left_idx = words.windows(distance + 1)
            for word_idx, context_idx in (
                (left_idx, left_idx + distance),
                (left_idx + distance, left_idx),
            ):
                word_offsets = row_offsets[word_idx]
                hash_bytes = hashes[context_idx].astype("<u4").view(np.uint8)
                for byte_idx, sign in enumerate(_INDEX_SIGNS):
                    np.add.at(
                        sums, word_offsets + hash_bytes[byte_idx::4] % DIMENSIONS, sign
                    )
    table = sums.reshape(SLOTS, DIMENSIONS)
    used_slots = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        {
            "slot": used_slots,
            **{f"d{dim}": table[used_slots, dim] for dim in range(DIMENSIONS)},
        }
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to slots using the upper 32 bits. The lower 32 bits determine the index vector."""
    return ((hashes >> 32) % SLOTS).astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
