"""Apply BPE merges to pre-tokens, merging the lowest-ranked adjacent pair first and the leftmost pair on ties.

Each pre-token is a linked list of bytes with a heap of adjacent pairs, so merging takes ``O(n log n)`` time. Short
pre-tokens are merged in batches with vectorized array operations. A long pre-token would keep the batch loop running
after the others finish, so it is merged individually, with identical results.
"""

from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chatterlake.llm.texts import TextBatch, sizes_to_offsets

LONG_BYTES = 128
"""Pre-tokens of at least this length are merged individually. Must be a power of two."""

_GAP = -1
_NO_TOKEN = np.iinfo(np.int32).max


class ByteMerger:
    """Applies BPE merges using the ``ranks`` of a vocabulary that has a token for every byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pairs), np.int64)
        # get_indexer returns -1 for unknown pairs, which selects the trailing _NO_TOKEN sentinel.
        self._pair_ranks = np.array([*pairs.values(), _NO_TOKEN])

    def merge(self, pretokens: pa.Array) -> pa.Array:
        """Return the list of token ids for each pre-token."""
        _, bit_lengths = np.frexp(pc.binary_length(pretokens).to_numpy())
        merged = [pa.array([], pa.list_(pa.int32()))]
        for bits in np.unique(bit_lengths).tolist():
            bucket = pretokens.filter(bit_lengths == bits)
            if 1 << bits <= LONG_BYTES:
                merged.append(self._merge_together(bucket, bits))
            else:
                merged.append(
                    pa.array(map(self._merge_alone, bucket.to_pylist()), merged[0].type)
                )
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(bit_lengths, stable=True))
        )

    def _merge_together(self, pretokens: pa.Array, bits: int) -> pa.Array:
        """Merge a batch of pre-tokens, each padded to ``2 ** bits`` cells with at least one gap. Gaps never merge."""
        batch = TextBatch(pretokens)
        byte_ids = self._byte_ids[np.frombuffer(batch.data, np.uint8)]
        byte_ids[batch.offsets[1:] - 1] = _GAP
        rows = np.full((len(pretokens), 1 << bits), _GAP)
        rows[np.arange(1 << bits) < np.diff(batch.offsets)[:, None]] = byte_ids
        ids, indices = rows.ravel(), np.arange(rows.size)
        next_pos = np.roll(indices, -1)
        prev_pos = np.roll(indices, 1)

        def get_pair_ranks(starts: np.ndarray) -> np.ndarray:
            return self._pair_ranks[
                self._pairs.get_indexer(ids[starts] << 32 | ids[next_pos[starts]])
            ]

        heaps = _TournamentHeaps(get_pair_ranks(indices), bits)
        while len((best_pairs := heaps.least())[0]):
            rank, start = best_pairs
            end = next_pos[middle := next_pos[start]]
            ids[start], ids[middle], next_pos[start], prev_pos[end] = (
                rank,
                _GAP,
                end,
                start,
            )
            changed = np.column_stack([prev_pos[start], start, middle]).ravel()
            heaps.replace(changed, get_pair_ranks(changed))
        is_token = rows != _GAP
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token.sum(axis=1)), rows[is_token].astype(np.int32)
        )

    def _merge_alone(self, pretoken: bytes) -> list[int]:
        """Merge one pre-token. Parts are indexed by start offset; a heap entry is stale if its pair's span changed."""
        get_rank, size = self._ranks.get, len(pretoken)
        next_pos = [*range(1, size + 1), 0]
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if next_pos[middle := next_pos[start]] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
                if (
                    start
                    and (
                        rank := get_rank(
                            pretoken[(prev_start := prev_pos[start]) : end]
                        )
                    )
                    is not None
                ):
                    heappush(heap, (rank, prev_start, end))
                if (
                    end < size
                    and (
                        rank := get_rank(pretoken[start : (next_end := next_pos[end])])
                    )
                    is not None
                ):
                    heappush(heap, (rank, start, next_end))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pretoken[start : next_pos[start]]))
            start = next_pos[start]
        return ids


class _TournamentHeaps:
    """One binary min-heap per row of ``2 ** depth`` cells, stored level by level as a tournament tree.

    Each entry packs a rank into the high bits and a cell index into the low bits. Cells stay at the leaves, so ranks
    can be updated in place and entries never go stale.
    """

    def __init__(self, ranks: np.ndarray, depth: int):
        self._levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(depth):
            self._levels.append(
                np.minimum(self._levels[-1][0::2], self._levels[-1][1::2])
            )

    def least(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its cell index for each row that still has a pair to merge."""
        roots = self._levels[-1]
        roots = roots[roots >> 32 != _NO_TOKEN]
        return roots >> 32, roots & 0xFFFFFFFF

    def replace(self, indices: np.ndarray, ranks: np.ndarray) -> None:
        """Update the ranks at the given cell indices and propagate the changes to the roots."""
        self._levels[0][indices] = entries = ranks << 32 | indices
        for children, parents in pairwise(self._levels):
            entries = np.minimum(entries, children[indices ^ 1])
            indices = indices >> 1
            parents[indices] = entries
