"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of passages against one indexed block of text."""

import numpy as np
import pyarrow as pa

from chatterlake.llm.texts import Spans, run_bounds

POSITION_COLUMNS = ("unnamed", "doc_id", "text_hash", "start")
"""Columns identifying a passage's start position. They form the sort key for corpus order."""


class ReferenceBlock:
    """An indexed block of passages in corpus order, each of which can be matched against the preceding text.

    ``words`` holds the passages' single-spaced words. ``window_starts`` holds the index of the first word of each window
    to index, and each window is ``window_words`` long. The index maps a window's exact bytes to its first occurrence,
    so hash collisions cannot cause false matches.
    """

    def __init__(
        self,
        passages: pa.RecordBatch,
        words: Spans,
        window_starts: np.ndarray,
        window_words: int,
    ):
        self._words = words
        self._windows = window_starts
        self._window_words = window_words
        self.owners = words.owners()[window_starts]
        self._places = {
            name: passages[name].to_numpy(zero_copy_only=False)[self.owners]
            for name in POSITION_COLUMNS
        }
        self._places["start"] += window_starts - words.bounds[self.owners]

        first_seen = {}
        window_indices = np.arange(len(window_starts))
        window_bytes = words.stretches(window_starts, window_starts + window_words - 1)
        self._earliest = np.fromiter(
            map(first_seen.setdefault, window_bytes, range(len(window_starts))),
            np.int64,
        )
        self.is_new = self._earliest == window_indices
        run_offsets = run_bounds(window_starts - window_indices, self.owners)
        self._room = np.repeat(run_offsets[1:], np.diff(run_offsets)) - window_indices

    def factors(self, first_passage: int = 0) -> pa.RecordBatch:
        """Parse greedily from ``first_passage`` and return the LZ factors that are at least one window long.

        A factor starts at a window with an earlier occurrence and extends while the source and target match. Parsing
        resumes at the first window that crosses the factor's end rather than after it, because a duplicate spanning
        two factors would otherwise be missed.
        """
        # Duplicate rows match at an identical position, which does not count as an earlier occurrence.
        has_earlier_match = np.any(
            [column[self._earliest] != column for column in self._places.values()],
            axis=0,
        )
        earliest = self._earliest.tolist()
        max_lengths = self._room.tolist()
        targets, lengths, cursor = [], [], 0
        for target in np.flatnonzero(
            has_earlier_match & (self.owners >= first_passage)
        ).tolist():
            if target >= cursor:
                source, length = earliest[target], 1
                limit = min(max_lengths[target], max_lengths[source])
                while (
                    length < limit
                    and earliest[target + length] == earliest[source + length]
                ):
                    length += 1
                targets.append(target)
                lengths.append(length)
                cursor = target + length

        source_positions = self._places_of(self._earliest[targets])
        return pa.record_batch(
            {
                **self._places_of(targets),
                "length": np.array(lengths, np.int32) + (self._window_words - 1),
                "source_doc_id": pa.array(
                    source_positions["doc_id"], mask=source_positions["unnamed"]
                ),
                "source_start": source_positions["start"],
            }
        )

    def literals(self, routes: np.ndarray) -> pa.RecordBatch:
        """Return the block's first-occurrence windows, merging consecutive windows with the same route into passages."""
        new_indices = np.flatnonzero(self.is_new)
        run_offsets = run_bounds(
            self._windows[new_indices] - np.arange(len(new_indices)),
            self.owners[new_indices],
            routes[new_indices],
        )
        first = new_indices[run_offsets[:-1]]
        last = new_indices[run_offsets[1:] - 1]
        texts = self._words.stretches(
            self._windows[first], self._windows[last] + self._window_words - 1
        )
        return pa.record_batch(
            {
                "route": routes[first],
                **self._places_of(first),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def _places_of(
        self, window_indices: np.ndarray | list[int]
    ) -> dict[str, np.ndarray]:
        return {name: column[window_indices] for name, column in self._places.items()}
