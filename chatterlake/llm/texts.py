"""Text batches stored as flat UTF-8 byte arrays, for vectorized processing on the executors."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 19
"""Target bytes of text per batch. The intermediate arrays use about fifty times as much memory."""

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to small batches, split by the byte size of its first argument."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in _batch_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_batches, return_type)


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about :data:`BATCH_BYTES` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        if len(batch)
        for row_slice in _batch_slices(batch["text"])
    )


def _batch_slices(values: pa.Array) -> list[slice]:
    if pa.types.is_nested(values.type):
        sizes = (
            values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // BATCH_BYTES)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each element's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def hash_each(values: Iterable[bytes], seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64)


def binary_array(data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a text batch, such as words. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one integer per span) for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` spans that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + size <= np.repeat(self.bounds[1:], self.counts())
        )

    def strings(self) -> pa.Array:
        """Return the contents of the spans as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return binary_array(self.data, offsets).take(np.arange(1, 2 * len(self), 2))

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the spans, returning each span's dictionary index and the distinct byte strings."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy(
            zero_copy_only=False
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each span that is deterministic across tasks."""
        indices, dictionary = self.numbered()
        return hash_each(dictionary)[indices]

    def stretches(self, first: np.ndarray, last: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes from each ``first`` span through the corresponding ``last`` span, including separators."""
        data = self.data
        return (
            data[start:end]
            for start, end in zip(self.starts[first].tolist(), self.ends[last].tolist())
        )

    def single_spaced(self) -> "Spans":
        """Normalize whitespace to one space after each word, so identical word sequences have identical bytes."""
        data, offsets = _concat_with_terminator(self.strings(), b" ")
        return Spans(data, offsets[:-1], offsets[1:] - 1, self.bounds)


class TextBatch:
    """Texts concatenated into one buffer. Each is terminated by a newline, so no word or line spans two texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = _concat_with_terminator(
            texts.cast(pa.large_binary()).fill_null(b""), b"\n"
        )

    def marks(self, chars: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``chars``."""
        return np.frombuffer(
            self.data.translate(bytes(value in chars for value in range(256))), bool
        )

    def count(self, chars: bytes) -> np.ndarray:
        """Count the bytes of each text, including its terminating newline, that are in ``chars``."""
        return np.add.reduceat(
            self.marks(chars), self.offsets[:-1], dtype=np.int32
        ).astype(np.int64)

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        boundaries = np.flatnonzero(np.diff(self.marks(WHITE_SPACE), prepend=True))
        return self._spans(boundaries[0::2], boundaries[1::2])

    def words_and_marks(self) -> Spans:
        """Split like :meth:`words`, but treat each ASCII punctuation mark as a separate word."""
        is_delim = self.marks(WHITE_SPACE + PUNCTUATION)
        non_space = ~self.marks(WHITE_SPACE)
        is_first = non_space & (is_delim | np.roll(is_delim, 1))
        is_last = non_space & (is_delim | np.roll(is_delim, -1))
        return self._spans(np.flatnonzero(is_first), np.flatnonzero(is_last) + 1)

    def lines(self) -> Spans:
        """Split the texts on line feeds, keeping blank lines."""
        ends = np.flatnonzero(self.marks(b"\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts as bytes with the given ranges removed. Ranges must be sorted and non-overlapping."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self.offsets[1:] - 1] = False
        num_removed = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ] + np.arange(len(self.offsets))
        return binary_array(
            np.frombuffer(self.data, np.uint8)[keep_mask], self.offsets - num_removed
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def _concat_with_terminator(
    values: pa.Array, terminator: bytes
) -> tuple[bytes, np.ndarray]:
    terminated = pc.binary_join_element_wise(
        values, pa.scalar(b"", values.type), pa.scalar(terminator, values.type)
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if len(terminated) else b""
    ), offsets
