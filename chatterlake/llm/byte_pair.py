"""Byte-level byte-pair encoding (Radford et al., 2019) and decoding with a given vocabulary.

A regex splits text into pre-tokens, which are encoded in two tiers. A minimal perfect hash resolves those that match
a vocabulary token exactly. The rest are merged from individual bytes in rank order, using a linked list and a heap.
Neither encoding nor decoding requires a shuffle, and tasks keep no state between batches.
"""

from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from chatterlake.llm.byte_merging import ByteMerger
from chatterlake.llm.documents import with_struct_fields
from chatterlake.llm.perfect_hash import PerfectHash
from chatterlake.llm.texts import sizes_to_offsets, struct_array, batched_text_udf

# Pre-tokenization regex used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """Converts between text and token ids. ``ranks`` maps each token to its id; lower ids merge first.

    Special tokens are not supported: their names are encoded as ordinary text.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "a byte-level vocabulary needs a token for every byte, and distinct ranks"
            )
        self._pattern = regex.compile(pattern)
        self._merger = ByteMerger(ranks)

        tokens = list(ranks)
        self._hash = PerfectHash(tokens)
        slot_order = np.argsort(self._hash.slots(tokens))
        self._slot_tokens = pa.array(tokens, pa.large_binary()).take(slot_order)
        self._slot_ids = np.fromiter(ranks.values(), np.int32)[slot_order]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``. Null text yields no tokens; invalid UTF-8 is replaced with U+FFFD."""
        return with_struct_fields(
            docs,
            batched_text_udf(
                self.encode_batch, "token_ids array<int>, n_tokens bigint"
            )("text"),
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the list is null or contains a null or out-of-vocabulary id."""
        return batched_text_udf(self.decode_batch, "binary")(token_ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode a batch within a task, processing each distinct pre-token once."""
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        pretoken_lists = [
            self._pattern.findall(content.decode(errors="replace"))
            for content in contents
        ]
        pretokens = pa.array(
            list(chain.from_iterable(pretoken_lists)), pa.large_binary()
        ).dictionary_encode()
        ids = self._encode_distinct(pretokens.dictionary).take(pretokens.indices)
        offsets = ids.offsets.to_numpy()[
            sizes_to_offsets(np.fromiter(map(len, pretoken_lists), np.int64))
        ]
        token_ids = pa.ListArray.from_arrays(offsets, ids.values)
        return struct_array(
            token_ids=token_ids, n_tokens=np.diff(offsets).astype(np.int64)
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token id lists within a task."""
        tokens = self._slot_tokens.take(
            pc.index_in(id_lists.flatten(), pa.array(self._slot_ids))
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(
            offsets, tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b"", tokens.type)).cast(
            pa.binary()
        )

    def _encode_distinct(self, pretokens: pa.Array) -> pa.Array:
        slots = self._hash.slots(pretokens.to_numpy(zero_copy_only=False))
        needs_merge = pc.not_equal(self._slot_tokens.take(slots), pretokens).to_numpy(
            zero_copy_only=False
        )
        lookup_ids = pa.ListArray.from_arrays(
            np.arange(len(pretokens) + 1), self._slot_ids[slots]
        )
        result_indices = np.where(
            needs_merge,
            len(pretokens) + np.cumsum(needs_merge) - 1,
            np.arange(len(pretokens)),
        )
        return pa.concat_arrays(
            [lookup_ids, self._merger.merge(pretokens.filter(needs_merge))]
        ).take(result_indices)
