"""Count greedy longest-match WordPiece tokens without building them (Song, Salcianu, Song, Dopson and Zhou, 2021).

The vocabulary is stored as a byte trie. When a node has no transition for the next byte, its failure link gives the
node where matching resumes after the longest tokens matched so far are popped, and a lookup table gives the number
of popped tokens. Each byte is read only once, so counting takes linear time in the word length.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.documents import with_struct_fields
from chatterlake.llm.texts import TextBatch, struct_array, batched_text_udf

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START = b" "
_ROOT, _NOWHERE = 0, -1


class PieceCounter:
    """Token counter for a vocabulary in which a leading space marks word-initial tokens.

    Byte-level vocabularies already use this format.
    """

    def __init__(self, vocab: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        terminal_nodes = set()
        for token in vocab:
            node = _ROOT
            for byte in token:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)

        self._edges: list[dict[int, int]] = [{} for _ in range(256)]
        self._failure = [_NOWHERE] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                self._edges[byte][parent] = node
                self._failure[node], self._popped[node] = (
                    (_ROOT, 1) if node in terminal_nodes else self._link(parent, byte)
                )
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, vocab: Iterable[bytes], continuation_prefix: bytes = b"##"
    ) -> "PieceCounter":
        """Create a counter from a WordPiece vocabulary, which marks continuation tokens instead of word starts."""
        prefix_len = len(continuation_prefix)
        return cls(
            (
                token[prefix_len:]
                if token.startswith(continuation_prefix)
                else _WORD_START + token
            )
            for token in vocab
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_tokens`` and ``n_unknown`` without a shuffle. All are zero for null or blank text.

        Text is split on ASCII whitespace, each ASCII punctuation mark is a separate word, and case is preserved. A
        word that greedy matching cannot fully tokenize counts as one unknown token.
        """
        count_udf = batched_text_udf(
            self._count_batch, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        )
        return with_struct_fields(docs, count_udf("text"))

    def totals(self, docs: DataFrame, *group_cols: str) -> DataFrame:
        """Return the number of ``documents`` and their summed counts, grouped by ``group_cols`` if given."""
        sum_exprs = (
            F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS
        )
        return (
            self.count(docs)
            .groupBy(*group_cols)
            .agg(F.expr("count(*) AS documents"), *sum_exprs)
        )

    def pieces_in(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, num_tokens = _ROOT, 0
        for byte in _WORD_START + word:
            transitions = edges[byte]
            while node not in transitions:
                num_tokens += pop_counts[node]
                if (node := failure_links[node]) == _NOWHERE:
                    return 0
            node = transitions[node]
        while node > _ROOT:
            num_tokens = num_tokens + pop_counts[node]
            node = failure_links[node]
        return num_tokens if node == _ROOT else 0

    def _link(self, parent: int, byte: int) -> tuple[int, int]:
        """Compute the failure link and pop count of a non-terminal node from those of shallower nodes."""
        node = self._failure[parent]
        pop_count = self._popped[parent]
        while node != _NOWHERE and node not in self._edges[byte]:
            node, pop_count = self._failure[node], pop_count + self._popped[node]
        return self._edges[byte].get(node, _NOWHERE), pop_count

    def _count_batch(self, texts: pa.Array) -> pa.Array:
        words = TextBatch(texts).words_and_marks()
        indices, distinct_words = words.numbered()
        token_counts = np.fromiter(map(self.pieces_in, distinct_words), np.int64)[
            indices
        ]
        unknown_counts = words.totals(token_counts == 0)
        return struct_array(
            n_words=words.counts(),
            n_tokens=words.totals(token_counts) + unknown_counts,
            n_unknown=unknown_counts,
        )
