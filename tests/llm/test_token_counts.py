import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from chatterlake.llm.queries import VOCABULARY_FILE
from chatterlake.llm.token_counts import PieceCounter
from chatterlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, collect_tuples

WORD_PATTERN = re.compile(
    rf"[{re.escape(string.punctuation)}]|[^\x20\x09-\x0D{re.escape(string.punctuation)}]+"
)


def count_greedy_wordpieces(word, vocab):
    remaining, count = b" " + word.encode(), 0
    while remaining:
        remaining, count = (
            remaining[
                max(
                    size
                    for size in range(1, min(len(remaining), 64) + 1)
                    if remaining[:size] in vocab
                ) :
            ],
            count + 1,
        )
    return count


@pytest.fixture(scope="module")
def small_counter():
    return PieceCounter.from_word_pieces(b"a abcdx ##b ##c ##cdy ##dz ,".split())


def test_counts_match_greedy_longest_match_reference(spark):
    vocab = read_ranks(resolve_tokenizer_path(VOCABULARY_FILE))
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(1, 30_000)),
        (2, generate_prose(2, 3000).replace(" ", "").replace(".", "")),
    ]
    counts_df = PieceCounter(vocab).count(documents(spark, rows, "n_tokens", "piece"))
    pretokenized = [(doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            "mine",
            len(words),
            sum(count_greedy_wordpieces(word, vocab) for word in words),
            0,
        )
        for doc_id, words in pretokenized
    ]
    assert_same_rows(counts_df.drop("text"), expected)


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.sets(st.text("ab", min_size=1, max_size=5)),
    st.data(),
)
def test_counts_match_wordpiece_model_for_any_vocabulary(prefixes, continuations, data):
    entries = sorted(prefixes | {f"##{piece}" for piece in continuations})
    model = WordPiece(
        {entry: token_id for token_id, entry in enumerate(["[UNK]", *entries])},
        unk_token="[UNK]",
    )
    counter = PieceCounter.from_word_pieces(entry.encode() for entry in entries)
    piece_strategy = st.sampled_from(sorted(prefixes | continuations | {"a", "b"}))
    for word in data.draw(
        st.lists(
            st.lists(piece_strategy, min_size=1, max_size=5).map("".join), min_size=5
        )
    ):
        assert counter.pieces_in(word.encode()) == sum(
            token.id > 0 for token in model.tokenize(word)
        )


def test_untokenizable_word_counts_as_one_unknown_token(spark, small_counter):
    totals_df = small_counter.totals(
        documents(spark, [(1, "abcdz, abcd"), (1, "abcdx"), (2, "b")]), "doc_id"
    )
    assert_same_rows(totals_df, [(1, 2, 4, 7, 1), (2, 1, 1, 1, 1)])


def test_empty_input_returns_zero_totals(spark, small_counter):
    assert collect_tuples(small_counter.totals(documents(spark, []))) == [(0, 0, 0, 0)]
