import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chatterlake.llm.byte_merging import LONG_BYTES
from chatterlake.llm.byte_pair import SPLIT_PATTERN, BytePairCodec
from chatterlake.llm.perfect_hash import PerfectHash
from chatterlake.llm.queries import VOCABULARY_FILE
from chatterlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def published(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(codec, texts):
    return (
        codec.encode_batch(pa.array(texts, pa.string())).field("token_ids").to_pylist()
    )


def test_document_encoding_matches_tiktoken_and_round_trips(spark, codec, published):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(1, 400_000)),
        (2, "a" * 20_000),
        (3, "<|endoftext|>  we'll\n\n  I'M 12345"),
    ]
    result_df = codec.encode(documents(spark, rows, "token_ids")).withColumn(
        "decoded", codec.decode("token_ids")
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        expected_ids = published(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            expected_ids,
            len(expected_ids),
            (row.text or "").encode(),
        )


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\t'stlea1é \x1f"), min_size=1, max_size=5))
def test_arbitrary_text_encoding_matches_tiktoken(codec, published, texts):
    assert encode_texts(codec, texts) == list(map(published, texts))


def test_pre_tokenization_matches_tiktoken_for_all_assigned_characters(
    codec, published
):
    characters = [chr(code_point) for code_point in range(sys.maxunicode + 1)]
    assigned_chars = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cs", "Co", "Cn")
    ]
    texts = [f"{char}'s\n\n{char}" for char in assigned_chars]
    assert [
        text
        for text, token_ids in zip(texts, encode_texts(codec, texts))
        if token_ids != published(text)
    ] == []


@pytest.mark.parametrize("alphabet", ["a", "\n", "=-", "etaoin", "日本語のé"])
def test_merges_match_tiktoken_across_pre_token_lengths(codec, published, alphabet):
    rng = random.Random(alphabet)
    lengths = rng.sample(range(2 * LONG_BYTES + 2), 2 * LONG_BYTES + 2)
    texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    assert encode_texts(codec, texts) == list(map(published, texts))


def test_single_byte_vocabulary_applies_no_merges():
    assert encode_texts(
        BytePairCodec({bytes([value]): value for value in range(256)}), ["ab c", ""]
    ) == [[*b"ab c"], []]


def test_exact_pre_token_match_is_used_even_if_unreachable_by_merges():
    small_codec = BytePairCodec(
        {bytes([value]): value for value in range(256)} | {b"abc": 300, b"aa": 256}
    )
    assert encode_texts(small_codec, ["abc", "abcd", "aaa"]) == [
        [300],
        [97, 98, 99, 100],
        [256, 97],
    ]


def test_unknown_ids_and_null_lists_decode_to_null(spark, codec, ranks):
    token_ids_df = spark.sql(
        f"VALUES (array({ranks[b'a']})), (array()), (array(-1)), (array(1, NULL)), (NULL)"
    )
    assert collect_tuples(token_ids_df.select(codec.decode("col1"))) == [
        (b"a",),
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_encoding_empty_input_returns_no_rows(spark, codec):
    assert collect_tuples(codec.encode(documents(spark, []))) == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


@pytest.mark.parametrize("size", [1, 2, 3, 8, 64, 5000])
def test_hash_is_perfect_and_minimal(size):
    keys = [b"%d" % i for i in range(size)]
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))
