import random
import re

import pytest

from chatterlake.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, documents, generate_prose
from tests.support import assert_same_rows, create_df

BENCHMARK_ITEM_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_expected_overlap(text, items, ngram_size):
    ngram_index = {}
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        for start in range(
            max(len(item_words) - ngram_size + 1, 1) if item_words else 0
        ):
            ngram_index.setdefault(item_words[start : start + ngram_size], set()).add(
                item_id
            )
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def assert_matches_reference(spark, rows, items, ngram_size, **options):
    docs_df = documents(spark, rows, "words", "window", "item_id", "n_words")
    marked_df = mark_contamination(
        docs_df,
        create_df(spark, BENCHMARK_ITEM_SCHEMA, items),
        window_words=ngram_size,
        **options,
    )
    result_df = marked_df.select(
        "doc_id", "window", "n_words", "hit_positions", "item_ids", "contaminated"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, "mine", *compute_expected_overlap(text, items, ngram_size))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_excerpts_short_items_and_edge_cases_match_brute_force(spark, broadcast_bytes):
    question = generate_prose(1, 30)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (9, "two words"),
        (3, "ONE"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "without any id"),
        (6, "École"),
        (7, "école İstanbul"),
        (8, "k"),
        (11, generate_prose(2, 12)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{generate_prose(3, 5)} {question.replace('a', 'A').replace(' ', ' -_[ ')}",
        ),
        (2, " ".join(question.split()[:9])),
        (3, " ".join(question.split()[-10:])),
        (4, " ".join(reversed(question.split()))),
        (5, f"{generate_prose(4, 200_000)} {generate_prose(2, 12)}"),
    ]
    assert_matches_reference(spark, rows, items, 10, broadcast_bytes=broadcast_bytes)


def test_small_vocabulary_with_many_false_positive_candidates_matches_brute_force(
    spark,
):
    rng = random.Random(0)

    def generate_text(num_words):
        return " ".join(rng.choices("abc", k=num_words))

    rows = [(doc_id, generate_text(rng.randrange(30))) for doc_id in range(150)]
    assert_matches_reference(
        spark,
        rows,
        [(item_id, generate_text(rng.randrange(4, 10))) for item_id in range(12)],
        6,
    )


def test_drops_only_contaminated_rows(spark):
    rows = [
        (1, "What is two plus two?"),
        (1, "Same id, clean text"),
        (None, "so: two plus two"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows, "document"),
        create_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, "two plus two")]),
    )
    assert_same_rows(
        clean_df, [(1, "Same id, clean text", "mine"), (None, None, "mine")]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_inputs_yield_no_matches(spark, rows, items):
    assert_matches_reference(spark, rows, items, 10)
