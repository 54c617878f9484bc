import random

import pytest
import xxhash

from chatterlake.llm.substring_dedup import find_factors, remove_duplicate_spans
from chatterlake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tests.support import MANY_TASKS_CONF, create_session, collect_tuples


def corpus_order(row):
    doc_id, text = row
    return (
        doc_id is None,
        doc_id or 0,
        xxhash.xxh64_intdigest((text or "").encode(), 42) ^ 1 << 63,
    )


def compute_expected_kept_words(rows, window_size):
    seen_windows, kept_words = set(), {}
    for row in sorted(set(rows), key=corpus_order):
        words, removed_positions = split_words(row[1]), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen_windows:
                removed_positions.update(range(start, start + window_size))
            seen_windows.add(window)
        kept_words[row] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return kept_words


def assert_matches_reference(deduped_df, rows, window_size):
    expected = compute_expected_kept_words(rows, window_size)
    actual = deduped_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = split_words(row.text)
        kept_words = expected[row.doc_id, row.text]
        assert (split_words(row.kept_text), row.n_words, row.n_removed) == (
            kept_words,
            len(words),
            len(words) - len(kept_words),
        )
        assert sum(end - start for start, end in row.duplicate_spans) == row.n_removed
        assert row.n_removed or row.kept_text == row.text


@pytest.mark.parametrize(
    ("size", "letters", "crowded"),
    [(1, 300, 1024), (5, 5, 1024), (12, 2, 8), (8, 3, 1)],
)
def test_random_corpora_match_brute_force_with_small_batches(
    spark, size, letters, crowded
):
    session = create_session(
        spark, MANY_TASKS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    rng = random.Random(size)
    rows = [
        (
            rng.choice([None, *range(60)]),
            " ".join(f"w{rng.randrange(letters)}" for _ in range(rng.randrange(50))),
        )
        for _ in range(70)
    ]
    rows += rows[:10]
    assert_matches_reference(
        remove_duplicate_spans(documents(session, rows), size, crowded), rows, size
    )


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_prose(0, 60)
    long_text = generate_prose(1, 350_000)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                doc_id,
                f"{generate_prose(doc_id, 30)} {passage}\n{generate_prose(-doc_id - 500, 25)}",
            )
            for doc_id in range(10, 200)
        ),
        *((doc_id, generate_prose(2, 40)) for doc_id in range(200, 300)),
        (1, f"{long_text} {long_text[:500]}"),
        (2, long_text[-4000:]),
        (3, "again " * 5000),
        (4, "twenty " * 20),
    ]
    deduped_df = remove_duplicate_spans(
        documents(spark, rows, "doc_key", "start", "n_words", "factors"), crowded=16
    )
    assert deduped_df.columns[:5] == ["doc_id", "text", "doc_key", "start", "factors"]
    assert_matches_reference(materialize(deduped_df), rows, 20)


def test_finds_duplicate_span_across_factor_boundary(spark):
    docs_df = documents(
        spark, [(1, "a b c d e"), (2, "d e f g"), (3, "a b c d e f g h")]
    ).coalesce(1)
    factors_df = find_factors(docs_df, 4).select(
        "doc_id", "start", "length", "source_doc_id", "source_start"
    )
    assert sorted(collect_tuples(factors_df)) == [(3, 0, 5, 1, 0), (3, 3, 4, 2, 0)]


def test_preserves_whitespace_outside_duplicate_spans(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ta  b\nc y\n"),
        (3, "a b c\nz"),
        (4, "z \na b c\n"),
        (5, " a b c "),
    ]
    deduped_df = remove_duplicate_spans(documents(spark, rows), 3).orderBy("doc_id")
    assert [row.kept_text for row in deduped_df.collect()] == [
        "a b c",
        " x\n\ty\n",
        "z",
        "z",
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_duplicate_spans(documents(spark, []))) == []
