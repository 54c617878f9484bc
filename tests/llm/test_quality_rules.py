from collections import Counter

import pytest

from chatterlake.llm import quality_rules as rules
from chatterlake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tests.support import assert_same_rows, collect_tuples

DISTINCT_WORDS = [f"word{i}" for i in range(100)]

# Synthetic texts, mostly low quality by design, paired with the rules each is expected to fail.
CASES = [
    (generate_prose(1, 50), []),
    (generate_prose(1, 49), ["too_short"]),
    (" ".join(DISTINCT_WORDS[:75] + DISTINCT_WORDS[:25]), []),
    (" ".join(DISTINCT_WORDS[:74] + DISTINCT_WORDS[:26]), ["repeated_phrases"]),
    ("# ".join(DISTINCT_WORDS), ["symbol_heavy"]),
    (" | ".join(DISTINCT_WORDS), ["symbol_heavy", "few_letters"]),
    (" ".join(word * 3 for word in DISTINCT_WORDS), ["odd_word_length"]),
    (generate_prose(2, 80).upper(), ["shouting"]),
    (
        "".join(f"{word} {word}s\nclick here\n" for word in DISTINCT_WORDS),
        ["repeated_lines"],
    ),
    ("\n".join(f"- {generate_prose(seed, 8)}" for seed in range(10)), ["bullet_list"]),
    (
        "\n".join(f"{generate_prose(seed, 8)}…" for seed in range(10)),
        ["trailing_ellipses"],
    ),
    (None, ["too_short"]),
]


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        rules.compute_quality_metrics(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)])
        )
    )


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a\na\r\na\n \n \na"),
        (2, "x x x x"),
        (3, "x x"),
        (4, generate_prose(4, 400_000)),
    ]
    metrics_df = rules.compute_quality_metrics(
        documents(spark, rows, "n_words", "failure_bits", "bit")
    )
    result_df = metrics_df.select(
        "doc_id",
        "bit",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_same_rows(
        result_df,
        [(doc_id, "mine", *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_failure_bit(ledger):
    result_df = (
        rules.apply_policy(ledger)
        .orderBy("doc_id")
        .select("failed_rules", "kept", "failure_bits")
    )
    assert collect_tuples(result_df) == [
        (failed_rules, not failed_rules, sum(map(rules.RULE_BITS.get, failed_rules)))
        for _, failed_rules in CASES
    ]


def test_ablation_reports_documents_and_words_recovered_per_rule(ledger):
    ablation_by_rule = {row.rule: row for row in rules.ablate_rules(ledger).collect()}
    for name in rules.RULES:
        exclusive_failures = [
            text for text, failed_rules in CASES if failed_rules == [name]
        ]
        expected = (
            sum(name in failed_rules for _, failed_rules in CASES),
            len(exclusive_failures),
            sum(len(split_words(text)) for text in exclusive_failures),
        )
        assert ablation_by_rule[name][1:4] == expected
    assert (
        ablation_by_rule["few_letters"].implied_bits,
        ablation_by_rule["symbol_heavy"].implied_bits,
    ) == (rules.RULE_BITS["symbol_heavy"], 0)


def test_compares_policies_from_metrics_only(ledger):
    comparison_df = rules.compare_policies(
        ledger, rules.BASE_POLICY, rules.WORD_POLICY
    ).drop("words")
    assert_same_rows(
        comparison_df, [(False, False, 3), (True, False, 4), (True, True, 5)]
    )


def test_empty_input_yields_empty_metrics(spark):
    empty_df = rules.compute_quality_metrics(documents(spark, []))
    assert (
        collect_tuples(rules.apply_policy(empty_df))
        == collect_tuples(rules.ablate_rules(empty_df))
        == []
    )
