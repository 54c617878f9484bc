"""Test emote extraction and sentiment scoring. All chat messages are synthetic."""

import math
import random
import re
import string
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PythonException

from chatterlake.functions.sentiment import function_scorer, sentiment_label
from chatterlake.functions.text import extract_emotes
from chatterlake.plans.scoring import ChatScorer
from chatterlake.queries import scoring as scoring_queries
from chatterlake.schemas import EMOTE_WEIGHT, LEXICON_WORD
from chatterlake.sources import lexicons
from tests.awkward import EMOTES, WORDS
from tests.support import DuckDBReference, assert_same_rows, create_df

MESSAGE_SCHEMA = "text string, emotes string"


@pytest.fixture(scope="module")
def tables(spark):
    return create_df(spark, LEXICON_WORD, WORDS), create_df(spark, EMOTE_WEIGHT, EMOTES)


def normalize_score(raw_score):
    return round(raw_score / math.sqrt(raw_score * raw_score + 15), 4)


def compute_reference_score(text):
    """Compute the expected text score by applying the rules token by token in decimal arithmetic."""
    weights = {(token, kind): Decimal(str(weight)) for token, kind, weight in WORDS}
    tokens = [
        stripped if len(stripped := raw.strip(string.punctuation)) > 2 else raw
        for raw in text.split()
    ]
    lowered = [token.lower() for token in tokens]
    total = Decimal(0)
    for i, token in enumerate(tokens):
        valence = weights.get((lowered[i], "valence"), Decimal(0))
        sign = valence.compare(0)
        if token.isupper() and not all(other.isupper() for other in tokens):
            valence += sign * Decimal("0.733")
        preceding_words = lowered[max(i - 3, 0) : i][::-1]
        for word, damping in zip(preceding_words, ("1", "0.95", "0.9")):
            valence += sign * weights.get((word, "degree"), 0) * Decimal(damping)
        for word in preceding_words:
            valence *= weights.get((word, "negation"), 1)
        if "but" in lowered:
            valence *= Decimal("0.5" if i < lowered.index("but") else "1.5")
        total += valence
    emphasis = (
        0.292 * min(text.count("!"), 4)
        + (0, 0, 0.36, 0.54, 0.96)[min(text.count("?"), 4)]
    )
    return normalize_score(float(total) + int(total.compare(0)) * emphasis)


def generate_random_texts(count):
    rng = random.Random(3)
    tokens = [token for token, _, _ in WORDS] + ["but", "the", "x", "...", "ß", "123"]
    styles = [str, str, str.upper, str.title, "{}!".format, "({})?".format]
    spaces = [" ", " ", " ", "\t", " ", "\n ", "　", "​"]
    lengths = [*(rng.randrange(12) for _ in range(count)), 3000]
    return [
        "".join(
            rng.choice(styles)(rng.choice(tokens)) + rng.choice(spaces)
            for _ in range(n)
        )
        for n in lengths
    ]


def test_extracts_emote_names_from_spans(spark):
    cases = [
        ("KEKW", "25:0-3", ["KEKW"]),
        ("LUL x LUL Sadge", "1:0-2,6-8/2:10-14", ["LUL", "LUL", "Sadge"]),
        ("Sadge LUL", "1:6-8/2:0-4", ["LUL", "Sadge"]),
        ("🔴 KEKW", "1:2-5", ["KEKW"]),
        ("KEKW", "1:0-999999999", ["KEKW"]),
        ("KEKW", "1:9-12,3-1", ["", ""]),
        ("KEKW", "junk/1:x-y,0-1-2,3,-1-2, 0-3,0-3", ["KEKW"]),
        ("KEKW", "/:0-1//0-1,0-2/", ["KE"]),
        ("KEKW", "a,0-1:2-3", ["KW"]),
        ("KEKW", "a:b:0-3,1:0-1,0-1234567890,0-3\n", []),
        ("KEKW", "", []),
        ("KEKW", None, []),
        (None, "1:0-3", [""]),
    ]
    names_df = create_df(spark, MESSAGE_SCHEMA, [case[:2] for case in cases]).select(
        extract_emotes()
    )
    assert [row[0] for row in names_df.collect()] == [case[2] for case in cases]


def test_extract_emotes_matches_reference_parser_on_random_spans(spark):
    rng = random.Random(4)
    text = "a😀cdé fg"
    fragments = ["0-2", "1-1", "3-99", "5-2", "12-13", "7", "-", "x", " ", *"::,,,//"]
    span_strings = {
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)
    }
    span_strings.add("1:" + "x," * 20_000 + "0-1," * 5000)

    def parse_emote_names(spans):
        ranges = [
            span
            for chunk in spans.split("/")
            for span in chunk.partition(":")[2].split(",")
        ]
        matches = [
            match
            for span in ranges
            if (match := re.fullmatch(r"(\d{1,9})-(\d{1,9})", span))
        ]
        return [text[int(match[1]) : int(match[2]) + 1] for match in matches]

    names_df = create_df(
        spark, MESSAGE_SCHEMA, [(text, spans) for spans in span_strings]
    ).select("emotes", extract_emotes())
    assert dict(names_df.collect()) == {
        spans: parse_emote_names(spans) for spans in span_strings
    }


def test_starter_lexicons_label_typical_messages(spark, scorer):
    cases = [
        ("this is so good Pog", "", "pos"),
        ("worst stream ever", "", "neg"),
        ("hello chat", "", "neu"),
        ("KEKW", "25:0-3", "pos"),
        ("KEKW", "", "neu"),
        ("Sadge", "1:0-4", "neg"),
        ("love love love " * 500, "", "pos"),
        ("hate awful terrible", "", "neg"),
        ("", "", "neu"),
        (None, None, "neu"),
    ]
    scored_rows = scorer.score_in_detail(
        create_df(spark, MESSAGE_SCHEMA, [case[:2] for case in cases])
    ).collect()
    assert [row.label for row in scored_rows] == [case[2] for case in cases]
    assert all(-1 <= row.sentiment_score <= 1 for row in scored_rows)


def test_text_scoring_rules(spark, tables):
    raw_scores = {
        "good": 1.9,
        '"good,"': 1.9,
        ":D": 2.3,
        "GOOD": 1.9,
        "so BAD": -1.9 - 0.733,
        "TRÈS bad": -1.9 - 0.293,
        "barely a b good": 1.9 - 0.9 * 0.293,
        "not a b good": 1.9 * -0.74,
        "not a b c good": 1.9,
        "not not good": 1.9 * 0.74**2,
        "good but bad but good": 0.95,
        "good!!!!!!": 1.9 + 4 * 0.292,
        "bad?": -1.9,
        "bad??": -1.9 - 0.36,
        "nice fine meh!!!": 0,
    }
    scored_df = ChatScorer.create(*tables).score_text(
        create_df(spark, "text string", [(text,) for text in raw_scores])
    )
    assert dict(scored_df.collect()) == {
        text: normalize_score(raw_score) for text, raw_score in raw_scores.items()
    }


def test_batch_scoring_matches_per_message_reference(spark, tables):
    texts = generate_random_texts(3000)
    scored_df = ChatScorer.create(*tables).score_text(
        create_df(spark, "text string", [(text,) for text in texts])
    )
    assert dict(scored_df.collect()) == {
        text: compute_reference_score(text) for text in texts
    }


def test_blended_score_counts_repeated_emotes_and_ignores_unknown_emotes(spark, tables):
    chat_df = create_df(
        spark, MESSAGE_SCHEMA, [("Yay Yay Sob yay good", "1:0-2,4-6/2:8-10/3:12-14")]
    )
    row = ChatScorer.create(*tables).score_in_detail(chat_df).first()
    blend = (Decimal(str(normalize_score(1.9))) + Decimal("0.1")) / 2
    assert (row.emote_score, row.sentiment_score) == (
        0.1,
        float(blend.quantize(Decimal("1e-6"), ROUND_HALF_UP)),
    )


def test_oversized_lexicons_fall_back_to_join_with_same_result(spark, tables):
    words_df, emotes_df = tables
    assert lexicons.load_words(words_df, limit=len(WORDS) - 1) is None
    assert lexicons.load_emotes(emotes_df, limit=len(EMOTES) - 1) is None
    rows = [
        (f"Yay Sob {text}", "1:0-2,0-2,4-6,8-9") for text in generate_random_texts(100)
    ]
    chat_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        [*rows, *rows[:9], (None, None), ("", ""), ("plain", "1:0-4")],
    )
    assert_same_rows(
        ChatScorer(words_df, emotes_df).score_in_detail(chat_df),
        ChatScorer.create(*tables).score_in_detail(chat_df),
    )


def test_label_thresholds_are_exclusive(spark):
    scores_df = create_df(
        spark, "score double", [(0.05,), (-0.05,), (0.050001,), (-0.050001,)]
    )
    assert [row[0] for row in scores_df.select(sentiment_label("score")).collect()] == [
        "neu",
        "neu",
        "pos",
        "neg",
    ]


def test_custom_scorer_receives_null_as_empty_string_and_blends_with_emotes(
    spark, tables
):
    scorer = ChatScorer.create(
        function_scorer(lambda text: -1 if text == "" else 0.000001), tables[1]
    )
    chat_df = create_df(
        spark, MESSAGE_SCHEMA, [(None, None), ("Yay", "1:0-2"), ("Sob", "1:0-2")]
    )
    assert [row.sentiment_score for row in scorer.score(chat_df).collect()] == [
        -1,
        0.200001,
        -0.25,
    ]


def test_custom_scorer_raises_on_out_of_range_score(spark):
    with pytest.raises(PythonException, match="from -1 to 1"):
        ChatScorer.create(function_scorer(len)).score(
            create_df(spark, MESSAGE_SCHEMA, [("long", "")])
        ).collect()


def test_example_scorer_matches_reference_when_lexicon_is_joined(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(scoring_queries, "MAX_WORDS", 1)
    scored_df = scoring_queries.score_with_own_scorer(spark, awkward_data)
    DuckDBReference(awkward_data).assert_matches("score_with_own_scorer", scored_df)


def test_starter_lexicon_fallback_is_logged(spark, caplog):
    ChatScorer.create()
    assert "--words" in caplog.text
