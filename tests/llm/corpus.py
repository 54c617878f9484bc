"""Helpers for building small test corpora. All text here and in the tests that use them is synthetic."""

import random
import re
import string

from tests.support import create_df

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "Two WORDS"),
    (
        905,
        "ÉCOLE école İstanbul ΟΔΟΣ K no break \x1c \x00 \x85 日本語のテキスト 🙂🙂 it's",
    ),
    (906, "a row that comes twice, with every column the same"),
    (906, "a row that comes twice, with every column the same"),
    (907, "one id with a first text"),
    (907, "one id with another text altogether"),
    (None, "a text without any id"),
    (None, None),
    (-5, "\n\nleading and trailing breaks\r\n\n"),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_prose(seed, num_words):
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra si to vé za".split()
    stop_words = "the of and to in that".split()

    def generate_word():
        stem = (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        return stem + ("." if rng.random() < 0.08 else "")

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark, rows, *conflicting_columns):
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows, adding each conflicting column with the value 'mine'."""
    extra_exprs = [f"'mine' AS `{name}`" for name in conflicting_columns]
    return (
        create_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )
