"""Loaders and small built-in defaults for the word and emote lexicons."""

from pyspark.sql import DataFrame, Row

from chatterlake.functions.sentiment import LexiconEntry

MAX_WORDS = 500_000
MAX_EMOTES = 2_000

# Sentiment weights for common emotes, from -1 to 1.
DEFAULT_EMOTES = {
    "PogChamp": 0.6,
    "POGGERS": 0.6,
    "Pog": 0.6,
    "PogU": 0.6,
    "Poggers": 0.6,
    "KEKW": 0.4,
    "LULW": 0.4,
    "LUL": 0.4,
    "OMEGALUL": 0.4,
    "LOL": 0.4,
    "EZ": 0.3,
    "EZClap": 0.4,
    "catJAM": 0.5,
    "GIGACHAD": 0.4,
    "Kreygasm": 0.6,
    "PepeLaugh": 0.3,
    "forsenInsane": 0.3,
    "5Head": 0.2,
    "PauseChamp": 0.1,
    "Clap": 0.3,
    "POG": 0.6,
    "peepoHappy": 0.5,
    "BASED": 0.3,
    "Sadge": -0.5,
    "PepeHands": -0.5,
    "monkaS": -0.3,
    "monkaW": -0.4,
    "FeelsBadMan": -0.5,
    "NotLikeThis": -0.4,
    "ResidentSleeper": -0.4,
    "WutFace": -0.2,
    "Aware": -0.2,
    "forsenPossessed": -0.1,
    "Sadeg": -0.5,
}

# Common chat words, grouped by kind and weight. Supply a full lexicon table for production use.
_DEFAULT_WORD_GROUPS = {
    LexiconEntry(
        "valence", 3.0
    ): "amazing awesome beautiful best brilliant excellent great love perfect wonderful",
    LexiconEntry(
        "valence", 2.0
    ): ":) :d <3 clutch congrats enjoy fun funny gg glad good happy hype nice thanks win",
    LexiconEntry("valence", 1.0): "cool fine haha like lmao lol okay welcome yes",
    LexiconEntry("valence", -1.0): "boring lag meh miss slow tired unlucky weird",
    LexiconEntry(
        "valence", -2.0
    ): ":( angry annoying bad broken cringe fail lose sad scam stupid toxic ugly wrong",
    LexiconEntry(
        "valence", -3.0
    ): "awful disaster disgusting garbage hate horrible terrible trash worst",
    LexiconEntry(
        "degree", 0.293
    ): "absolutely completely extremely incredibly really so super totally very",
    LexiconEntry(
        "degree", -0.293
    ): "almost barely hardly kinda slightly somewhat sorta",
    LexiconEntry(
        "negation", -0.74
    ): "ain't aren't can't cannot didn't doesn't don't isn't never not wasn't won't",
}
DEFAULT_WORDS = {
    token: entry
    for entry, tokens in _DEFAULT_WORD_GROUPS.items()
    for token in tokens.split()
}


def collect_within_limit(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect a DataFrame to the driver, or return ``None`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def load_words(
    lexicon_df: DataFrame, limit: int = MAX_WORDS
) -> dict[str, LexiconEntry] | None:
    """Load a ``(token, kind, weight)`` table as a dict, or return ``None`` if it is too large to send to every task."""
    rows = collect_within_limit(lexicon_df.select("token", "kind", "weight"), limit)
    return (
        None
        if rows is None
        else {token: LexiconEntry(kind, weight) for token, kind, weight in rows}
    )


def load_emotes(
    weights_df: DataFrame, limit: int = MAX_EMOTES
) -> dict[str, float] | None:
    """Load an ``(emote, weight)`` table as a dict, or return ``None`` if it is too large to send to every task."""
    rows = collect_within_limit(weights_df.select("emote", "weight"), limit)
    return None if rows is None else dict(rows)
