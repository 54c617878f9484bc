"""Emote extraction and sentiment scoring for raw chat."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession

from chatterlake.functions.sentiment import function_lookup_scorer, function_scorer
from chatterlake.plans import scoring
from chatterlake.plans.scoring import ChatScorer, emote_occurrences
from chatterlake.queries.inputs import Inputs
from chatterlake.sources.lexicons import MAX_WORDS, collect_within_limit

# Match runs of anything except Unicode whitespace. Python also treats \x1c-\x1f as whitespace, so add them back.
_TOKEN_PATTERN = re.compile(r"[\S\x1c-\x1f]+")


def extract_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all emotes from each raw row's text using the offsets in its span string."""
    return emote_occurrences(Inputs(spark, data_dir).table("chat_raw"))


def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sentiment score in [-1, 1] for each distinct text."""
    inputs = Inputs(spark, data_dir)
    texts = (
        inputs.table("chat_raw").select("text").filter("text IS NOT NULL").distinct()
    )
    return ChatScorer.create(inputs.table("word_lexicon")).score_text(texts)


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text score, emote score, blended score and sentiment label for each raw row."""
    inputs = Inputs(spark, data_dir)
    chat = inputs.chat().select("ts", "channel", "text", "emotes")
    return inputs.scorer.score_in_detail(chat).drop("emote_names")


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower())


@dataclass(frozen=True)
class MeanValence:
    """Example custom scorer that averages the valence of a text's lexicon words, scaled to [-1, 1]."""

    valences: Mapping[str, Decimal]

    @classmethod
    def of(cls, entries: Iterable[Mapping]) -> "MeanValence":
        """Create a scorer from rows with ``token`` and ``weight`` fields."""
        return cls({entry["token"]: Decimal(str(entry["weight"])) for entry in entries})

    def __call__(self, text: str) -> float:
        matched_valences = [
            self.valences[token] for token in _tokenize(text) if token in self.valences
        ]
        if not matched_valences:
            return 0.0
        mean = (sum(matched_valences) / (4 * len(matched_valences))).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        return max(-1.0, min(1.0, float(mean))) or 0.0


def score_with_own_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all chat with :class:`MeanValence` instead of the built-in text rules. Emote blending is unchanged."""
    inputs = Inputs(spark, data_dir)
    valences = (
        inputs.table("word_lexicon")
        .filter("kind = 'valence'")
        .select("token", "weight")
    )
    if (entries := collect_within_limit(valences, MAX_WORDS)) is None:
        custom_scorer = function_lookup_scorer(valences, _tokenize, MeanValence.of)
    else:
        custom_scorer = function_scorer(MeanValence.of(entries))
    scored_chat = ChatScorer.create(
        custom_scorer, inputs.table("emote_weights")
    ).score_in_detail(inputs.chat())
    return scored_chat.select("ts", "channel", "text", "text_score", "sentiment_score")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each room's chat is covered by the word and emote lexicons."""
    inputs = Inputs(spark, data_dir)
    chat = inputs.silver("room_id", "msg_type", "text", "emotes")
    return scoring.lexicon_coverage(
        chat, inputs.table("word_lexicon"), inputs.table("emote_weights")
    )
