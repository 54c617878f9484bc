"""Chat sentiment scoring. Batch and streaming jobs share this scorer so that their results are consistent."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions import sentiment
from chatterlake.functions.text import extract_emotes
from chatterlake.operators.joins import union_all, lookup_array_items
from chatterlake.plans.silver import IS_MESSAGE
from chatterlake.sources import lexicons

logger = logging.getLogger(__name__)

WordLexicon = sentiment.TextScorer | sentiment.LookupScorer | DataFrame


@dataclass(frozen=True)
class ChatScorer:
    """Sentiment scorer for rows with ``text`` and ``emotes`` columns.

    When ``words`` is a text scorer and ``emotes`` maps names to weights, scoring needs no shuffle. Either may
    instead be a lexicon table that is too large to ship to every task. Such a table is joined, which gives the same
    scores. Streaming jobs score within each micro-batch, so they support both forms.
    """

    words: WordLexicon
    emotes: Mapping[str, float] | DataFrame

    @classmethod
    def create(
        cls, words: WordLexicon | None = None, emotes: DataFrame | None = None
    ) -> "ChatScorer":
        """Create a scorer from the given lexicons or the defaults. Tables are loaded into memory if small enough.

        ``words`` is a ``(token, kind, weight)`` table or a custom text scorer; ``emotes`` has ``(emote, weight)``.
        """
        if words is None:
            logger.warning(
                "No word list was given, so only %d starter words are scored and most chat will look neutral. "
                "Pass one, as --words on the command line; lexicon_coverage shows what a list covers.",
                len(lexicons.DEFAULT_WORDS),
            )
            words = sentiment.lexicon_scorer(lexicons.DEFAULT_WORDS)
        elif (
            isinstance(words, DataFrame)
            and (lexicon := lexicons.load_words(words)) is not None
        ):
            words = sentiment.lexicon_scorer(lexicon)
        weights = (
            lexicons.DEFAULT_EMOTES if emotes is None else lexicons.load_emotes(emotes)
        )
        return cls(words, emotes if weights is None else weights)

    def score(self, chat: DataFrame) -> DataFrame:
        """Add ``sentiment_score``, which lies in [-1, 1] and is never null."""
        return self.score_in_detail(chat).selectExpr(*chat.columns, "sentiment_score")

    def score_in_detail(self, chat: DataFrame) -> DataFrame:
        """Add ``emote_names``, ``text_score``, ``emote_score``, ``sentiment_score`` and its ``label``."""
        components = self._tally_emotes(
            self.score_text(chat).withColumn("emote_names", extract_emotes())
        )
        scored = components.withColumns(
            {
                "emote_score": sentiment.emote_sentiment("_tally"),
                "sentiment_score": sentiment.blend_sentiment("text_score", "_tally"),
            }
        )
        return scored.withColumn(
            "label", sentiment.sentiment_label("sentiment_score")
        ).drop("_weights", "_tally")

    def score_text(self, df: DataFrame) -> DataFrame:
        """Add only the ``text_score`` column."""
        words = self.words
        if isinstance(words, DataFrame):
            lexicon = words.select("token", "kind", "weight")
            words = sentiment.LookupScorer(
                lexicon, sentiment.lexicon_keys, sentiment.score_with_entries
            )
        if not isinstance(words, sentiment.LookupScorer):
            return df.withColumn("text_score", words("text"))
        joined = lookup_array_items(df, words.keys("text"), words.lexicon, "_entries")
        return joined.withColumn("text_score", words.score("text", "_entries")).drop(
            "_entries"
        )

    def _tally_emotes(self, chat: DataFrame) -> DataFrame:
        if isinstance(self.emotes, DataFrame):
            joined = lookup_array_items(
                chat,
                F.col("emote_names"),
                self.emotes.select("emote", "weight"),
                "_weights",
            )
            return joined.withColumn(
                "_tally", sentiment.aggregate_emote_weights("_weights.weight")
            )
        with_weights = chat.withColumn("_weights", sentiment.weight_map(self.emotes))
        return with_weights.withColumn(
            "_tally",
            sentiment.aggregate_emote_weights(
                "transform(emote_names, name -> _weights[name])"
            ),
        )


def emote_occurrences(chat: DataFrame) -> DataFrame:
    """Explode each message into one row per emote occurrence, numbered from 1 in span string order."""
    spans = chat.select("ts", "channel", F.posexplode(extract_emotes()))
    return spans.selectExpr("ts", "channel", "pos + 1 AS span_no", "col AS emote")


def lexicon_coverage(
    silver_chat: DataFrame, words: DataFrame, emotes: DataFrame
) -> DataFrame:
    """Count messages that match a lexicon valence word, emote, both or neither, per room and overall (null key)."""
    # With all valences positive and no negations, a text scores above zero if and only if it has a valence word.
    scorer = ChatScorer.create(
        words.filter("kind = 'valence'").withColumn("weight", F.lit(1.0)), emotes
    )
    match_flags = scorer.score_in_detail(
        silver_chat.filter(f"{IS_MESSAGE} AND room_id > 0")
    ).selectExpr(
        "explode(array(room_id, NULL)) AS channel_key",
        "text_score > 0 AS word",
        "emote_score IS NOT NULL AS emote",
    )
    return (
        union_all(
            [
                match_flags,
                silver_chat.sparkSession.sql("SELECT bigint(NULL) AS channel_key"),
            ]
        )
        .groupBy("channel_key")
        .agg(
            F.expr("count(word) AS messages"),
            F.expr("count_if(word AND NOT emote) AS words_only"),
            F.expr("count_if(emote AND NOT word) AS emotes_only"),
            F.expr("count_if(word AND emote) AS words_and_emotes"),
            F.expr("count_if(NOT (word OR emote)) AS uncovered"),
        )
        .selectExpr("*", "try_divide(messages - uncovered, messages) AS coverage")
    )
