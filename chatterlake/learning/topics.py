"""Discover chat topics with probabilistic latent semantic analysis, fitted by expectation maximization (Hofmann, 1999).

Word and document weights are stored in DataFrames, so neither vocabulary nor corpus size is capped, and every
iteration trains on the full data. Only one total per topic is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import epoch_to_date, time_bucket
from chatterlake.functions.text import extract_emotes, words
from chatterlake.operators.joins import null_safe_join
from chatterlake.operators.ranking import top_n_per_group
from chatterlake.plans.silver import IS_MESSAGE
from chatterlake.sources.scratch import IterationCheckpointer, materialize

DOCUMENT_SECONDS = 1800
"""Time window that groups a room's messages into one document. A single message is too short for a topic mixture."""

SMOOTHING = 0.01
"""Additive smoothing for every weight, so no word or document gets stuck at zero probability for a topic."""

_DOCUMENT_KEYS = ["channel_key", "start_s"]


def chat_topics(
    silver_chat: DataFrame,
    topics: int = 12,
    iterations: int = 16,
    top_words: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Return the daily ``share`` of each ``topic`` per room, along with the topic's top words.

    Shares sum to 1 for every room and day with chat. Those with no vocabulary words use the global topic distribution.
    """
    counts = materialize(_word_counts(silver_chat))
    topic_cols = [f"topic_{i}" for i in range(topics)]
    weights = _fit(
        materialize(counts.join(_select_vocabulary(counts), "word")),
        topic_cols,
        iterations,
        seed,
    )
    by_topic = weights.selectExpr(
        *_DOCUMENT_KEYS,
        "word",
        f"posexplode(array({', '.join(topic_cols)})) AS (topic, weight)",
    )

    day = epoch_to_date("start_s").alias("dt")
    sizes = _topic_sizes(weights, topic_cols)
    global_shares = F.posexplode(F.lit([size / sum(sizes) for size in sizes])).alias(
        "topic", "overall"
    )
    daily_topics = (
        counts.select("channel_key", day).distinct().select("*", global_shares)
    )
    daily_weights = (
        by_topic.filter("word IS NULL")
        .groupBy("channel_key", day, "topic")
        .agg(F.expr("sum(weight) AS weight"))
    )
    share_expr = "coalesce(weight / sum(weight) OVER (PARTITION BY channel_key, dt), overall) AS share"
    return (
        null_safe_join(
            daily_topics, daily_weights, ["channel_key", "dt", "topic"], "left"
        )
        .join(_describe_topics(by_topic, top_words), "topic", "left")
        .selectExpr(
            "channel_key",
            "dt",
            "topic",
            share_expr,
            "coalesce(top_words, '') AS top_words",
        )
    )


def _fit(
    counts: DataFrame, topic_cols: list[str], iterations: int, seed: int
) -> DataFrame:
    """Fit the model and return expected counts per topic: one row per word, and one per document with a null word."""
    checkpointer = IterationCheckpointer()
    init_exprs = [
        f"pow(1 + pmod(xxhash64(word, '{name}', {seed}), 1000), 4) AS {name}"
        for name in topic_cols
    ]
    weights = checkpointer.materialize(
        _allocate_topic_counts(counts.selectExpr("*", *init_exprs), topic_cols)
    )
    score_exprs = [
        f"({name} + {SMOOTHING}D) * chance_in_{name} AS {name}" for name in topic_cols
    ]
    for _ in range(iterations):
        doc_weights = weights.filter("word IS NULL").drop("word")
        joined = counts.join(_word_probabilities(weights, topic_cols), "word").join(
            doc_weights, _DOCUMENT_KEYS
        )
        weights = checkpointer.materialize(
            _allocate_topic_counts(
                joined.selectExpr(*counts.columns, *score_exprs), topic_cols
            )
        )
    return weights


def _word_probabilities(weights: DataFrame, topic_cols: list[str]) -> DataFrame:
    """Compute the smoothed probability of each word given each topic."""
    sizes = _topic_sizes(weights, topic_cols)
    prob_exprs = (
        f"({name} + {SMOOTHING}D) / {size!r}D AS chance_in_{name}"
        for name, size in zip(topic_cols, sizes)
    )
    return weights.filter("word IS NOT NULL").selectExpr("word", *prob_exprs)


def _allocate_topic_counts(scores: DataFrame, topic_cols: list[str]) -> DataFrame:
    """Distribute each count across topics in proportion to its scores, then aggregate by word and by document."""
    scaled = scores.withColumn("unit", F.expr(f"count / ({' + '.join(topic_cols)})"))
    grouped = scaled.groupingSets([["word"], _DOCUMENT_KEYS], "word", *_DOCUMENT_KEYS)
    return grouped.agg(
        *(F.expr(f"sum(unit * {name}) AS {name}") for name in topic_cols)
    )


def _topic_sizes(weights: DataFrame, topic_cols: list[str]) -> list[float]:
    size_exprs = (f"coalesce(sum({name} + {SMOOTHING}D), 1D)" for name in topic_cols)
    return list(weights.filter("word IS NOT NULL").selectExpr(*size_exprs).first())


def _word_counts(silver_chat: DataFrame) -> DataFrame:
    """Count the messages containing each word, per document. Emotes, mentions, commands and links are not words."""
    tokens = F.array_except(words(), extract_emotes())
    word = F.expr(
        r"lower(regexp_extract(token, r'\A[(\x22]*+(\p{L}[\p{L}\p{M}]++)\p{Punct}*+\z'))"
    )
    return (
        silver_chat.filter(f"{IS_MESSAGE} AND room_id > 0 AND ts IS NOT NULL")
        .withColumn("start_s", time_bucket("ts", DOCUMENT_SECONDS))
        .select("room_id", "start_s", F.explode_outer(tokens).alias("token"))
        # Pre-aggregate so the regex runs once per distinct token in a document, not once per occurrence.
        .groupBy(F.expr("room_id AS channel_key"), "start_s", "token")
        .count()
        .groupBy("channel_key", "start_s", word.alias("word"))
        .agg(F.expr("sum(count) AS count"))
    )


def _select_vocabulary(counts: DataFrame) -> DataFrame:
    """Select the model vocabulary by word burstiness.

    A word qualifies if it repeats within documents at least twice as often as expected under a random
    distribution. This filters out stop words in any language without a stop word list.
    """
    doc_sizes = counts.groupBy("channel_key", "start_s").agg(
        F.expr("sum(count) AS size")
    )
    total = counts.selectExpr("sum(count)").scalar()
    word_stats = (
        counts.filter("word <> ''")
        .join(doc_sizes, ["channel_key", "start_s"])
        .groupBy("word")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("sum(count) AS uses"),
            F.expr("sum(count * (count - 1D) / size) AS repeats"),
        )
        .withColumn("total", total)
    )
    return word_stats.filter(
        "documents >= 3 AND repeats * total >= 2D * uses * (uses - 1)"
    ).select("word")


def _describe_topics(by_topic: DataFrame, top_words: int) -> DataFrame:
    candidates = by_topic.filter("word IS NOT NULL AND weight >= 0.5")
    top_ranked = top_n_per_group(
        candidates, ["topic"], [F.desc("weight"), "word"], top_words
    )
    return top_ranked.groupBy("topic").agg(
        F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY place) AS top_words")
    )
