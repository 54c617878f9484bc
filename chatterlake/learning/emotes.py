"""Learn emote sentiment weights from the text of the messages they appear in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.text import extract_emotes
from chatterlake.operators.ridge import fit_ridge
from chatterlake.plans.scoring import ChatScorer
from chatterlake.plans.silver import IS_MESSAGE
from chatterlake.sources.scratch import materialize


def learn_emote_weights(
    silver_df: DataFrame,
    scorer: ChatScorer,
    min_messages: int = 5,
    penalty: float = 10.0,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return a ``learned_weight`` for each emote that appears in at least ``min_messages`` messages.

    Ridge regression predicts a message's text score as the sum of the weights of its distinct emotes. Messages
    with the same set of emotes are first aggregated into one example, leaving far fewer rows to iterate over.
    """
    emote_names = F.array_sort(F.array_distinct(F.array_remove(extract_emotes(), "")))
    emote_sets_df = materialize(
        scorer.score_text(silver_df.filter(f"{IS_MESSAGE} AND emotes <> ''"))
        .groupBy(emote_names.alias("names"))
        .agg(F.expr("count(*) AS repeats"), F.expr("sum(text_score) AS target"))
        .withColumn("example", F.monotonically_increasing_id())
    )
    examples_df = emote_sets_df.selectExpr(
        "example", "repeats", "target", "explode(names) AS feature"
    )
    frequent_df = (
        examples_df.groupBy("feature")
        .agg(F.expr("sum(repeats) AS messages"))
        .filter(f"messages >= {min_messages}")
    )
    weights_df = fit_ridge(
        examples_df.join(frequent_df, "feature", "left_semi"), penalty, tolerance
    )
    return frequent_df.join(weights_df, "feature").selectExpr(
        "feature AS emote", "messages", "weight AS learned_weight"
    )
