"""Windowed aggregations over record arrival time.

Clock skew between shards is unbounded, so there is no watermark and windows never close.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.clock import time_bucket
from chatterlake.functions.exact import mean_from_total, score_total
from chatterlake.plans.parsing import chat_records
from chatterlake.plans.scoring import ChatScorer
from chatterlake.plans.sketches import user_sketch
from chatterlake.streaming.job import PartialAggregates

WINDOW_SECONDS = 300
SLIDE_SECONDS = 15
SLOT_SECONDS = 900

_ARRIVAL_SECOND_EXPR = "floor(unix_micros(arrived_at) / 1e6)"


class SlidingRates(PartialAggregates):
    """Compute message rate and average sentiment per channel over five-minute windows that slide every 15 seconds.

    Each record is aggregated once into its 15-second pane, rather than into all twenty windows that contain it.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: ChatScorer):
        super().__init__(
            spark,
            folder,
            {
                "channel": "string",
                "pane": "bigint",
                "messages": "bigint",
                "mood": "bigint",
            },
        )
        self._scorer = scorer

    def prepare(self, records: DataFrame) -> DataFrame:
        pane = time_bucket(_ARRIVAL_SECOND_EXPR, SLIDE_SECONDS).alias("pane")
        return chat_records(records).select("channel", pane, "text", "emotes")

    def condense(self, batch: DataFrame) -> DataFrame:
        return (
            self._scorer.score(batch)
            .groupBy(time_bucket("pane", SLOT_SECONDS).alias("slot"), "channel", "pane")
            .agg(
                F.expr("count(*) AS messages"),
                score_total("sentiment_score").alias("mood"),
            )
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        by_pane = partials.groupBy("slot", "channel", "pane")
        return by_pane.agg(
            F.expr("sum(messages) AS messages"), F.expr("sum(mood) AS mood")
        )

    def result(self, since: int | None = None) -> DataFrame:
        """Return all windows, or only those starting at or after ``since``, in which case older slots are pruned."""
        window_start_expr = f"explode(sequence(pane - {WINDOW_SECONDS - SLIDE_SECONDS}, pane, {SLIDE_SECONDS}))"
        windows = (
            self.parts.read(
                None if since is None else self.parts.slots_from(since - SLOT_SECONDS)
            )
            .selectExpr("*", f"{window_start_expr} AS window_start")
            .groupBy("channel", "window_start")
            .agg(
                F.expr("sum(messages) AS messages"),
                F.expr(f"sum(messages) / {WINDOW_SECONDS} AS rate"),
                mean_from_total("sum(mood)", "sum(messages)").alias("avg_sentiment"),
            )
        )
        return windows if since is None else windows.filter(f"window_start >= {since}")


class ApproxChatters(PartialAggregates):
    """Estimate distinct chatters per channel and five-minute window, using HyperLogLog sketches to bound memory.

    Rows with a null channel hold the estimate across all channels.
    """

    _KEY = ("slot", "window_start", "channel")

    def __init__(self, spark: SparkSession, folder: str):
        schema = {
            "window_start": "bigint",
            "channel": "string",
            "records": "bigint",
            "sketch": "binary",
        }
        super().__init__(spark, folder, schema)

    def prepare(self, records: DataFrame) -> DataFrame:
        time_columns = {
            "window_start": time_bucket(_ARRIVAL_SECOND_EXPR, WINDOW_SECONDS),
            "slot": time_bucket(_ARRIVAL_SECOND_EXPR, SLOT_SECONDS),
        }
        chat = (
            chat_records(records)
            .filter("user_id IS NOT NULL")
            .withColumns(time_columns)
        )
        return chat.selectExpr(
            *time_columns, "user_id", "explode(array(channel, NULL)) AS channel"
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(*self._KEY).agg(
            F.expr("count(*) AS records"), user_sketch("user_id").alias("sketch")
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        by_window = partials.groupBy(*self._KEY)
        return by_window.agg(
            F.expr("sum(records) AS records"), F.expr("hll_union_agg(sketch) AS sketch")
        )

    def result(self) -> DataFrame:
        return self.parts.current().selectExpr(
            "* EXCEPT (slot, sketch)", "hll_sketch_estimate(sketch) AS chatters"
        )
