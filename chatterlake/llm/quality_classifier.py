"""Document quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.llm.documents import with_struct_fields
from chatterlake.llm.network import Network
from chatterlake.llm.texts import struct_array, batched_text_udf
from chatterlake.llm.word_vectors import POOLED_WIDTH, WordVectors
from chatterlake.sources import files

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only the text."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityClassifier":
        """Train word vectors on all ``docs`` and the network on the ``(doc_id, quality)`` rows in ``labels``.

        The network uses at most ``max_examples`` labeled documents, sampled by ID hash. Labels other than 0 and 1,
        labels with no matching document and IDs with conflicting labels are ignored. If fewer than two classes
        remain, all documents get the same score: the smoothed positive rate, or 0.5 with no labels.
        """
        vectors = WordVectors.learn(docs)
        return cls(
            vectors,
            Network.fit(*_collect_examples(docs, labels, vectors, max_examples)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by :meth:`save`. It reproduces the original scores exactly."""
        model_row = spark.read.parquet(files.escape_glob(path)).first()
        embeddings, mean, scale, *weights = np.load(BytesIO(model_row.arrays)).values()
        return cls(
            WordVectors(embeddings),
            Network(mean, scale, tuple(weights), model_row.temperature),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier (8 MB for any corpus) to a new directory so later crawls can be scored consistently."""
        buffer, network = BytesIO(), self.network
        np.savez(
            buffer, self.vectors.table, network.centre, network.scale, *network.weights
        )
        model_table = pa.table(
            {"arrays": [buffer.getvalue()], "temperature": [network.temperature]}
        )
        spark.createDataFrame(model_table).write.parquet(path)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that quality is 1, and ``predicted``, which is 1 when ``score >= 0.5``.

        Null and blank texts are pooled to a zero vector, which is scored like any other input.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = self.network.probabilities(self.vectors.pool(texts))
            return struct_array(
                score=scores, predicted=(scores >= 0.5).astype(np.int32)
            )

        return with_struct_fields(
            docs, batched_text_udf(predict_batch, "score double, predicted int")("text")
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving their columns unchanged."""
        score_udf = batched_text_udf(
            lambda texts: pa.array(
                self.network.probabilities(self.vectors.pool(texts))
            ),
            "double",
        )
        return docs.filter(score_udf("text") >= threshold)


def compute_calibration_curve(
    predictions: DataFrame, labels: DataFrame, bands: int = 10
) -> DataFrame:
    """Compare scores with held-out ``labels`` in ``bands`` equal-width bins, each with lower bound ``score_from``.

    Each bin reports its number of labeled ``documents``, correct predictions (``right``), ``mean_score`` and positive
    rate (``good_share``). The last two match when scores are calibrated. Labels are filtered as in training, and bins
    with no labeled documents are omitted.
    """
    return (
        predictions.select("doc_id", "score", "predicted")
        .join(_filter_consistent_labels(labels), "doc_id")
        .groupBy(
            F.expr(
                f"least(floor(score * {bands}), {bands - 1}) / {bands} AS score_from"
            )
        )
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(predicted = label) AS right"),
            F.expr("avg(score) AS mean_score"),
            F.expr("avg(label) AS good_share"),
        )
    )


def _filter_consistent_labels(labels: DataFrame) -> DataFrame:
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("avg(quality) AS label"))
    )
    return mean_labels.filter("label IN (0, 1)")


def _collect_examples(
    docs: DataFrame, labels: DataFrame, vectors: WordVectors, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect pooled vectors and labels for at most ``limit`` IDs, in an order independent of partitioning."""
    valid_labels = _filter_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )

    def pool_batch(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * POOLED_WIDTH, vectors.pool(texts).ravel()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(
            "doc_id",
            "label",
            batched_text_udf(pool_batch, "array<float>")("text").alias("pooled"),
        )
        # Deduplicate by ID so the number of collected rows stays within the limit.
        .groupBy("doc_id", "label")
        .agg(F.expr("min(pooled) AS pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_WIDTH)
    )
    return features, examples["label"].to_numpy()
