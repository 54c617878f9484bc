import numpy as np
import pyarrow as pa
import pytest

from chatterlake.llm.network import Network, fit_temperature
from chatterlake.llm.quality_classifier import (
    QualityClassifier,
    compute_calibration_curve,
)
from chatterlake.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, create_df, collect_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    words = generate_prose(seed, 80).split()
    return ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 80][
        seed % 3
    ]


ROWS = [
    (
        doc_id,
        generate_prose(doc_id, 80) if doc_id % 4 else generate_corrupted_text(doc_id),
    )
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    edge_case_labels = [
        (None, 1),
        (201, None),
        (202, 7),
        (203, 0),
        (203, 1),
        (5000, 0),
        (1, 1),
    ]
    return QualityClassifier.fit(
        documents(spark, ROWS + EDGE_CASE_ROWS, "label"),
        create_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )


def test_classifies_held_out_documents_accurately(spark, classifier):
    scored_rows = classifier.score(documents(spark, ROWS[200:])).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 4 > 0) for row in scored_rows]) >= 0.98
    )
    filtered_df = classifier.keep_good(documents(spark, ROWS[200:], "score"))
    assert set(collect_tuples(filtered_df)) == {
        (row.doc_id, row.text, "mine") for row in scored_rows if row.predicted
    }


def test_scores_edge_case_rows_and_preserves_columns(spark, classifier):
    rows = [*EDGE_CASE_ROWS, (1, generate_prose(1, 100_000))]
    scored_df = classifier.score(documents(spark, rows, "SCORE", "a.b"))
    assert scored_df.columns == ["doc_id", "text", "a.b", "score", "predicted"]
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


def test_save_and_load_preserves_scores(spark, classifier, tmp_path):
    classifier.save(spark, f"{tmp_path}/model[1]")
    loaded_classifier = QualityClassifier.load(spark, f"{tmp_path}/model[1]")
    docs_df = documents(spark, ROWS[:20] + EDGE_CASE_ROWS)
    assert set(collect_tuples(loaded_classifier.score(docs_df))) == set(
        collect_tuples(classifier.score(docs_df))
    )


def test_calibration_curve_compares_scores_with_labels_per_bin(spark):
    rows = [
        (1, 0.0, 0),
        (2, 0.5, 1),
        (3, 1.0, 1),
        (4, 0.9, 1),
        (5, 0.9, 1),
        (None, 0.1, 0),
    ]
    scored_df = create_df(
        spark, "doc_id bigint, score double, predicted int", rows
    ).selectExpr("*", "'mine' AS label")
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(1, 0), (2, 0), (3, 1), (3, 1), (4, 0), (4, 1), (None, 1)]
    )
    assert_same_rows(
        compute_calibration_curve(scored_df, labels_df, bands=2),
        [(0.0, 1, 1, 0.0, 0.0), (0.5, 2, 1, 0.75, 0.5)],
    )
    assert (
        collect_tuples(
            compute_calibration_curve(scored_df, create_df(spark, LABEL_SCHEMA, []))
        )
        == []
    )


def test_end_of_long_text_affects_prediction(classifier):
    prefix = generate_prose(1, 40_000)
    embeddings = classifier.vectors.pool(
        pa.array([prefix, f"{prefix} {generate_corrupted_text(0) * 3000}"])
    )
    assert list(classifier.network.probabilities(embeddings) >= 0.5) == [True, False]


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        list(
            enumerate(
                ["we feed cats at noon", "we feed dogs at noon", "buy now cheap pills"]
            )
        ),
    )
    vectors = WordVectors.learn(docs_df)
    cats, dogs, cheap = vectors.pool(pa.array(["cats", "dogs", "cheap"]))[
        :, :DIMENSIONS
    ]
    assert cats @ dogs == pytest.approx(1) and cats @ cheap < 0.5
    assert np.array_equal(vectors.table, WordVectors.learn(docs_df.coalesce(1)).table)


def test_max_examples_limits_training_set_size(spark):
    docs_df = documents(spark, ROWS[:50] * 2)
    labels_df = create_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(50)])
    scores_df = (
        QualityClassifier.fit(docs_df, labels_df, max_examples=8)
        .score(docs_df)
        .select("score")
        .distinct()
    )
    assert collect_tuples(scores_df) == [(pytest.approx(9 / 10),)]


def test_classifier_fit_on_empty_data_predicts_positive(spark):
    untrained_classifier = QualityClassifier.fit(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_tuples(untrained_classifier.score(documents(spark, []))) == []
    assert collect_tuples(
        untrained_classifier.score(documents(spark, [(1, "any")]))
    ) == [(1, "any", 0.5, 1)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(2).normal(size=(2000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = Network.fit(features[:1000], labels[:1000])
    assert (
        np.mean((network.probabilities(features[1000:]) >= 0.5) == labels[1000:]) > 0.9
    )
