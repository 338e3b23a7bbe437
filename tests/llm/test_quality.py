"""Test the quality classifier against hand-computed text statistics and held-out data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from candlemill.llm.additive_model import AdditiveModel
from candlemill.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    with_quality_score,
)
from candlemill.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def sample_text(seed):
    """Return clean prose for even seeds and deliberately corrupted prose for odd seeds."""
    text = generate_prose(seed, 30 + 7 * seed % 300)
    corrupted_texts = [text.upper(), text.replace(" ", " | "), f"{text[:9]} " * 40]
    return corrupted_texts[seed % 3] if seed % 2 else text


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, 1 - seed % 2) for seed in range(120)]
    labels += [labels[0], (1, 1), (2, None), (None, 1), (4, 7), (9999, 0)]
    documents_df = make_documents_df(spark, map(sample_text, range(120)))
    return fit_quality_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=100
    )


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array([None, "Go go go, 42 ##\nok.\nok.", ""]))
    expected = {
        "word_length": 17 / 7,
        "upper_share": 1 / 17,
        "digit_share": 2 / 17,
        "symbol_share": 2 / 17,
        "letterless_words": 2 / 7,
        "top_word_repeats": 1 / 7,
        "stutter": 1 / 7,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] or values[2] for values in actual.values())


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(num_pairs):
        fitted_model = AdditiveModel.fit(features[:3000], labels[:3000], num_pairs)
        return (
            (fitted_model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        ).mean()

    assert compute_accuracy(0) < 0.6
    assert compute_accuracy(1) > 0.85


def test_drops_only_low_quality_documents_from_unseen_data(spark, model):
    colliding_columns = {name: lit("mine") for name in ("score", "row")}
    documents_df = make_documents_df(
        spark, map(sample_text, range(600, 800))
    ).withColumns(colliding_columns)
    filtered_df = drop_low_quality(documents_df, model)
    assert collect_sorted(filtered_df) == collect_sorted(
        documents_df.filter("doc_id % 2 = 0")
    )


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_prose(0, 400_000)]
    )
    scores = [
        row["score"]
        for row in collect_sorted(
            with_quality_score(documents_df.union(documents_df), model)
        )
    ]
    assert scores[::2] == scores[1::2]
    assert scores[:6] == [0] * 6
    assert all(0 < score < 1 for score in scores[6:])


def test_empty_tables(spark):
    empty_model = fit_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        with_quality_score(make_documents_df(spark, ["some words"]), empty_model)
        .first()
        .score
        == 0.5
    )
    assert with_quality_score(make_documents_df(spark, []), empty_model).collect() == []
