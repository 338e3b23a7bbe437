"""Document quality classifier: an additive model over document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from candlemill.llm.additive_model import AdditiveModel
from candlemill.llm.frames import bounded_sample
from candlemill.llm.tasks import with_computed_columns
from candlemill.llm.text_statistics import text_statistics

MIN_QUALITY_SCORE = 0.7


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1, joined on ``doc_id``) from the text.

    At most ``max_examples`` labels are sampled, and their features are collected to the driver.
    Labels that are null, not 0 or 1, or for a missing or blank text are ignored, and conflicting
    labels resolve to the minimum. With no labels, the model scores every text 0.5.
    """
    labels_by_doc = labels.filter(col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    sample = bounded_sample(
        labels_by_doc.agg(F.min("quality").cast("int").alias("label")), max_examples
    )
    labelled_df = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features_df = with_computed_columns(
        labelled_df, lambda: _compute_feature_column, "features array<double>"
    )
    examples = (
        features_df.drop("text")
        .distinct()
        .orderBy("doc_id", "features")
        .limit(max_examples)
    )

    table = examples.toArrow()
    empty_features = _extract_features(pa.array([], pa.string()))
    features = np.vstack([empty_features, *table["features"].to_numpy()])
    has_words = features.any(axis=1)
    return AdditiveModel.fit(features[has_words], table["label"].to_numpy()[has_words])


def with_quality_score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that ``text`` is of good quality.

    All rows are preserved, and each is scored on its own text only. Null and blank texts score 0.
    An existing ``score`` column is replaced.
    """

    def score_batch(rows: pa.StructArray) -> dict[str, object]:
        features = _extract_features(rows.field("text"))
        return {"score": model.probabilities(features) * features.any(axis=1)}

    return with_computed_columns(documents, lambda: score_batch, "score double")


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the documents that score at least ``min_score``, with their columns unchanged."""
    scored_df = with_quality_score(
        documents.select("text", struct("*").alias("row")), model
    )
    return scored_df.filter(col("score") >= min_score).select("row.*")


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _compute_feature_column(rows: pa.StructArray) -> dict[str, object]:
    return {"features": list(_extract_features(rows.field("text")))}
