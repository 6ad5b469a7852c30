"""Scores document quality with an additive model trained on labelled examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.batches import matrix_to_lists, to_matrix
from tastemill.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from tastemill.llm.columns import utf8
from tastemill.llm.samples import sample_by_hash
from tastemill.llm.text_features import FEATURES, extract_text_features
from tastemill.llm.texts import slice_bounds

MAX_EXAMPLES = 50_000


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from the full ``text``, joining on ``doc_id``.

    Uses at most ``max_examples`` labelled documents, sampled by id hash; only their feature rows are
    collected to the driver. Null or invalid labels are ignored, and a document with conflicting labels counts
    half for each class. Duplicate rows count once. With no training examples, every score is 0.5.
    """

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(_extract_features(texts))

    valid_labels = (
        labels.filter("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .distinct()
    )
    sampled_labels = F.broadcast(sample_by_hash(valid_labels, max_examples, "doc_id"))
    examples = (
        documents.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", featurize(utf8()))
    )
    table = examples.distinct().orderBy(*examples.columns).limit(max_examples).toArrow()
    return fit_additive_model(
        to_matrix(table["text"], len(FEATURES)), table["quality"].to_numpy(), boosting
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, result: str = "score"
) -> DataFrame:
    """Add a ``result`` column with the probability that the full ``text`` is high quality, without a shuffle.

    Null text is scored as an empty string. No other column is read, so ids may be null or duplicated.
    Other columns are preserved, but an existing ``result`` column is overwritten.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_extract_features(texts)))

    return documents.withColumn(result, predict_probability(utf8()))


def _extract_features(texts: pa.Array) -> np.ndarray:
    feature_batches = (
        extract_text_features(texts[batch_slice].to_pylist())
        for batch_slice in slice_bounds(texts)
    )
    return np.vstack([np.empty((0, len(FEATURES))), *feature_batches])
