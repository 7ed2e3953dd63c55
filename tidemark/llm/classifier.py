"""Scores document quality with boosted trees trained on document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.llm.batches import text_udf, to_utf8_bytes
from tidemark.llm.boosting import BoostingSettings, Forest, fit_forest
from tidemark.llm.frames import bounded_sample, text_or_empty
from tidemark.llm.text_statistics import PROFILE_FEATURES, profile_text

MAX_TRAINING_LABELS = 50_000


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_labels: int = MAX_TRAINING_LABELS,
    settings: BoostingSettings = BoostingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Fit a forest on at most `sample_labels` distinct (id, label) pairs, sampled by hash.

    Features are computed on the executors, so no text is collected to the driver for training.
    Labels other than 0 and 1, null ids and labels without a matching document are ignored. An id
    with both labels yields one example per label, and an id with several texts uses the one with
    the fewest words. With no training data, the forest scores every text 0.5.
    """
    label = col(label_column).cast("double").alias("label")
    valid_labels = labels.select(col(id_column).alias("id"), label)
    valid_labels = valid_labels.filter("id is not null and label in (0, 1)").distinct()
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    features_udf = text_udf(
        lambda batch: pa.array(list(_extract_features(batch))), pa.list_(pa.float64())
    )
    sample = (
        texts.join(bounded_sample(valid_labels, [], sample_labels), "id")
        .select("id", "label", features_udf("text").alias("profile"))
        .groupBy("id", "label")
        .agg(F.min("profile").alias("profile"))
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
    )
    features = (
        sample["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PROFILE_FEATURES))
    )
    return fit_forest(features, sample["label"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, forest: Forest, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, computed from the text alone without a shuffle.

    Null text is scored as an empty string, whose features are all 0. Duplicate rows get the same
    score, and empty input yields empty output.
    """
    score_udf = text_udf(
        lambda texts: pa.array(forest.probabilities(_extract_features(texts))),
        pa.float64(),
    )
    return docs.withColumn("score", score_udf(text_or_empty(text_column)))


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.array([profile_text(text) for text in to_utf8_bytes(texts)], np.float64)
