"""Document quality scoring with pooled word vectors and a small calibrated neural network.

Word vectors are computed from the full corpus. Only the network is trained on a bounded sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by

from txscore.llm.network import Network, TrainingConfig, fit_calibrated
from txscore.llm.tasks import bounded_sample, iter_text_batches, select_utf8_texts
from txscore.llm.word_vectors import RandomIndexingConfig, pool, compute_word_vectors


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model consisting of a fixed-size broadcast word vector table and a network."""

    vectors: Broadcast
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given only the full text.

        Produces one row per input row, without a shuffle. Null text is scored as empty text.
        """

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, texts in iter_text_batches(batches):
                pooled = np.array([pool(text, self.vectors.value) for text in texts])
                yield pa.record_batch(
                    {"doc_id": ids, "score": self.network.probabilities(pooled)}
                )

        return select_utf8_texts(docs).mapInArrow(predict, "doc_id long, score double")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    indexing: RandomIndexingConfig = RandomIndexingConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Compute word vectors from all of ``docs`` and train the network on the labelled documents.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels
    for an id resolve to 0, and duplicate rows count once. With no labels every score is 0.5; with a
    single class it is the smoothed class prior. The model does not depend on partitioning.

    Args:
        labels: ``doc_id`` and ``label`` for the rows eligible for training.
        max_examples: maximum number of labelled documents to train the network on. They are sampled
            by a hash of their id, and take about half a kilobyte each after pooling.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(compute_word_vectors(docs, indexing))
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample_table = bounded_sample(valid_labels, max_examples, "doc_id").toArrow()

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_text_batches(batches):
            pooled = [pool(text, vectors.value).tobytes() for text in texts]
            digests = pa.array(map(zlib.crc32, texts), pa.int64())
            yield pa.record_batch({"doc_id": ids, "digest": digests, "pooled": pooled})

    sample_df = broadcast(spark.createDataFrame(sample_table))
    examples = (
        select_utf8_texts(docs)
        .join(sample_df, "doc_id", "semi")
        .mapInArrow(extract_features, "doc_id long, digest long, pooled binary")
        .groupBy("doc_id")
        .agg(
            F.min("digest").alias("digest"), min_by("pooled", "digest").alias("pooled")
        )
        .join(sample_df, "doc_id")
        .toArrow()
        .sort_by(
            [("digest", "ascending"), ("label", "ascending"), ("pooled", "ascending")]
        )
    )
    n_features = len(pool(b"", vectors.value))
    features = np.frombuffer(b"".join(examples["pooled"].to_pylist())).reshape(
        -1, n_features
    )
    targets = examples["label"].to_numpy()
    groups = examples["digest"].to_numpy()
    return QualityClassifier(
        vectors, fit_calibrated(features, targets, groups, training)
    )
