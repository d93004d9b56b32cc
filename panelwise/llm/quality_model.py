"""A supervised quality classifier based on subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings. Each document is
represented by its mean embedding, which a softmax layer maps to class probabilities.

Tasks run stochastic gradient descent (SGD) on shards of a labelled sample, and Spark averages
their weights after each epoch. Model size depends only on the hyperparameters, not on the data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.columns import iter_chunks, map_texts
from panelwise.llm.labelled import sample_labelled_docs
from panelwise.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    code_points,
    expand_ranges,
    hash_pairs,
    split_words,
)
from panelwise.sources.sinks import write_result

# Maximum character n-gram length (the minimum is 2), including the space padding around each word.
LONGEST_NGRAM = 4
# Limit the number of weights because the model is broadcast.
MAX_WEIGHTS = 2**24

_CLASSES = 2
_VECTORS = "vector bigint, weights array<float>"
# Approximate bytes of text per training task.
_SHARD_BYTES = 6 * 2**20
# Minimum SGD steps per shard and epoch. Small shards are repeated to reach it.
_MIN_STEPS = 4000


@dataclass(frozen=True)
class QualityModel:
    """A classifier whose ``weights`` hold one row per hash bucket, followed by one per class."""

    weights: np.ndarray

    @property
    def embeddings(self) -> np.ndarray:
        return self.weights[:-_CLASSES]

    def chances(self, mean_embeddings: np.ndarray) -> np.ndarray:
        """Return softmax class probabilities for a single mean embedding or a batch of them."""
        # Avoid matmul, whose floating-point rounding of a row would vary between batches.
        logits = (mean_embeddings[..., None, :] * self.weights[-_CLASSES:]).sum(axis=-1)
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, embedding each distinct word only once."""
        words = split_words(texts, NON_SPACE)
        word_ids, subword_buckets = _subword_buckets(words, len(self.embeddings))
        text_indices, bigram_buckets = _bigram_buckets(words, len(self.embeddings))

        def sum_features(values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(word_ids, values[subword_buckets])
            bigram_sums = np.bincount(text_indices, values[bigram_buckets], len(texts))
            return words.sum_by_text(word_sums[words.ids]) + bigram_sums

        sums = np.stack(
            [
                sum_features(np.ascontiguousarray(column))
                for column in self.embeddings.T
            ],
            axis=1,
        )
        feature_counts = sum_features(np.ones(len(self.embeddings), np.float32))
        return pa.array(
            self.chances(sums / np.maximum(feature_counts, 1)[:, None])[:, 1]
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, predicted from ``text`` alone.

    All rows are preserved and scored independently, without truncation. Null and empty texts
    score 0.5.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score = map_texts(
        lambda texts: QualityModel(broadcast_weights.value).score(texts), pa.float64()
    )
    return docs.withColumn("score", score)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 10_000,
    buckets: int = 2**17,
    dimensions: int = 8,
    epochs: int = 3,
    learning_rate: float = 1.0,
) -> QualityModel:
    """Train on at most ``max_rows`` untruncated documents from :func:`sample_labelled_docs`.

    The learning rate decays linearly to zero. Sampling, sharding and step order depend only on the
    ids, so training is deterministic. Without labelled rows, the model scores every text 0.5.
    """
    if buckets * dimensions > MAX_WEIGHTS:
        raise ValueError(f"A model may have at most {MAX_WEIGHTS} weights")
    weights = (
        np.random.default_rng(0).uniform(-1, 1, (buckets + _CLASSES, dimensions))
        / dimensions
    )
    weights[-_CLASSES:] = 0
    weights = weights.astype(np.float32)

    sample = sample_labelled_docs(docs, labels, label, max_rows)
    sample_bytes = sample.selectExpr("nvl(sum(octet_length(text)), 0)").first()[0]
    if not (num_shards := math.ceil(sample_bytes / _SHARD_BYTES)):
        return QualityModel(weights)
    sample = sample.repartitionById(num_shards, F.pmod("draw", num_shards).cast("int"))

    axes = [f"axis_{axis}" for axis in range(dimensions)]
    schema = ", ".join(["vector bigint", *(f"{axis} float" for axis in axes)])
    for epoch, rates in enumerate(pairwise(np.linspace(learning_rate, 0, epochs + 1))):
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
        deltas = sample.mapInArrow(
            partial(_train_shard, broadcast_weights, rates, epoch, axes), schema
        )
        vector_ids, *delta_sums = deltas.groupBy("vector").sum(*axes).toArrow().columns
        weights[vector_ids.to_numpy()] += np.stack(delta_sums, axis=1) / num_shards
        broadcast_weights.destroy()
    return QualityModel(weights)


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model as a Parquet table with one row per vector."""
    table = pa.table(
        {"vector": range(len(model.weights)), "weights": list(model.weights)}
    )
    write_result(spark.createDataFrame(table, _VECTORS), path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by :func:`save_quality_model`."""
    table = spark.read.schema(_VECTORS).parquet(path).toArrow().sort_by("vector")
    return QualityModel(
        pc.list_flatten(table["weights"]).to_numpy().reshape(len(table), -1)
    )


def _train_shard(
    start: Broadcast,
    rates: tuple[float, float],
    seed: int,
    axes: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one SGD epoch from the ``start`` weights and yield the deltas of the updated vectors."""
    if not (batches := list(batches)):
        return
    shard = pa.Table.from_batches(batches).sort_by("draw")
    model = QualityModel(start.value.copy())
    bags = list(
        _iter_feature_bags(shard["text"].combine_chunks(), len(model.embeddings))
    )
    targets = np.eye(_CLASSES, dtype=np.float32)[shard["label"].to_numpy()]
    embeddings = model.embeddings
    output_weights = model.weights[-_CLASSES:]

    order = np.random.default_rng(seed).permutation(max(len(bags), _MIN_STEPS)) % len(
        bags
    )
    for row, learning_rate in zip(
        order, np.linspace(*rates, len(order), dtype=np.float32), strict=True
    ):
        features, frequencies = bags[row]
        vectors = embeddings.take(features, axis=0)
        mean_embedding = frequencies @ vectors
        scaled_error = learning_rate * (targets[row] - model.chances(mean_embedding))
        embeddings[features] = vectors + np.outer(
            frequencies, scaled_error @ output_weights
        )
        output_weights += np.outer(scaled_error, mean_embedding)

    deltas = model.weights - start.value
    updated_ids = np.flatnonzero(deltas.any(axis=1))
    yield pa.record_batch(
        [updated_ids, *deltas[updated_ids].T], names=["vector", *axes]
    )


def _iter_feature_bags(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in iter_chunks(texts):
        words = split_words(chunk, NON_SPACE)
        word_ids, subword_buckets = _subword_buckets(words, buckets)
        subword_buckets = subword_buckets[np.argsort(word_ids)]
        offsets = np.append(0, np.cumsum(np.bincount(word_ids)))
        text_indices, bigram_buckets = _bigram_buckets(words, buckets)
        bigrams_by_text = np.split(
            bigram_buckets, text_indices.searchsorted(range(1, len(chunk)))
        )
        for (start, stop), text_bigrams in zip(
            pairwise(words.bounds), bigrams_by_text, strict=True
        ):
            ids = words.ids[start:stop]
            text_subwords = subword_buckets[
                expand_ranges(offsets[ids], offsets[ids + 1])[1]
            ]
            features, counts = np.unique_counts(np.append(text_subwords, text_bigrams))
            yield features, (counts / max(counts.sum(), 1)).astype(np.float32)


def _subword_buckets(
    words: TokenizedTexts, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned word ids and hash buckets for each distinct word and its character n-grams."""
    vocabulary = words.vocabulary.cast("string")
    char_codes, lengths = code_points(
        pc.binary_join_element_wise("", vocabulary, "", " ")
    )
    char_word_ids = np.repeat(np.arange(len(vocabulary)), lengths)
    word_ids = [np.arange(len(vocabulary))]
    hashes = [words.vocabulary_hashes]
    ngram_hashes = char_codes.astype(np.uint64)
    for offset in range(1, LONGEST_NGRAM):
        ngram_hashes = hash_pairs(ngram_hashes[:-1], char_codes[offset:])
        same_word = char_word_ids[:-offset] == char_word_ids[offset:]
        word_ids.append(char_word_ids[offset:][same_word])
        hashes.append(ngram_hashes[same_word])
    return np.concatenate(word_ids), _hash_to_bucket(np.concatenate(hashes), buckets)


def _bigram_buckets(
    words: TokenizedTexts, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's text index and hash bucket. All doubled words share one bucket."""
    hashes = words.vocabulary_hashes[words.ids]
    bigram_hashes = hash_pairs(hashes[:-1], hashes[1:]) * (hashes[:-1] != hashes[1:])
    same_text = words.owners[:-1] == words.owners[1:]
    return words.owners[1:][same_text], _hash_to_bucket(
        bigram_hashes[same_text], buckets
    )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).astype(np.int32)
