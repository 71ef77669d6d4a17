"""A fastText-style supervised classifier on subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words and their character n-grams are hashed into an embedding table. A document's embeddings are
mean-pooled, and a softmax layer produces class probabilities. In each epoch, every training shard runs
stochastic gradient descent (SGD) from the same parameters, and Spark averages the updates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from lowtide.llm.batches import Columns, map_texts, split_batches, sum_over_partitions
from lowtide.llm.documents import DOC_ID, TEXT, sample_labelled_documents
from lowtide.llm.words import (
    WordSpans,
    to_list_array,
    counts_to_bounds,
    parent_indices,
    segment_sums,
)
from lowtide.runtime.session import register_pickle_by_value
from lowtide.runtime.workspace import TemporaryCheckpoint

register_pickle_by_value(__name__)

_NUM_CLASSES = 2
# A word that repeats the previous word maps to this bucket, since mean pooling ignores word order.
_REPEAT_MARKER = 0
# Number of zero vectors included in every mean, to prevent overconfident predictions on short texts.
_PADDING = 100
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class ClassifierConfig:
    """Model and training hyperparameters.

    Attributes:
        bucket_bits: The embedding table has ``2 ** bucket_bits`` rows.
        dimensions: Embedding dimension.
        min_gram: Minimum character n-gram length, counting the two word boundaries as characters.
        max_gram: Maximum character n-gram length.
        max_training_rows: Maximum number of labelled training documents, sampled by hash and never truncated.
        shard_rows: Documents per training task.
        epochs: Number of rounds of model averaging across shards.
        min_steps: Minimum gradient steps per shard and epoch; small shards get multiple passes.
        learning_rate: Initial learning rate, decayed linearly over the epochs.
        seed: Random seed for weight initialization.
    """

    bucket_bits: int = 17
    dimensions: int = 8
    min_gram: int = 2
    max_gram: int = 4
    max_training_rows: int = 20_000
    shard_rows: int = 2_500
    epochs: int = 4
    min_steps: int = 1_000
    learning_rate: float = 0.1
    seed: int = 1

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashed feature buckets with per-text bounds, first for words and then for each n-gram length."""
        words = WordSpans(texts)
        hashes = words.hashes()
        is_new = np.diff(hashes, prepend=~hashes[:1]) != 0
        is_new[words.bounds[:-1][words.counts > 0]] = True
        yield np.where(is_new, hashes >> 64 - self.bucket_bits, _REPEAT_MARKER).astype(
            np.uint32
        ), words.bounds

        normalized_texts = pc.binary_join(
            to_list_array(
                words.strings().filter(is_new),
                counts_to_bounds(segment_sums(is_new, words.bounds)),
            ),
            " ",
        )
        padded_texts = [f" {text} " for text in normalized_texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        text_bounds = np.cumsum([0, *map(len, padded_texts)])
        is_word_char = code_points != ord(" ")
        hashes = code_points * _HASH_MULTIPLIER
        within_word = is_word_char
        for length in range(1, self.max_gram + 1):
            if length >= self.min_gram:
                buckets = hashes[within_word] >> 32 - self.bucket_bits
                num_skipped = np.searchsorted(np.flatnonzero(~within_word), text_bounds)
                yield buckets, np.minimum(text_bounds - num_skipped, len(buckets))
            hashes = (hashes[:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
            if length == 1:
                within_word = is_word_char[:-1] | is_word_char[1:]
            else:
                within_word = within_word[:-1] & is_word_char[length - 1 : -1]

    def bags(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of features as its distinct buckets and their mean-pooling weights."""
        keys = [
            parent_indices(np.diff(bounds)) << self.bucket_bits | buckets
            for buckets, bounds in self.features(texts)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        split_idx = np.searchsorted(keys, np.arange(1, len(texts)) << self.bucket_bits)
        per_text = zip(
            np.split(keys % (1 << self.bucket_bits), split_idx),
            np.split(counts.astype(np.float32), split_idx),
        )
        return [
            (buckets, bucket_counts / (bucket_counts.sum() + _PADDING))
            for buckets, bucket_counts in per_text
        ]


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: one embedding per bucket, plus output weights and a bias for each class."""

    config: ClassifierConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: ClassifierConfig = ClassifierConfig(),
) -> QualityClassifier:
    """Train a classifier to predict the 0/1 column ``label_col`` of ``labels`` from the ``docs`` texts, joined on id.

    Rows without an id or a valid label are ignored. If there are no labelled rows, every score is 0.5.
    """
    shape = (
        (1 << config.bucket_bits) + _NUM_CLASSES + 1,
        max(config.dimensions, _NUM_CLASSES),
    )
    parameters = np.zeros(shape, np.float32)
    output_weights = _unpack_parameters(config, parameters).output
    output_weights[:] = np.random.default_rng(config.seed).normal(
        0, shape[1] ** -0.5, output_weights.shape
    )

    sample = sample_labelled_documents(
        docs, labels, label_col, config.max_training_rows
    )
    if num_rows := sample.count():
        num_shards = math.ceil(num_rows / config.shard_rows)
        shuffle_key = xxhash64(lit(config.seed), DOC_ID, TEXT)
        sharded = sample.repartitionById(
            num_shards, pmod(shuffle_key, lit(num_shards)).cast("int")
        ).sortWithinPartitions(shuffle_key)
        repeats = math.ceil(config.min_steps * num_shards / num_rows)
        with TemporaryCheckpoint(sharded) as training_data:
            for epoch in range(config.epochs):
                learning_rate = config.learning_rate * (1 - epoch / config.epochs)
                update_sum = sum_over_partitions(
                    training_data,
                    partial(_run_local_sgd, config, parameters, learning_rate, repeats),
                    shape,
                )
                parameters = (parameters + update_sum / num_shards).astype(np.float32)
    return _unpack_parameters(config, parameters)


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1 given its full text.

    A null or wordless text is scored by the biases alone. Identical texts get identical scores. Duplicate
    rows and rows with a null id are scored like any other, and other columns are ignored.
    """
    # A two-class softmax needs only the difference of the logits, which is linear in the embeddings.
    bucket_log_odds = model.embeddings.astype(float) @ (
        model.output[1] - model.output[0]
    )
    config = model.config
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> Columns:
        total, count = np.zeros((2, len(texts)))
        for buckets, bounds in config.features(texts):
            total += segment_sums(bucket_log_odds.take(buckets), bounds)
            count += np.diff(bounds)
        return [np.exp(-np.logaddexp(0, -(total / (count + _PADDING) + bias)))]

    return map_texts(docs, [DOC_ID], score_batch, "score double")


def _unpack_parameters(
    config: ClassifierConfig, parameters: np.ndarray
) -> QualityClassifier:
    """Return a model whose arrays are views into the single parameter matrix used for averaging."""
    num_buckets = 1 << config.bucket_bits
    return QualityClassifier(
        config,
        parameters[:num_buckets],
        parameters[num_buckets:-1],
        parameters[-1, :_NUM_CLASSES],
    )


def _run_local_sgd(
    config: ClassifierConfig,
    start: np.ndarray,
    rate: float,
    repeats: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Run SGD on one shard, taking ``repeats`` steps per document, and return the parameter delta from ``start``."""
    parameters = start.copy()
    model = _unpack_parameters(config, parameters)
    for batch in split_batches(batches):
        for (buckets, weights), label in repeats * list(
            zip(config.bags(batch[TEXT]), batch["label"].to_pylist())
        ):
            _sgd_step(model, buckets, weights, label, rate)
    return parameters - start


def _sgd_step(
    model: QualityClassifier,
    buckets: np.ndarray,
    weights: np.ndarray,
    label: int,
    rate: float,
) -> None:
    embeddings = model.embeddings.take(buckets, axis=0)
    hidden = weights @ embeddings
    logits = model.output @ hidden + model.bias
    error = np.exp(logits - np.logaddexp.reduce(logits))
    error[label] -= 1
    if len(buckets):
        # Scale the update so the pooled embedding moves by the same amount regardless of the feature count.
        model.embeddings[buckets] = embeddings - np.outer(
            weights * (rate / (weights @ weights)), error @ model.output
        )
    model.output[:] -= rate * np.outer(error, hidden)
    model.bias[:] -= rate * error
