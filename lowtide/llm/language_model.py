"""Score texts with a hidden Markov language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. The model emits *symbols*: the most
frequent tokens get dedicated symbols, and the rest are hashed into classes by suffix. Within a class,
probability is proportional to smoothed count, so every word in the corpus still has its own probability.

The vocabulary grows with the corpus, so it stays in a table. Only a bounded head of the most frequent words
is sent to the tasks; the long tail is looked up with a join. Texts are scanned twice, after which the
Baum-Welch iterations run on an encoding of two bytes per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from lowtide.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_texts,
    split_batches,
    chunk_ranges,
    sum_over_partitions,
)
from lowtide.llm.documents import DOC_ID, TEXT, clean_text
from lowtide.llm.hmm import HiddenMarkovModel
from lowtide.llm.words import (
    WordSpans,
    to_list_array,
    counts_to_bounds,
    flatten_bytes,
    hash_spans,
    segment_sums,
)
from lowtide.runtime.session import register_pickle_by_value
from lowtide.runtime.workspace import ScratchDirectory, checkpointed

register_pickle_by_value(__name__)

SMOOTHING = 0.1

# The end token is the empty string, so it cannot collide with a word. It is always symbol 0.
_END_TOKEN = ""
_SUFFIX_BYTES = 3
_MAX_HEAD_WORD_BYTES = 64
_TOKENS_PER_BATCH = 400_000


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training settings.

    Attributes:
        states: Number of hidden states. A single state gives the smoothed unigram model.
        iterations: Number of Baum-Welch iterations, each over all training texts.
        own_symbols: Maximum number of frequent words that get a dedicated symbol.
        classes: Number of suffix class symbols shared by all other words.
        head_words: Maximum number of words that tasks can look up without a join. Does not affect results.
        seed: Random seed for the initial emission probabilities.
    """

    states: int = 8
    iterations: int = 4
    own_symbols: int = 20_000
    classes: int = 4_096
    head_words: int = 200_000
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.symbols > 1 << 16
            or self.head_words < self.own_symbols
            or min(self.states, self.classes) < 1
        ):
            raise ValueError(
                "Use at most 65,536 symbols, a head that holds all own symbols, a state and a class."
            )

    @property
    def symbols(self) -> int:
        """Total number of symbols: the end token, the classes and the frequent words, in that order."""
        return 1 + self.classes + self.own_symbols


def score_language(
    docs: DataFrame,
    held_out: Column | None = None,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities of the whole text: ``base_score`` from an additively smoothed unigram model, and
    ``score`` from the hidden Markov model, which treats out-of-vocabulary words as one extra word per class.

    Null text is treated as empty and yields only the end token. Null ids and duplicate rows get no special
    handling, rows with a null ``held_out`` are used for training, and other columns are ignored. If there are
    no training rows, every token is unknown and ``base_score`` is 0.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(DOC_ID, is_held_out.alias("held_out"), clean_text().alias(TEXT))
    with ScratchDirectory(docs.sparkSession) as scratch:
        vocabulary = scratch.table(
            _build_vocabulary(texts.filter("NOT held_out"), config)
        )
        head = _VocabularyHead.of(vocabulary, config)
        schema = "symbols binary, n_tokens bigint, n_known bigint, log_counts double, rare array<string>"
        encoded = map_texts(
            texts, [DOC_ID, "held_out"], head.encode, schema, BATCH_BYTES
        )
        encoded = scratch.table(
            encoded.withColumn("row", monotonically_increasing_id())
        )

        model = HiddenMarkovModel.initial(head.masses, config.states, config.seed)
        train_sequences = encoded.filter("NOT held_out").select("symbols")
        for _ in range(config.iterations):
            counts = sum_over_partitions(
                train_sequences, partial(_expected_counts, model), model.counts_shape
            )
            model = HiddenMarkovModel.from_counts(counts, head.masses)
        return checkpointed(_compute_scores(encoded, vocabulary, head, model))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = WordSpans(pc.ascii_lower(texts))
    return words.strings(end_marks=True), counts_to_bounds(words.counts + 1)


def _class_symbols(tokens: pa.Array, num_classes: int) -> np.ndarray:
    data, bounds = flatten_bytes(tokens)
    starts, ends = bounds[:-1], bounds[1:]
    suffix_hashes = hash_spans(data, np.maximum(starts, ends - _SUFFIX_BYTES), ends)
    return np.where(ends > starts, 1 + suffix_hashes % num_classes, 0).astype(np.int32)


def _build_vocabulary(texts: DataFrame, config: LanguageModelConfig) -> DataFrame:
    """Return each distinct ``token`` with its ``class_symbol`` and count ``n``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            tokens, counts = pc.value_counts(_tokenize(batch[TEXT])[0]).flatten()
            columns = [tokens, _class_symbols(tokens, config.classes), counts]
            yield pa.RecordBatch.from_arrays(columns, ["token", "class_symbol", "n"])

    partial_counts = texts.select(TEXT).mapInArrow(
        count_tokens, "token string, class_symbol int, n bigint"
    )
    return partial_counts.groupBy("token", "class_symbol").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class _VocabularyHead:
    """The most frequent tokens with their counts and symbols, and totals over the whole vocabulary."""

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    classes: int
    masses: np.ndarray
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def of(cls, vocabulary: DataFrame, config: LanguageModelConfig) -> _VocabularyHead:
        totals, distinct_counts = np.zeros((2, config.symbols), np.int64)
        for symbol, total, num_words in (
            vocabulary.groupBy("class_symbol").agg(F.sum("n"), count("*")).collect()
        ):
            totals[symbol], distinct_counts[symbol] = total, num_words

        short_words = vocabulary.filter(
            octet_length("token").between(1, _MAX_HEAD_WORD_BYTES)
        )
        head_threshold, dedicated_threshold = _find_count_thresholds(
            short_words, [config.head_words, config.own_symbols]
        )
        top_words = (
            short_words.filter(col("n") > head_threshold)
            .toArrow()
            .sort_by([("n", "descending"), ("token", "ascending")])
        )
        counts = top_words["n"].to_numpy()
        symbols = top_words["class_symbol"].to_numpy().copy()

        # A symbol's mass is the sum of its words' smoothed counts. Each class also includes one out-of-vocabulary word.
        masses = totals + SMOOTHING * distinct_counts
        masses[0] = totals[0] + SMOOTHING
        masses[1 : 1 + config.classes] += SMOOTHING
        dedicated_masses = counts[counts > dedicated_threshold] + SMOOTHING
        masses -= np.bincount(
            symbols[: len(dedicated_masses)], dedicated_masses, len(masses)
        )
        masses = np.concatenate([masses[: 1 + config.classes], dedicated_masses])
        symbols[: len(dedicated_masses)] = (
            1 + config.classes + np.arange(len(dedicated_masses))
        )
        return cls(
            pa.array([_END_TOKEN, *top_words["token"].to_pylist()]),
            np.concatenate([totals[:1], counts]),
            np.concatenate([[0], symbols]).astype("<u2"),
            config.classes,
            masses,
            int(totals.sum()),
            int(distinct_counts.sum()),
        )

    def encode(self, texts: pa.Array) -> Columns:
        """Return each text's symbols, token count, known count and log-count sum for head tokens, and rare tokens."""
        tokens, bounds = _tokenize(texts)
        head_indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        is_rare = head_indices == len(self.tokens)
        rare_tokens = tokens.filter(is_rare)
        symbols = self.symbols.take(head_indices, mode="clip")
        symbols[is_rare] = _class_symbols(rare_tokens, self.classes)
        return (
            [sequence.tobytes() for sequence in np.split(symbols, bounds[1:-1])],
            np.diff(bounds),
            segment_sums(np.append(self.counts > 0, False).take(head_indices), bounds),
            segment_sums(
                np.append(np.log10(self.counts + SMOOTHING), 0).take(head_indices),
                bounds,
            ),
            to_list_array(rare_tokens, counts_to_bounds(segment_sums(is_rare, bounds))),
        )


def _find_count_thresholds(vocabulary: DataFrame, sizes: list[int]) -> list[int]:
    """For each size, return the lowest count exceeded by at most that many words. Only distinct counts are sorted."""
    histogram = (
        vocabulary.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max(sizes) + 1)
        .toArrow()
    )
    thresholds = np.append(histogram["n"].to_numpy(), 0)
    return thresholds[
        np.searchsorted(np.cumsum(histogram["count"].to_numpy()), sizes, "right")
    ].tolist()


def _batch_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batch rows by sequence length so they share time steps, yielding the rows, flat symbols and bounds."""
    for batch in batches:
        lengths = pc.binary_length(batch["symbols"]).to_numpy() // 2
        order = np.argsort(-lengths, kind="stable")
        for start, end in chunk_ranges(lengths[order], _TOKENS_PER_BATCH):
            rows = batch.take(order[start:end])
            data, bounds = flatten_bytes(rows["symbols"])
            yield rows.drop_columns(["symbols"]), data.view("<u2"), bounds // 2


def _expected_counts(
    model: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    counts = (
        model.expected_counts(symbols, bounds)
        for _, symbols, bounds in _batch_sequences(batches)
    )
    return sum(counts, np.zeros(model.counts_shape))


def _compute_scores(
    encoded: DataFrame,
    vocabulary: DataFrame,
    head: _VocabularyHead,
    model: HiddenMarkovModel,
) -> DataFrame:
    """Compute both scores as the sum of log smoothed token counts plus each model's log probability per unit count."""
    per_count_model = replace(model, emission=model.emission / head.masses[:, None])

    def add_log_likelihoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, symbols, bounds in _batch_sequences(batches):
            yield rows.append_column(
                "log_per_count",
                pa.array(per_count_model.log10_likelihoods(symbols, bounds)),
            )

    partial_scores = encoded.drop("rare")
    partial_scores = partial_scores.mapInArrow(
        add_log_likelihoods,
        partial_scores.drop("symbols").withColumn("log_per_count", lit(0.0)).schema,
    )
    rare_counts = encoded.select("row", explode("rare").alias("token")).join(
        vocabulary, "token", "left"
    )
    rare_stats = rare_counts.groupBy("row").agg(
        count("n").alias("rare_known"),
        F.sum(log10(coalesce("n", lit(0)) + SMOOTHING)).alias("rare_logs"),
    )
    log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
    log_total = math.log10(head.train_tokens + SMOOTHING * (head.distinct_tokens + 1))
    return partial_scores.join(rare_stats, "row", "left").select(
        DOC_ID,
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(head.train_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_per_count")).alias("score"),
    )
