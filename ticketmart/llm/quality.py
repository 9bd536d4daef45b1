"""A quality classifier: logistic regression over hashed n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates and produces
sparse weights. One model is trained per shard in parallel, and the weights are averaged. Features
include n-grams of both words and word *shapes*, such as "uppercase" or "same as the previous word",
so all-caps text and word repetition are detected regardless of vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)

from ticketmart.llm.arrays import (
    splitmix64,
    run_start_mask,
    slice_by_text_size,
    to_utf8_bytes,
)
from ticketmart.llm.training import sample_labelled_examples
from ticketmart.llm.words import Words, build_char_classes, ngram_hashes
from ticketmart.storage.scratch import temporary_table

TOKEN_CHAR_CLASSES = build_char_classes(
    rb"[A-Za-z0-9\x80-\xFF]", marks=bytes([0x0A, *range(0x21, 0x7F)])
)
# A task holds its shard's features in memory, so shards are sized by whichever limit is tighter.
SHARD_EXAMPLES, SHARD_BYTES = 2000, 16 << 20


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``longest_ngram`` tokens into ``2 ** bits`` features, plus a bias feature."""

    bits: int = 20
    longest_ngram: int = 2

    @property
    def dimension(self) -> int:
        """The length of a weight vector."""
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (row, feature, value) arrays sorted by row. Values are sqrt(relative term frequency)."""
        tokens = Words.split(to_utf8_bytes(texts), TOKEN_CHAR_CLASSES)
        hashes = tokens.hashes()
        bias, row_shift = 1 << self.bits, self.bits + 1
        packed_keys = [np.arange(len(texts)) << row_shift | bias]
        sequences = hashes, _compute_token_shapes(tokens, hashes)
        for length in range(1, self.longest_ngram + 1):
            rows, window_starts = tokens.windows(length)
            packed_keys += [
                rows << row_shift
                | ngram_hashes(seq, length)[window_starts] & (bias - 1)
                for seq in sequences
            ]
        packed_keys = np.sort(np.concatenate(packed_keys))
        run_starts = np.flatnonzero(run_start_mask(packed_keys))
        rows, features = packed_keys[run_starts] >> row_shift, packed_keys[
            run_starts
        ] & (2 * bias - 1)
        term_freqs = (
            np.diff(run_starts, append=len(packed_keys))
            / np.maximum(tokens.counts, 1)[rows]
        )
        return rows, features, np.where(features == bias, 1.0, np.sqrt(term_freqs))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1 and L2 regularisation, run for ``epochs`` passes per shard.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 3.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 6

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], dimension: int
    ) -> np.ndarray:
        """Fit a weight vector to examples of the form (unique feature indices, values, label)."""
        z = np.zeros(dimension)
        grad_sq_sum = np.zeros(dimension)
        for epoch in range(self.epochs):
            for index in np.random.default_rng(epoch).permutation(len(examples)):
                features, values, label = examples[index]
                prev_z = z[features]
                prev_sq_sum = grad_sq_sum[features]
                weights = self._minimiser(prev_z, prev_sq_sum)
                gradient = (_sigmoid((weights * values).sum()) - label) * values
                new_sq_sum = prev_sq_sum + gradient**2
                z[features] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                    / self.alpha
                    * weights
                )
                grad_sq_sum[features] = new_sq_sum
        return self._minimiser(z, grad_sq_sum)

    def _minimiser(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        denominator = (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        return (z.clip(-self.l1, self.l1) - z) / denominator


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier, stored as sparse feature indices and weights."""

    features: NgramHasher
    indices: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that a text has label 1.

        Null and empty texts are scored on the bias alone, and long texts are not truncated. The score
        depends only on the text, so duplicate rows get the same score and other columns are ignored.
        """

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(self.features.dimension)
            weights[self.indices] = self.weights
            for texts in batches:
                margins = np.zeros(len(texts))
                for row_slice in slice_by_text_size(texts):
                    rows, features, values = self.features.of(texts[row_slice])
                    margins[row_slice] = np.bincount(rows, weights[features] * values)
                yield pa.array(_sigmoid(margins))

        return arrow_udf(score, "double")(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    hasher: NgramHasher = NgramHasher(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train deterministically on at most ``max_examples`` labelled documents. Without labels, all scores are 0.5."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        texts = shard["text"].combine_chunks()
        vectors = []
        for row_slice in slice_by_text_size(texts):
            rows, indices, values = hasher.of(texts[row_slice])
            row_splits = np.flatnonzero(run_start_mask(rows))[1:]
            vectors += zip(
                np.split(indices, row_splits),
                np.split(values, row_splits),
                shard["label"][row_slice].to_pylist(),
            )
        weights = optimizer.fit(vectors, hasher.dimension)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    with temporary_table(
        sample_labelled_examples(documents, labels, label_col, max_examples)
    ) as examples:
        num_examples, total_bytes = examples.agg(
            count("*"), zeroifnull(F.sum(octet_length("text")))
        ).first()
        num_shards = max(
            1,
            math.ceil(num_examples / SHARD_EXAMPLES),
            math.ceil(total_bytes / SHARD_BYTES),
        )
        by_shard = examples.withColumn(
            "shard", pmod(F.hash("doc_id"), lit(num_shards))
        ).groupBy("shard")
        shard_weights = by_shard.applyInArrow(
            train_shard, "feature long, weight double"
        )
        # Sum as decimals so the result does not depend on aggregation order.
        mean_weight = (
            F.sum(col("weight").cast("decimal(28,12)")).cast("double") / num_shards
        )
        model = (
            shard_weights.groupBy("feature").agg(mean_weight.alias("weight")).toArrow()
        )
    return QualityModel(hasher, model["feature"].to_numpy(), model["weight"].to_numpy())


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _compute_token_shapes(tokens: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each token's shape: its first and last character classes and whether it is short.

    A word that repeats the previous word has shape 0.
    """
    char_classes = np.minimum(np.arange(256), 0x80)
    for low, high in ("az", "AZ", "09"):
        char_classes[ord(low) : ord(high) + 1] = ord(low)
    data = np.frombuffer(tokens.data, np.uint8)
    first_bytes = data[tokens.starts]
    last_bytes = data[tokens.ends - 1]
    shapes = (
        char_classes[first_bytes] << 9
        | char_classes[last_bytes] << 1
        | (tokens.ends - tokens.starts <= 3)
    )

    word_indices = np.flatnonzero(np.isin(char_classes[first_bytes], [*b"aA0", 0x80]))
    shapes[
        word_indices[~run_start_mask(tokens.texts[word_indices], hashes[word_indices])]
    ] = 0
    return splitmix64(shapes)
