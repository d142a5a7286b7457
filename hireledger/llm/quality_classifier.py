"""Document quality scoring with logistic regression over hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., KDD 2013). The sample is partitioned into
shards, each task runs FTRL over its shard, and the optimiser states are averaged after every
epoch. Scoring is one map-side sparse dot product per document.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import (
    ASCII_SPACE,
    Sparse,
    Utf8,
    byte_mask,
    hash_words,
    sigmoid,
)
from hireledger.llm.frames import temp_column_name
from hireledger.llm.tasks import Columns, map_batches, slice_texts, with_derived_columns
from hireledger.llm.training import sample_binary_labelled
from hireledger.session import materialize

MAX_EXAMPLES = 20_000

# A run of punctuation is tokenized as a separate word.
_BYTE_CLASSES = np.select(
    [byte_mask(ASCII_SPACE), byte_mask(string.punctuation.encode())], [0, 2], 1
).astype(np.uint8)
_REPEAT_MARKER = 1
_FNV_PRIME = np.uint64(0x100000001B3)
# The intercept is a constant feature with about the same magnitude as a frequent word's.
_INTERCEPT_VALUE = 0.2


def _extract_features(texts: pa.Array, hash_bits: int, longest_ngram: int) -> Sparse:
    """Return damped n-gram counts, with each row normalised to unit length.

    A word equal to either of the previous two is replaced with a repeat marker, so repetition
    produces the same feature whichever word is repeated.
    """
    words, rows = Utf8.of(texts).runs(_BYTE_CLASSES)
    word_hashes = hash_words(words)
    tokens = word_hashes.copy()
    for lag in (1, 2):
        tokens[lag:][
            (word_hashes[lag:] == word_hashes[:-lag]) & (rows[lag:] == rows[:-lag])
        ] = _REPEAT_MARKER

    ngrams = tokens
    feature_hashes = [tokens]
    feature_rows = [rows]
    for lag in range(1, longest_ngram):
        ngrams = ngrams[:-1] * _FNV_PRIME + tokens[lag:]
        in_same_text = rows[lag:] == rows[:-lag]
        feature_hashes.append(ngrams[in_same_text])
        feature_rows.append(rows[lag:][in_same_text])
    counts = Sparse.damped_counts(
        np.concatenate(feature_rows),
        np.concatenate(feature_hashes),
        hash_bits,
        len(texts),
    )
    return counts.with_unit_rows()


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal settings: learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the rows ``z`` and ``n`` of ``state`` in place for one example."""
        z, n = state[0][columns], state[1][columns]
        weights = self.weights(z, n)
        gradient = (sigmoid(np.sum(weights * values)) - label) * values
        updated_n = n + gradient**2
        state[0][columns] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][columns] = updated_n


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for ``2 ** hash_bits`` buckets, followed by the intercept."""

    weights: np.ndarray
    hash_bits: int
    longest_ngram: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        features = _extract_features(texts, self.hash_bits, self.longest_ngram)
        return sigmoid(features.dot(self.weights) + _INTERCEPT_VALUE * self.weights[-1])


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    ftrl: FtrlConfig,
    bits: int,
    ngram: int,
) -> Iterator[Columns]:
    """Yield the state and example count after one pass over a shard, or nothing if it is empty."""
    state, n_examples = start.astype(float), 0
    for batch in batches:
        for text_slice in slice_texts(batch["text"]):
            features = _extract_features(batch["text"][text_slice], bits, ngram)
            offsets = np.searchsorted(features.rows, np.arange(features.height + 1))
            for begin, end, label in zip(
                offsets, offsets[1:], batch["label"][text_slice].to_numpy()
            ):
                columns = np.append(features.columns[begin:end], 2**bits)
                values = np.append(features.values[begin:end], _INTERCEPT_VALUE)
                ftrl.learn(state, columns, values, label)
        n_examples += len(batch)
    if n_examples:
        yield [state.astype(np.float32).tobytes()], [n_examples]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    hash_bits: int = 18,
    longest_ngram: int = 2,
    ftrl: FtrlConfig = FtrlConfig(),
    n_shards: int = 6,
    epochs: int = 3,
) -> QualityModel:
    """Fit a model to the 0/1 column ``label`` of ``labels`` on at most ``max_examples`` documents.

    Null and non-binary labels are ignored, and duplicate ids count once. The model doesn't depend
    on how the input is partitioned. With no training examples, it scores everything 0.5.
    """
    sample = sample_binary_labelled(docs, labels, label, max_examples)
    shard_id = F.expr(f"pmod(hash(doc_id), {n_shards:d})")
    sharded = sample.repartitionById(n_shards, shard_id).sortWithinPartitions(
        F.xxhash64("doc_id")
    )
    examples = materialize(sharded.select("text", "label"))
    state = np.zeros((2, 2**hash_bits + 1), np.float32)
    for _ in range(epochs):
        train = partial(
            _train_shard, start=state, ftrl=ftrl, bits=hash_bits, ngram=longest_ngram
        )
        shard_results = map_batches(
            examples, train, "state binary, seen bigint"
        ).collect()
        if shard_results:
            weighted_sum = sum(
                np.frombuffer(row.state, np.float32) * row.seen for row in shard_results
            )
            state = weighted_sum.reshape(state.shape) / sum(
                row.seen for row in shard_results
            )
    return QualityModel(ftrl.weights(*state), hash_bits, longest_ngram)


def with_quality_score(
    docs: DataFrame, model: QualityModel, score_col: str = "score"
) -> DataFrame:
    """Add ``score_col`` with the predicted probability of label 1 for the full ``text``.

    Null and empty texts are scored on the intercept alone. Rows are scored independently.
    """
    return with_derived_columns(
        docs, lambda texts: [model.scores(texts)], f"`{score_col}` double"
    )


def remove_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that score at least ``min_score``."""
    score_col = temp_column_name(docs)
    return (
        with_quality_score(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )
