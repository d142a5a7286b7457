"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits. For each bit, a binary classifier over
hashed byte n-grams separates the +1 languages from the -1 languages. A text's margins are mapped
to the nearest codeword by loss-weighted decoding, which weights each classifier by its accuracy on
that language (Escalera, Pujol and Radeva, 2008). This tolerates a few misclassified bits.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import Sparse, Utf8, softmax
from hireledger.llm.tasks import Columns, with_derived_columns
from hireledger.llm.training import ClassSample

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 5000

_MAX_NGRAM = 4
_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = np.array(
    [
        byte if byte >= 128 or chr(byte).isalpha() else _SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)
# Weight of the all-language background distribution in each language's n-gram distribution.
_SMOOTHING = 0.05
# N-gram count at which margins are shrunk by half, so very short texts get low confidence.
_HALF_EVIDENCE = 30
# Scale factor that converts differences in decoding loss to log odds.
_SHARPNESS = 5
_CODE_TRIALS = 200


def _extract_ngrams(texts: pa.Array, bits: int) -> Sparse:
    """Extract hashed 2- to 4-byte n-grams from lowercased words separated by single spaces."""
    # Pad each text with spaces so that n-grams do not span adjacent texts.
    pad = _MAX_NGRAM - 1
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    text = Utf8.of(pc.binary_join_element_wise(lowercased, " " * pad, ""))
    letters = _LETTERS_ONLY[text.data]
    mask = (letters != _SPACE_BYTE) | (np.roll(letters, 1) != _SPACE_BYTE)
    mask[text.offsets[1:, None] - np.arange(1, pad + 1)] = True
    rows = np.repeat(np.arange(len(texts)), np.diff(text.offsets))[mask]
    stream = np.concatenate(
        [np.full(pad, _SPACE_BYTE, np.uint8), letters[mask]]
    ).astype(np.uint64)

    codes, counts_by_order = stream[pad:], []
    for lag in range(1, _MAX_NGRAM):
        codes = codes << np.uint64(8) | stream[pad - lag : len(stream) - lag]
        counts_by_order.append(Sparse.damped_counts(rows, codes, bits, len(texts)))
    coo_parts = zip(
        *((counts.rows, counts.columns, counts.values) for counts in counts_by_order)
    )
    return Sparse(*map(np.concatenate, coo_parts), len(texts))


def build_codebook(num_languages: int) -> np.ndarray:
    """Build a codebook with one codeword per language.

    Uses an exhaustive code for up to five languages, and a well-separated random code otherwise.
    """
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1

    def max_similarity(codebook: np.ndarray) -> int:
        return (codebook @ codebook.T)[np.triu_indices(num_languages, 1)].max()

    rng = np.random.default_rng(0)
    code_length = int(np.ceil(10 * np.log2(num_languages)))
    balanced = np.tile(2 * (np.arange(num_languages) % 2)[:, None] - 1, code_length)
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(_CODE_TRIALS)),
        key=max_similarity,
    )


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC language classifier.

    ``code`` (the codebook) and ``trust`` (the decoding weights) have one row per language.
    ``weights`` has one row per codeword bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    hash_bits: int

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each binary classifier's margin for each text, typically about 1 in magnitude."""
        ngrams = _extract_ngrams(texts, self.hash_bits)
        raw_scores = np.array([ngrams.dot(weights) for weights in self.weights])
        normalizer = ngrams.row_sums(ngrams.values) + _HALF_EVIDENCE
        return (raw_scores.reshape(len(self.weights), len(texts)) / normalizer).T

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text against each language's codeword."""
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def _fit_bit_classifier(profiles: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit naive Bayes log odds for one codeword bit.

    The weights are scaled so that the closest languages on opposite sides score +1 and -1.
    """
    log_odds = np.log(
        profiles[labels > 0].mean(axis=0) / profiles[labels < 0].mean(axis=0)
    )
    expected = profiles @ log_odds
    pos_score = expected[labels > 0].min()
    neg_score = expected[labels < 0].max()
    if pos_score <= neg_score:
        pos_score = expected[labels > 0].mean()
        neg_score = expected[labels < 0].mean()
    return (log_odds - (pos_score + neg_score) / 2) / max(
        (pos_score - neg_score) / 2, 0.05
    )


def fit_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    hash_bits: int = 16,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``docs_per_language`` documents per language.

    Rows with a null ``lang`` are ignored. The first pass aggregates n-gram counts by language, and
    the second measures each classifier's accuracy on each language.
    """
    sample = ClassSample.draw(labelled_docs, "lang", docs_per_language)
    codebook = build_codebook(len(sample.names))
    if len(sample.names) < 2:
        return LanguageModel(
            sample.names, codebook, np.zeros((0, 0)), codebook, hash_bits
        )

    counts = (
        sample.totals(partial(_extract_ngrams, bits=hash_bits), 2**hash_bits) + 1e-3
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    background = (profiles.mean(axis=0) + 2.0**-hash_bits) / 2
    profiles = (1 - _SMOOTHING) * profiles + _SMOOTHING * background
    weights = np.array(
        [_fit_bit_classifier(profiles, labels) for labels in codebook.T], np.float32
    )
    model = LanguageModel(
        sample.names, codebook, weights, np.ones(codebook.shape), hash_bits
    )

    def compute_votes(texts: pa.Array) -> Sparse:
        """Return a 1 per classifier that predicts +1, plus a column of ones to count the texts."""
        votes = np.column_stack([model.margins(texts) > 0, np.ones(len(texts), bool)])
        return Sparse(*np.nonzero(votes), np.ones(votes.sum()), len(texts))

    vote_counts = sample.totals(compute_votes, len(weights) + 1)
    positive_rate = (vote_counts[:, :-1] + 0.5) / (vote_counts[:, -1:] + 1)
    accuracy = np.where(codebook > 0, positive_rate, 1 - positive_rate)
    return replace(model, trust=accuracy / accuracy.sum(axis=1, keepdims=True))


def with_language(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.25
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns based on the full ``text``.

    A prediction is ambiguous if the second-lowest loss is within ``min_gap`` of the lowest. Ties
    go to the language that sorts first. If the text is null or has no letters, or the model has no
    languages, the result is ``und``, ambiguous, with score 0. Each row is scored independently.
    """

    def predict(texts: pa.Array) -> Columns:
        losses = model.losses(model.margins(texts))
        best_indices = losses.argmin(axis=1)
        num_candidates = (losses < losses.min(axis=1, keepdims=True) + min_gap).sum(
            axis=1
        )
        score = softmax(-_SHARPNESS * losses).max(axis=1)
        return pa.array(model.languages).take(best_indices), score, num_candidates > 1

    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "ambiguous": F.lit(True),
    }
    if not model.languages:
        return docs.withColumns(defaults)
    predictions = with_derived_columns(
        docs, predict, "lang_pred string, score double, ambiguous boolean"
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    return predictions.withColumns(
        {
            name: F.when(has_letter, F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )
