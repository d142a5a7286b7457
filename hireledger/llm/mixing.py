"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on labelled rows gives every document a posterior over the domains, based on
its words and, weighted by ``trust``, its existing domain label. Sampling document ``i`` at rate
``r[i]`` then gives domain ``k`` the expected token count
``E[k] = sum(r[i] * tokens[i] * posterior[i][k])``. Projected gradient descent minimises
``sum((E[k] - target[k]) ** 2 / available[k])`` over ``0 <= r[i] <= max_rate``.

In the token-weighted norm, this loss has curvature at most 1, so a step size of 1 converges. Each
step takes one Spark aggregation and is stored as one number per domain. Replaying the steps gives
any document's rate, so rates are never collected to the driver or joined back to the texts.

Every domain is modelled and appears in every posterior, regardless of the number of domains. To
limit memory use, the model stores only the words seen in each domain, and tasks score texts and
domains in small batches.
"""

import json
import logging
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import (
    ASCII_SPACE,
    PatchedColumns,
    Sparse,
    Utf8,
    byte_mask,
    hash_words,
    softmax,
)
from hireledger.llm.frames import (
    materialize_parquet,
    temp_column_name,
    deterministic_uniform,
)
from hireledger.llm.tasks import (
    Columns,
    map_batches,
    map_column,
    slice_texts,
    with_derived_columns,
)
from hireledger.llm.tokenizer import ENCODE_BYTES, Tokenizer
from hireledger.llm.training import ClassSample

logger = logging.getLogger(__name__)

DOCS_PER_DOMAIN = 5000
MAX_RATE = 4.0
SMOOTHING_EXPONENT = 0.7
# Recommended ``trust`` for labels that record a document's source.
PROVENANCE_TRUST = 0.95

_IS_WORD_BYTE = ~byte_mask(ASCII_SPACE + string.punctuation.encode())
# Weight of the pooled word distribution when smoothing each domain's own distribution.
_SHARED_WORDS = 0.1
# With smoothed weights, domains below this fraction of the largest don't limit the token budget.
_MINOR_SHARE = 0.01
# Domains below this fraction of all tokens get a proportionally tighter tolerance.
_SMALL_SHARE = 0.02
# These limit per-task memory use and do not affect results.
_DOMAINS_PER_BATCH = 128
_SHARES_PER_BATCH = 2**20
_ROW_GROUP_BYTES = 2**23


def _hashed_word_counts(texts: pa.Array, bits: int) -> Sparse:
    words, row_indices = Utf8.of(pc.ascii_lower(texts)).runs(_IS_WORD_BYTE)
    return Sparse.damped_counts(row_indices, hash_words(words), bits, len(texts))


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes over hashed words, with one column of ``log_likelihood`` per domain.

    ``trust`` is the fraction of a document's prior assigned to the domain in its ``label`` column.
    """

    domains: tuple[str, ...]
    prior: np.ndarray
    log_likelihood: np.ndarray | PatchedColumns
    hash_bits: int
    label: str | None = None
    trust: float = 0.0

    @property
    def all_domains(self) -> tuple[str, ...]:
        """All domains seen in training; a mixture has a target for each."""
        return self.domains

    def _names(self) -> Column:
        """Return ``domains`` as an array column built from one literal, regardless of length."""
        return F.from_json(F.lit(json.dumps(self.domains)), "array<string>")

    def inputs(self) -> list[Column]:
        """Return the inputs to ``posteriors``: text, and its label's index in ``domains`` or -1."""
        label = (F.col(self.label) if self.trust else F.lit(None)).cast("string")
        label_index = F.array_position(self._names(), label) - 1
        return [F.col("text"), F.coalesce(label_index, F.lit(-1))]

    def named_shares(self) -> Column:
        """Return a map from domain name to probability for each row of ``domain_memberships``."""
        return F.map_from_arrays(self._names(), "posterior")

    def parts(self, num_texts: int) -> list[slice]:
        """Split ``num_texts`` texts into slices whose ``posteriors`` fit in memory."""
        return _batch_slices(
            num_texts, 1 + _SHARES_PER_BATCH // max(len(self.domains), 1)
        )

    def posteriors(self, texts: pa.Array, label_indices: pa.Array) -> np.ndarray:
        """Return each text's posterior over the domains, or its prior if it has no words.

        Words are far from independent, so the log-likelihood is scaled to grow only with the
        square root of the word count.
        """
        if not self.domains:
            return np.zeros((len(texts), 0))
        counts = _hashed_word_counts(texts, self.hash_bits)
        damping = np.sqrt(np.maximum(counts.row_sums(counts.values), 1))
        label_mask = label_indices.to_numpy()[:, None] == np.arange(len(self.domains))
        priors = (1 - self.trust) * self.prior + self.trust * label_mask
        return softmax(np.log(priors) + self._evidence(counts) / damping[:, None])

    def _evidence(self, counts: Sparse) -> np.ndarray:
        encoded = pa.array(counts.columns).dictionary_encode()
        word_ids, counts = encoded.dictionary.to_numpy(), replace(
            counts, columns=encoded.indices.to_numpy()
        )
        blocks = _batch_slices(len(self.domains), _DOMAINS_PER_BATCH)
        return np.hstack(
            [counts.times(self.log_likelihood[word_ids, block]) for block in blocks]
        )


def fit_domain_model(
    labelled_df: DataFrame,
    domain_col: str,
    docs_per_domain: int = DOCS_PER_DOMAIN,
    hash_bits: int = 16,
    trust: float = 0.0,
) -> DomainModel:
    """Train a classifier on about ``docs_per_domain`` texts per non-null value of ``domain_col``.

    ``trust`` is the prior confidence that a document's own label is correct. If it is above 0, the
    documents to be mixed also need the label column, and sources with similar text can be
    distinguished. The text can still override the label; null or unseen labels are ignored.
    """
    if not 0 <= trust < 1:
        raise ValueError("trust must be at least 0 and below 1")
    sample = ClassSample.draw(labelled_df, domain_col, docs_per_domain)
    domain_word_counts = sample.sparse_totals(
        partial(_hashed_word_counts, bits=hash_bits), 2**hash_bits
    )
    pooled_counts = np.ones(2**hash_bits)
    for word_ids, counts in domain_word_counts:
        pooled_counts[word_ids] += counts
    background_probs = _SHARED_WORDS * (pooled_counts / pooled_counts.sum())
    patches = []
    for word_ids, counts in domain_word_counts:
        domain_probs = (1 - _SHARED_WORDS) * (counts / max(counts.sum(), 1))
        patches.append(
            (
                word_ids,
                np.log(domain_probs + background_probs[word_ids]).astype(np.float32),
            )
        )
    log_likelihood = PatchedColumns(
        np.log(background_probs).astype(np.float32), tuple(patches)
    )
    prior = sample.sizes / sample.sizes.sum()
    return DomainModel(
        sample.names, prior, log_likelihood, hash_bits, domain_col, trust
    )


def domain_memberships(
    docs: DataFrame, model: DomainModel, tokenizer: Tokenizer
) -> DataFrame:
    """Materialize ``doc_id, n_tokens, posterior`` and the sampling key ``lot`` for each input row.

    Null and empty texts have no tokens, so they do not contribute to any total.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for text_slice in slice_texts(batch["text"], ENCODE_BYTES):
                doc_ids, texts, label_indices, sampling_keys = batch[text_slice].columns
                token_counts = tokenizer.count(texts)
                for chunk in model.parts(len(texts)):
                    posteriors = list(
                        model.posteriors(texts[chunk], label_indices[chunk])
                    )
                    yield doc_ids[chunk], token_counts[
                        chunk
                    ], posteriors, sampling_keys[chunk]

    text, label_index = model.inputs()
    input_df = docs.select(
        "doc_id",
        F.make_valid_utf8(text).alias("text"),
        label_index.alias("place"),
        _sampling_key().alias("lot"),
    )
    schema = f"doc_id {input_df.dtypes[0][1]}, n_tokens bigint, posterior array<double>, lot bigint"
    return materialize_parquet(
        map_batches(input_df, score_batches, schema), _ROW_GROUP_BYTES
    )


def _sampling_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _posterior_matrix(posteriors: pa.Array, num_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), num_domains)


def _apply_projected_steps(
    shares: np.ndarray, start: float, steps: np.ndarray, limit: float
) -> np.ndarray:
    """Return a sampling rate for each row of the posterior matrix ``shares``.

    Rates begin at ``start`` and are clipped to [0, ``limit``] after each of the gradient ``steps``.
    """
    rates = np.full(len(shares), start, float)
    for step in steps:
        rates = np.clip(rates - np.einsum("ij,j->i", shares, step), 0, limit)
    return rates


def _expected_domain_tokens(
    memberships: DataFrame,
    num_domains: int,
    rate_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return expected tokens per domain, where ``rate_fn`` maps posteriors to sampling rates."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens = np.zeros(num_domains)
        for batch in batches:
            posteriors = _posterior_matrix(batch["posterior"], num_domains)
            tokens += np.einsum(
                "i,ij->j",
                rate_fn(posteriors) * batch["n_tokens"].to_numpy(),
                posteriors,
            )
        yield np.arange(num_domains), tokens

    posteriors_df = memberships.select("n_tokens", "posterior")
    partial_sums_df = map_batches(
        posteriors_df, compute_partial_sums, "domain bigint, tokens double"
    )
    totals = dict(partial_sums_df.groupBy("domain").agg(F.sum("tokens")).collect())
    return np.array([totals.get(domain, 0.0) for domain in range(num_domains)])


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with available, target and expected tokens for ``model.all_domains``."""

    model: DomainModel
    start: float
    steps: tuple[list[float], ...]
    max_rate: float
    available: np.ndarray
    target: np.ndarray
    expected: np.ndarray

    def _rates(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a posterior-to-rate function that can be sent to tasks without the model."""
        return partial(
            _apply_projected_steps,
            start=self.start,
            steps=np.array(self.steps),
            limit=self.max_rate,
        )

    def rate(self, posterior_col: str) -> Column:
        """Return each document's sampling rate (expected copy count) from ``posterior_col``."""
        rate_fn = self._rates()
        num_domains = len(self.model.domains)

        def compute_rates(posteriors: pa.Array) -> pa.Array:
            return pa.array(rate_fn(_posterior_matrix(posteriors, num_domains)))

        return (
            map_column(posterior_col, compute_rates, "double")
            if self.steps
            else F.lit(self.start)
        )

    def text_rates(self, texts: pa.Array, label_indices: pa.Array) -> Columns:
        """Compute ``rate`` directly from the model's ``inputs``, keeping posteriors in the task."""
        rate_fn = self._rates()
        rates = np.empty(len(texts))
        for chunk in self.model.parts(len(texts)):
            rates[chunk] = rate_fn(
                self.model.posteriors(texts[chunk], label_indices[chunk])
            )
        return [rates]


def _target_shares(
    domains: Sequence[str], available: np.ndarray, weights: Mapping[str, float] | None
) -> np.ndarray:
    if weights is None:
        shares = available**SMOOTHING_EXPONENT
    elif unknown := weights.keys() - set(domains):
        raise ValueError(f"no labelled documents for the domains {sorted(unknown)}")
    else:
        shares = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if shares.min() < 0 or not shares.sum() > 0:
        raise ValueError("weights must not be negative, nor all be zero")
    return shares / shares.sum()


def fit_mixture(
    memberships: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    tolerance: float = 0.001,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates to the domain ``weights``, given all documents' ``domain_memberships``.

    Domains missing from ``weights`` get weight 0. If ``weights`` is omitted, each domain's weight
    is its size to the power 0.7, which upsamples small domains. ``total_tokens`` defaults to the
    corpus size, capped at what ``max_rate`` allows under these weights. If both are omitted, a
    domain under 1% of the largest only has its own target capped, so a rare label can't shrink
    the corpus.

    Fitting stops when every domain is within ``tolerance`` (a fraction of the total) of its target,
    when progress stalls, or after ``max_steps``. Domains under 2% of the total get a proportionally
    tighter tolerance, so the long tail is fitted too. Unreachable targets are logged and matched as
    closely as possible. If there are no tokens or no domains, all rates are 1.
    """
    num_domains = len(model.domains)
    available = _expected_domain_tokens(
        memberships, num_domains, lambda shares: np.ones(len(shares))
    )
    if not available.sum():
        return Mixture(model, 1.0, (), max_rate, available, available, available)

    shares = _target_shares(model.all_domains, available, weights)
    if total_tokens is None:
        limits_budget = (
            shares > 0 if weights else available >= _MINOR_SHARE * available.max()
        )
        budget_caps = max_rate * available[limits_budget] / shares[limits_budget]
        target = np.minimum(
            shares * min(available.sum(), budget_caps.min()), max_rate * available
        )
    else:
        target = shares * total_tokens
    total_tokens = target.sum()
    scale = np.maximum(available, 1)
    # Round away floating-point differences caused by Spark's summation order.
    start = round(float(min(total_tokens / available.sum(), max_rate)), 9)
    expected = start * available
    abs_tolerance = tolerance * np.minimum(
        np.maximum(target, expected) / _SMALL_SHARE, total_tokens
    )
    steps, delta = [], np.inf
    while (np.abs(expected - target) > abs_tolerance).any():
        if len(steps) == max_steps or (delta <= abs_tolerance / 10).all():
            logger.warning("domain tokens %s miss their targets %s", expected, target)
            break
        steps.append(np.round((expected - target) / scale, 9).tolist())
        rate_fn = partial(
            _apply_projected_steps, start=start, steps=np.array(steps), limit=max_rate
        )
        previous = expected
        expected = _expected_domain_tokens(memberships, num_domains, rate_fn)
        delta = np.abs(expected - previous)
    return Mixture(model, start, tuple(steps), max_rate, available, target, expected)


def _sample_copy_count(rate: Column, sampling_key: Column, seed: int) -> Column:
    """Apply unbiased stochastic rounding to ``rate``, reproducibly for a given key and seed."""
    return F.floor(rate + deterministic_uniform(sampling_key, F.lit(seed))).cast("int")


def with_sampling_rates(
    memberships: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each document's ``rate`` and sampled number of ``copies`` to ``domain_memberships``."""
    rates_df = memberships.withColumn("rate", mixture.rate("posterior"))
    return rates_df.withColumn(
        "copies", _sample_copy_count(F.col("rate"), F.col("lot"), seed)
    )


def resample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs`` as many times as its ``copies`` in ``with_sampling_rates``.

    Rows are unchanged, and no shuffle is needed. Rows with the same id and text share one random
    draw. Null and empty texts get the rate implied by their prior.
    """
    rate_col = temp_column_name(docs)
    rates_df = with_derived_columns(
        docs, mixture.text_rates, f"{rate_col} double", mixture.model.inputs()
    )
    copy_col = temp_column_name(rates_df)
    copies = F.array_repeat(
        F.lit(0), _sample_copy_count(F.col(rate_col), _sampling_key(), seed)
    )
    return rates_df.select("*", F.explode(copies).alias(copy_col)).drop(
        rate_col, copy_col
    )
