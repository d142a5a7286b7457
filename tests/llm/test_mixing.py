"""Test that fitted sampling rates meet their token targets and that resampling follows them."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hireledger.llm.arrays import Sparse
from hireledger.llm.mixing import (
    PROVENANCE_TRUST,
    DomainModel,
    _hashed_word_counts,
    domain_memberships,
    fit_domain_model,
    fit_mixture,
    resample_documents,
    with_sampling_rates,
)
from hireledger.llm.queries import mixing_rates
from tests.helpers import row_multiset, make_df, rows
from tests.llm.corpus import prose

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
MEMBERSHIPS_SCHEMA = "lot bigint, n_tokens bigint, posterior array<double>"
THREE_DOMAINS = DomainModel(("x", "y", "z"), np.full(3, 1 / 3), np.zeros((2, 3)), 1)


def test_sparse_matrix_product_matches_per_domain_dot_products():
    rng = np.random.default_rng(2)
    row_indices = rng.choice([1, 2, 4], 500)
    hashes = rng.integers(0, 99, 500, np.uint64)
    word_counts = Sparse.damped_counts(row_indices, hashes, 6, 6)
    weights = rng.normal(size=(64, 5))
    assert word_counts.times(weights) == pytest.approx(
        np.column_stack(list(map(word_counts.dot, weights.T)))
    )


def test_rates_match_reference_projected_gradient_descent(spark):
    rng = np.random.default_rng(4)
    posteriors = rng.dirichlet([0.6, 0.3, 0.15], 300)
    token_counts = rng.integers(1, 900, 300)
    memberships = make_df(
        spark,
        MEMBERSHIPS_SCHEMA,
        zip(range(300), token_counts.tolist(), posteriors.tolist()),
    ).coalesce(2)
    mixture = fit_mixture(
        memberships, THREE_DOMAINS, {"x": 1, "y": 2, "z": 2}, 30_000, max_rate=0.8
    )
    assert len(mixture.steps) > 8

    rates = np.full(300, 30_000 / token_counts.sum())
    domain_tokens = posteriors.T * token_counts
    for _ in mixture.steps:
        gradient = posteriors @ (
            (domain_tokens @ rates - mixture.target) / domain_tokens.sum(axis=1)
        )
        rates = np.clip(rates - gradient, 0, 0.8)
    fitted = np.array(
        [row.rate for row in with_sampling_rates(memberships, mixture).collect()]
    )
    assert fitted == pytest.approx(rates, abs=1e-6) and (
        fitted.min(),
        fitted.max(),
    ) == (0, 0.8)
    assert domain_tokens @ fitted == pytest.approx([6000, 12_000, 12_000], rel=0.02)


def test_unreachable_targets_are_logged_and_unknown_domains_raise(spark, caplog):
    memberships = make_df(
        spark, MEMBERSHIPS_SCHEMA, [(1, 900, [1.0, 0, 0]), (2, 100, [0, 1.0, 0])]
    )
    equal_weights = {"x": 1, "y": 1}
    assert fit_mixture(
        memberships, THREE_DOMAINS, equal_weights, max_rate=2
    ).expected.tolist() == pytest.approx([200, 200, 0])
    capped_mixture = fit_mixture(
        memberships, THREE_DOMAINS, equal_weights, total_tokens=1000, max_rate=2
    )
    assert (
        capped_mixture.expected.tolist() == pytest.approx([500, 200, 0])
        and "miss" in caplog.text
    )
    with pytest.raises(ValueError, match="no labelled documents"):
        fit_mixture(memberships, THREE_DOMAINS, {"w": 1})


def test_tiny_domain_does_not_shrink_corpus(spark):
    membership_rows = [
        (1, 9 * 10**8, [1.0, 0, 0]),
        (2, 10**8, [0, 1.0, 0]),
        (3, 10, [0, 0, 1.0]),
    ]
    with_tiny, without_tiny = (
        fit_mixture(
            make_df(spark, MEMBERSHIPS_SCHEMA, subset), THREE_DOMAINS, max_rate=1.0
        ).expected
        for subset in (membership_rows, membership_rows[:2])
    )
    assert with_tiny.tolist() == pytest.approx([without_tiny[0], 10**8, 10])


def test_mixes_sources_from_small_labelled_sample(spark, tokenizer, plain_encode):
    sources = ["aa"] * 7 + ["bb"] * 2 + ["cc"]
    doc_rows = [
        (n, prose(n, 40, sources[n % 10]), sources[n % 10]) for n in range(2000)
    ]
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, doc_rows)
    model = fit_domain_model(docs.filter("doc_id < 300"), "source")
    memberships = domain_memberships(docs, model, tokenizer)
    weights = dict(aa=0.3, bb=0.4, cc=0.3)
    mixture = fit_mixture(memberships, model, weights)

    sampled_rows = rows(resample_documents(docs.repartition(3), mixture))
    token_counts = Counter()
    for _, text, source in sampled_rows:
        token_counts[source] += len(plain_encode(text))
    assert {
        name: count / token_counts.total() for name, count in token_counts.items()
    } == pytest.approx(weights, abs=0.02)
    copies = Counter(
        dict(rows(with_sampling_rates(memberships, mixture).select("doc_id", "copies")))
    )
    assert Counter(row[0] for row in sampled_rows) == copies


def test_mixes_sources_with_similar_text_by_label(spark, tokenizer, plain_encode):
    sources = ["web"] * 7 + ["news"] * 2 + ["books"]
    docs = make_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, prose(n, 40), sources[n % 10]) for n in range(3000)],
    )
    model = fit_domain_model(docs, "source", trust=PROVENANCE_TRUST)
    weights = dict(web=0.4, news=0.35, books=0.25)
    mixture = fit_mixture(domain_memberships(docs, model, tokenizer), model, weights)

    token_counts = Counter()
    for _, text, source in rows(resample_documents(docs, mixture)):
        token_counts[source] += len(plain_encode(text))
    shares = {
        name: count / token_counts.total() for name, count in token_counts.items()
    }
    assert shares == pytest.approx(weights, abs=0.03)


def test_each_long_tail_source_has_its_own_target(spark, tokenizer, tmp_path):
    sources = ["hot"] * 600 + [f"site{n:03d}" for n in range(300)] * 2
    docs = make_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, prose(n, 30), name) for n, name in enumerate(sources)],
    )
    docs = docs.coalesce(2)
    model = fit_domain_model(docs, "source", trust=PROVENANCE_TRUST)
    assert sorted(model.all_domains) == sorted(set(sources)) and "hot" in model.domains
    mixture = fit_mixture(domain_memberships(docs, model, tokenizer), model)

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rate_rows = mixing_rates(spark, str(tmp_path)).collect()
    token_counts = Counter()
    for row in rate_rows:
        assert sum(row.posterior.values()) == pytest.approx(1)
        token_counts.update(
            {
                name: row.rate * row.n_tokens * prob
                for name, prob in row.posterior.items()
            }
        )
    assert [token_counts[name] for name in model.all_domains] == pytest.approx(
        mixture.target, rel=0.02
    )
    assert mixture.target.min() > 0
    copies = Counter({row.doc_id: row.copies for row in rate_rows})
    assert Counter(row[0] for row in rows(resample_documents(docs, mixture))) == copies


def test_smallest_of_many_sources_is_classified_by_text(spark, tokenizer):
    labelled = [(n, prose(n), f"site{n % 300:03d}") for n in range(600)]
    labelled.append((600, prose(600, 400, "bb"), "tiny"))
    model = fit_domain_model(
        make_df(spark, SOURCE_DOCS_SCHEMA, labelled), "source", trust=PROVENANCE_TRUST
    )
    text = prose(601, 400, "bb")
    docs = [(0, text, None), (1, text, "site000"), (2, prose(602, 400), "tiny")]
    memberships = domain_memberships(
        make_df(spark, SOURCE_DOCS_SCHEMA, docs), model, tokenizer
    )
    posteriors = dict(memberships.select("doc_id", model.named_shares()).collect())
    assert [posteriors[n].get("tiny", 0) for n in range(3)] == pytest.approx(
        [1, 1, 0], abs=0.001
    )


def test_posteriors_over_many_sources_match_reference_naive_bayes(spark, tokenizer):
    texts = [prose(n, 20) for n in range(1500)]
    source_ids = np.arange(1500) % 1100
    doc_rows = [
        (n, texts[n], f"site{source_id:04d}") for n, source_id in enumerate(source_ids)
    ]
    docs = make_df(spark, SOURCE_DOCS_SCHEMA, doc_rows).coalesce(1)
    model = fit_domain_model(docs, "source", hash_bits=10, trust=0.9)
    memberships = domain_memberships(docs, model, tokenizer).orderBy("doc_id").collect()
    assert {len(row.posterior) for row in memberships} == {1100}

    sparse_counts = _hashed_word_counts(pa.array(texts), 10)
    features = np.zeros((1500, 1024))
    labels = np.eye(1100)[source_ids]
    features[sparse_counts.rows, sparse_counts.columns] = sparse_counts.values
    counts = features.T @ labels
    background_probs = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 1024)
    log_likelihoods = features @ np.log(
        0.9 * counts / counts.sum(axis=0) + 0.1 * background_probs
    )
    priors = 0.9 * labels + 0.1 * labels.mean(axis=0)
    scores = priors * np.exp(
        log_likelihoods / np.sqrt(features.sum(axis=1, keepdims=True))
    )
    posteriors = [row.posterior for row in memberships]
    np.testing.assert_allclose(
        posteriors, scores / scores.sum(axis=1, keepdims=True), rtol=1e-5
    )


def test_single_document_sources_meet_target_weights(spark, tokenizer):
    docs = make_df(
        spark, SOURCE_DOCS_SCHEMA, [(n, prose(n, 30), f"site{n}") for n in range(1200)]
    ).coalesce(1)
    model = fit_domain_model(docs, "source", trust=PROVENANCE_TRUST)
    memberships = domain_memberships(docs, model, tokenizer)
    weights = {f"site{n}": 40 + n % 2 * 40 for n in range(1200)}
    mixture = fit_mixture(memberships, model, weights, sum(weights.values()))
    assert dict(zip(model.all_domains, mixture.expected)) == pytest.approx(
        weights, rel=0.05
    )
    copies = Counter(
        dict(rows(with_sampling_rates(memberships, mixture).select("doc_id", "copies")))
    )
    assert Counter(row[0] for row in rows(resample_documents(docs, mixture))) == copies


def test_text_determines_domain_when_label_is_wrong_or_missing(spark, tokenizer):
    labelled = [
        (n, prose(n, lang=lang), lang) for n, lang in enumerate(["aa", "bb"] * 50)
    ]
    model = fit_domain_model(
        make_df(spark, SOURCE_DOCS_SCHEMA, labelled), "source", trust=0.9
    )
    text = prose(500, lang="bb")
    docs = [
        (0, text, "aa"),
        (1, text, None),
        (2, text, "new"),
        (3, None, "bb"),
        (4, "", None),
    ]
    memberships = domain_memberships(
        make_df(spark, SOURCE_DOCS_SCHEMA, docs), model, tokenizer
    )
    posteriors = [
        prob
        for _, prob in sorted(rows(memberships.selectExpr("doc_id", "posterior[1]")))
    ]
    assert posteriors == pytest.approx([1, 1, 1, 0.95, 0.5], abs=0.001)
    with pytest.raises(ValueError, match="trust"):
        fit_domain_model(
            make_df(spark, SOURCE_DOCS_SCHEMA, labelled), "source", trust=1
        )


@pytest.mark.parametrize("trust", [0, PROVENANCE_TRUST])
def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer, trust):
    def fit_and_resample(docs, labelled):
        model = fit_domain_model(labelled, "lang", trust=trust)
        return resample_documents(
            docs, fit_mixture(domain_memberships(docs, model, tokenizer), model)
        )

    sampled_counts = row_multiset(fit_and_resample(odd_docs, odd_docs))
    assert sampled_counts.keys() <= row_multiset(odd_docs).keys()
    assert [count for row, count in sampled_counts.items() if row[0] == 10][0] in (6, 8)
    assert row_multiset(fit_and_resample(odd_docs, no_docs)) == row_multiset(odd_docs)
    assert rows(fit_and_resample(no_docs, odd_docs)) == []
