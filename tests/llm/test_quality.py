"""Test the rule statistics against brute force and both quality models on unseen texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from hireledger.llm.boosted_trees import BoostingConfig
from hireledger.llm.quality_classifier import (
    FtrlConfig,
    fit_quality_model,
    with_quality_score,
    remove_low_quality,
)
from hireledger.llm.quality_rules import fit_quality_trees, with_quality_verdict
from hireledger.llm.training import sample_binary_labelled
from tests.helpers import row_multiset, make_df, rows
from tests.llm.corpus import (
    documents,
    make_low_quality_text,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_texts(first_seed: int, count: int) -> list[str]:
    """Generate ``count`` texts, every fourth of which is low quality."""
    return [
        prose(n, 20 + n % 90) if n % 4 else make_low_quality_text(n)
        for n in range(first_seed, first_seed + count)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (999, 0),
    ]
    return documents(spark, make_texts(0, 400)), with_conflicting_columns(
        make_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def forest(labelled):
    return fit_quality_trees(*labelled)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled)


def plain_statistics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    word_chars = sum(map(len, words))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(spark, forest):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "é\n", "\n", " \r", "<#", " ", "A\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(1500)]
    verdict_df = with_quality_verdict(documents(spark, texts), forest)
    assert rows(verdict_df.select(*BASE_COLUMNS)) == list(map(plain_statistics, texts))


def test_both_models_reject_unseen_low_quality_texts(spark, forest, model):
    unseen_docs = documents(spark, make_texts(1000, 200))
    expected = [(n,) for n in range(200) if n % 4]
    assert (
        rows(with_quality_verdict(unseen_docs, forest).filter("kept").select("doc_id"))
        == expected
    )
    assert rows(remove_low_quality(unseen_docs, model).select("doc_id")) == expected


def test_trees_enforce_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((1500, 3))
    feature_effects = np.sin(9 * features) * 0.4 + features * [1, -1, 0]
    labels = (feature_effects.sum(axis=1) > 0).astype(int)
    constrained, unconstrained = (
        BoostingConfig().fit(features, labels, signs)
        for signs in ([1, -1, 0], [0, 0, 0])
    )

    def compute_margin_deltas(trees, feature_index: int) -> np.ndarray:
        return trees.margins(features + 0.1 * np.eye(3)[feature_index]) - trees.margins(
            features
        )

    assert (
        compute_margin_deltas(constrained, 0).min() >= -1e-12
        and compute_margin_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_margin_deltas(unconstrained, 0).min()
        < -0.5
        < 0.5
        < compute_margin_deltas(constrained, 2).max()
    )
    assert ((unconstrained.margins(features) > 0) == labels).mean() > 0.95
    assert ((constrained.margins(features) > 0) == labels).mean() > 0.8


def test_ftrl_step_matches_hand_computed_values():
    ftrl = FtrlConfig(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    assert state.ravel() == pytest.approx([-0.5, 0, -0.05, 0.25, 0, 0.0025])
    assert ftrl.weights(*state) == pytest.approx([0.4 / 2, 0, 0])


def test_training_is_bounded_and_independent_of_partitioning(labelled, model):
    docs, labels = labelled
    assert (
        49
        <= sample_binary_labelled(docs.union(docs), labels, "quality", 50).count()
        <= 50
    )
    assert (
        fit_quality_model(docs.repartition(3), labels).weights == model.weights
    ).all()


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs, forest, model):
    verdict_df = with_quality_verdict(odd_docs, forest)
    assert rows(verdict_df.select(*BASE_COLUMNS)) == [
        plain_statistics(row[1]) for row in edge_case_rows()
    ]
    scores = [
        score for (score,) in rows(with_quality_score(odd_docs, model).select("score"))
    ]
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:3])) == 1
    assert rows(with_quality_verdict(no_docs, forest)) == []
    assert rows(with_quality_score(no_docs, model)) == []

    empty_labels = make_df(spark, LABELS_SCHEMA, [])
    untrained_verdict_df = with_quality_verdict(
        odd_docs, fit_quality_trees(no_docs, empty_labels)
    )
    assert rows(untrained_verdict_df.filter("kept = base_failed")) == []
    accepted_df = remove_low_quality(odd_docs, fit_quality_model(no_docs, empty_labels))
    assert row_multiset(accepted_df) == row_multiset(odd_docs)
