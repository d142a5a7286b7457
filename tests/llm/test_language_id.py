"""Tests for language ID: error-correcting output codes, decoding and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest

from hireledger.llm.language_id import build_codebook, fit_language_model, with_language
from hireledger.llm.training import ClassSample
from tests.helpers import make_df, rows
from tests.llm.corpus import SYLLABLES, documents, prose

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = dict.fromkeys(SYLLABLES, 15) | {"aa": 600}
    records = [
        (n, prose(n, lang=lang), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    return make_df(spark, LABELLED_SCHEMA, records)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, docs_per_language=100)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (5, 8), (7, 12), (60, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codebook = build_codebook(languages)
    assert (
        min((first != second).sum() for first, second in combinations(codebook, 2))
        >= distance
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_downsamples_only_majority_language(labelled):
    sizes = dict(
        rows(ClassSample.draw(labelled, "lang", 100).rows.groupBy("class").count())
    )
    assert 70 < sizes.pop(0) < 130 and set(sizes.values()) == {15}


def test_classifies_held_out_texts(spark, model):
    cases = [
        (prose(1000 + n, 12, lang).upper(), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    predictions_df = with_language(documents(spark, [text for text, _ in cases]), model)
    assert rows(predictions_df.select("lang_pred")) == [(lang,) for _, lang in cases]


def test_decoding_corrects_bit_errors(model):
    margins = model.code.astype(float)
    margins[:, :4] *= -1
    assert model.losses(margins).argmin(axis=1).tolist() == list(range(len(SYLLABLES)))


def test_uses_full_text_and_flags_ambiguous_predictions(spark, model):
    mixed_text = prose(1, 300, "bb") + " " + prose(2, 5000, "cc")
    result = with_language(
        documents(spark, [mixed_text, prose(3), "q"]), model
    ).collect()
    assert [row.lang_pred for row in result[:2]] == ["cc", "aa"]
    assert not result[1].ambiguous and result[1].score > 0.9
    assert result[2].ambiguous and result[2].score < 0.5


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    predictions_df = with_language(odd_docs, fit_language_model(odd_docs))
    result = rows(predictions_df.select("lang_pred", "score"))
    assert result[:4] == [("und", 0.0)] * 4 and result[7] == result[8]
    assert [lang for lang, _ in result[7:]] == ["bb", "bb", "aa", "aa", "aa"]
    assert all(0 <= score <= 1 for _, score in result)
    for train_df, expected in [
        (no_docs, {"und"}),
        (odd_docs.filter("lang = 'bb'"), {"und", "bb"}),
    ]:
        predictions_df = with_language(odd_docs, fit_language_model(train_df))
        assert {
            row.lang_pred for row in predictions_df.select("lang_pred").collect()
        } == expected
    assert rows(with_language(no_docs, model)) == []


def test_supports_hundreds_of_languages(spark):
    # Synthetic languages, each of which repeats its own six-letter word.
    letters = np.random.default_rng(1).choice(
        list("abcdefghijklmnopqrstuvwxyz"), (260, 6)
    )
    records = [
        (n, f"{''.join(chars)} " * 40, f"l{n}") for n, chars in enumerate(letters)
    ]
    docs_df = make_df(spark, LABELLED_SCHEMA, records).coalesce(2)
    model = fit_language_model(docs_df, hash_bits=13)
    assert len(model.languages) == 260
    assert with_language(docs_df, model).filter("lang_pred != lang").isEmpty()
