"""Tests that operators tolerate invalid UTF-8 and decode it as the replacement character."""

import pytest
from pyspark.sql import functions as F

from hireledger.llm.decontamination import benchmark_overlap
from hireledger.llm.frames import materialize_parquet
from hireledger.llm.language_id import fit_language_model, with_language
from hireledger.llm.licenses import scan_licenses
from hireledger.llm.simhash import with_fingerprint
from hireledger.llm.token_counts import with_token_trees
from hireledger.llm.token_shards import read_sequences, write_token_shards
from tests.helpers import make_df, rows
from tests.llm.corpus import documents, prose

# Synthetic inputs: one text with an invalid byte and one truncated inside a multibyte character.
INVALID_UTF8 = [
    prose(1).encode() + b" \xff ka",
    prose(2, lang="dd").encode() + b" \xe2\x82",
]
DECODED_TEXTS = [text.decode(errors="replace") for text in INVALID_UTF8]


@pytest.fixture(scope="module")
def broken_docs(spark):
    hex_rows = [(0, INVALID_UTF8[0].hex(), "aa"), (1, INVALID_UTF8[1].hex(), "dd")]
    df = make_df(spark, "doc_id bigint, text string, lang string", hex_rows)
    return materialize_parquet(
        df.withColumn("text", F.unhex("text").cast("string")).coalesce(1)
    )


def test_token_counts_match_decoded_text(broken_docs, tokenizer, plain_encode):
    counts_df = with_token_trees(broken_docs, tokenizer).select("n_tokens")
    assert rows(counts_df) == [(len(plain_encode(text)),) for text in DECODED_TEXTS]


def test_token_shards_match_decoded_text(
    broken_docs, tokenizer, plain_encode, tmp_path
):
    shard_dir = str(tmp_path / "shards")
    expected = plain_encode(DECODED_TEXTS[0])
    layout = write_token_shards(broken_docs.filter("doc_id = 0"), shard_dir, tokenizer)
    assert next(read_sequences(shard_dir))[: layout.n_tokens - 1].tolist() == expected


def test_language_model_fits_and_predicts_on_invalid_utf8(broken_docs):
    predictions_df = with_language(broken_docs, fit_language_model(broken_docs))
    assert rows(predictions_df.select("lang_pred")) == [("aa",), ("dd",)]


def test_fingerprints_match_decoded_text(spark, broken_docs):
    invalid_df, decoded_df = map(
        with_fingerprint, (broken_docs, documents(spark, DECODED_TEXTS))
    )
    assert rows(invalid_df.select("fingerprint")) == rows(
        decoded_df.select("fingerprint")
    )
    assert rows(invalid_df.selectExpr("binary(text)")) == [
        (text,) for text in INVALID_UTF8
    ]


def test_overlap_and_license_scans_handle_invalid_utf8(spark, broken_docs):
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, prose(1))])
    overlap_df = benchmark_overlap(broken_docs, benchmark_df)
    assert sorted(rows(overlap_df.select("doc_id", "contaminated"))) == [
        (0, True),
        (1, False),
    ]
    licenses_df = scan_licenses(broken_docs.withColumn("path", F.col("lang")))
    assert rows(licenses_df.select("basis")) == [("none",)] * 2
