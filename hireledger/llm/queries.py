"""Predefined corpus queries, each applying one operator to a full table in a Parquet directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). It is never modified.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm.decontamination import benchmark_overlap
from hireledger.llm.html_extraction import infer_templates, extract_main_text
from hireledger.llm.language_id import fit_language_model, with_language
from hireledger.llm.mixing import (
    PROVENANCE_TRUST,
    domain_memberships,
    fit_domain_model,
    fit_mixture,
    with_sampling_rates,
)
from hireledger.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from hireledger.llm.quality_rules import fit_quality_trees, with_quality_verdict
from hireledger.llm.simhash import near_duplicate_groups
from hireledger.llm.token_shards import read_index, write_token_shards
from hireledger.llm.tokenizer import Tokenizer
from hireledger.session import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, for a deterministic train/test split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predicted = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the template inferred for its host."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_templates(pages)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "templated"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = with_quality_verdict(docs, fit_quality_trees(docs, labels))
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "score")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier to the labels in ``data_dir``, holding out a third of them."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels.filter(~_in_fold(1, 3)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``quality_model`` score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality_score(docs, quality_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    domain_col: str = "source",
    weights: Mapping[str, float] | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return per-document sampling rates that match the domains in ``domain_col`` to ``weights``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_domain_model(docs, domain_col, trust=PROVENANCE_TRUST)
    memberships = domain_memberships(docs, model, Tokenizer.from_file(tokenizer_path))
    return with_sampling_rates(
        memberships, fit_mixture(memberships, model, weights)
    ).select(
        "doc_id", "n_tokens", model.named_shares().alias("posterior"), "rate", "copies"
    )


def training_shards(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write all documents as token shards to a scratch directory and return the shard index."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = f"{create_scratch_folder(spark, 'tokens')}/shards"
    write_token_shards(docs, output_dir, Tokenizer.from_file(tokenizer_path))
    return read_index(spark, output_dir)
