"""Tests for benchmark overlap against a brute-force reference, and document and span removal."""

import random
from collections import Counter

import pytest

from hireledger.llm.decontamination import (
    benchmark_overlap,
    remove_contaminated,
    remove_hit_spans,
)
from tests.helpers import row_multiset, make_df, rows, settings
from tests.llm.corpus import documents, prose, with_conflicting_columns

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_overlap(text: str, items: list[tuple], n: int) -> tuple:
    words = text.lower().split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.lower().split()
        for ngram in (
            item_words[i : i + n] for i in range(max(len(item_words) - n, 0) + 1)
        ):
            for i in range(len(words)):
                if ngram and words[i : i + len(ngram)] == ngram:
                    hit_positions.update(range(i, i + len(ngram)))
                    matched_ids.add(str(item_id))
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(matched_ids))


@pytest.mark.parametrize("broadcast_bytes", [10**8, 2000])
def test_overlap_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(5)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("aAbcdef1", k=rng.randint(min_words, max_words)))

    texts = [make_text(0, 60) for _ in range(150)]
    items = [(item_id, make_text(2, 9)) for item_id in range(5, 20)] + [(20, "")]
    overlap_df = benchmark_overlap(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        4,
        broadcast_bytes=broadcast_bytes,
    )
    actual = sorted(rows(overlap_df.select("doc_id", "n_words", "hit_words", "items")))
    assert actual == [
        (doc_id, *reference_overlap(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]


def test_only_non_alphanumeric_ascii_separates_words(spark):
    characters = [
        chr(codepoint)
        for codepoint in (*range(0x180), 0x2028, 0xFFFF, 0x1F642, 0x10FFFF)
    ]
    docs_df = documents(spark, [f"A{character}b" for character in characters])
    overlap_df = benchmark_overlap(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, "a B")]))
    assert sorted(rows(overlap_df.select("doc_id", "n_words", "n_hit"))) == [
        (
            (doc_id, 2, 2)
            if character.isascii() and not character.isalnum()
            else (doc_id, 1, 0)
        )
        for doc_id, character in enumerate(characters)
    ]


def test_matches_items_of_different_lengths_with_shared_prefix(spark):
    words = [f"w{i}" for i in range(15)]
    items = [(length, " ".join(words[:length])) for length in range(1, 16)]
    texts = [" ".join(["other", *words[:length]]) for length in range(16)] + [
        " ".join(words[1:])
    ]
    overlap_df = benchmark_overlap(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    )
    actual = sorted(rows(overlap_df.select("doc_id", "n_words", "hit_words", "items")))
    assert actual == [
        (doc_id, *reference_overlap(text, items, 13))
        for doc_id, text in enumerate(texts)
    ]


def test_threshold_case_folding_and_span_removal(spark, either_join):
    item = "Émile saw"
    texts = [
        item + " x" * 38,
        item + " x" * 39,
        "émile saw",
        "(so) ÉMILE_-_SAW, it.\nEnd",
        None,
    ]
    docs_df = documents(spark, texts)
    overlap_df = benchmark_overlap(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert sorted(rows(remove_contaminated(docs_df, overlap_df).select("doc_id"))) == [
        (1,),
        (2,),
        (4,),
    ]
    cleaned = dict(rows(remove_hit_spans(docs_df, overlap_df)))
    assert [cleaned[2], cleaned[3], cleaned[4]] == ["émile saw", "(so) it.\nEnd", None]


@pytest.mark.parametrize(("broadcast_bytes", "shuffled"), [(10**6, False), (100, True)])
def test_span_removal_shuffles_only_above_broadcast_limit(
    spark, broadcast_bytes, shuffled
):
    docs_df = documents(spark, ["one two three", "four"])
    overlap_df = benchmark_overlap(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, "two")]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cleaned_df = remove_hit_spans(docs_df, overlap_df, broadcast_bytes)
        plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
        assert sorted(rows(cleaned_df)) == [(0, "one three"), (1, "four")]
    assert ("Exchange hashpartitioning" in plan) == shuffled


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    items = [
        (1, prose(1, lang="bb")),
        (1, prose(1, lang="bb")),
        (None, prose(2)),
        (2, None),
    ]
    benchmark_df = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items))
    overlap_df = benchmark_overlap(odd_docs, benchmark_df)
    assert row_multiset(
        overlap_df.filter("contaminated").select("doc_id", "items")
    ) == Counter([(10, ("1",)), (None, ())])
    assert row_multiset(remove_contaminated(odd_docs, overlap_df)) == row_multiset(
        odd_docs.filter("doc_id != 10")
    )
    no_hits_df = benchmark_overlap(odd_docs, benchmark_df.limit(0))
    assert row_multiset(remove_hit_spans(odd_docs, no_hits_df)) == row_multiset(
        odd_docs
    )
    assert rows(benchmark_overlap(no_docs, benchmark_df)) == []


def test_overlap_plan_has_no_python_udfs_and_one_shuffle(spark, sample_dir):
    tables = (
        spark.read.parquet(f"{sample_dir}/{t}.parquet")
        for t in ("documents", "benchmark")
    )
    plan = benchmark_overlap(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BroadcastHashJoin" in plan
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and plan.count("regexp_extract_all") == 1
    )
