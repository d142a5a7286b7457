"""Test that incremental counts from token trees match re-encoding each text in full."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hireledger.llm.frames import materialize_parquet
from hireledger.llm.token_counts import apply_edits, attach_edits, with_token_trees
from tests.helpers import make_df, rows, settings
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows, prose

EDITS_SCHEMA = "doc_id bigint, start int, length int, replacement string"
# Concatenating these fragments covers every kind of pre-token boundary.
TEXT_FRAGMENTS = [*"   \n\n\tab'sl1.é山。  \x85\x1c🙂", "the", "'re", "<|endoftext|>"]


def random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def test_array_encoding_matches_reference(tokenizer, plain_encode):
    rng = random.Random(1)
    texts = [random_text(rng, 12) for _ in range(5000)] + [None, ""]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(plain_encode, texts)
    )


def test_encodes_very_long_character_runs(tokenizer):
    assert tokenizer.count(pa.array(["a" * 1_200_000, " " * 1_200_000 + "a"])).min() > 0


@pytest.mark.parametrize(("space", "word"), [(" ", "“"), ("\n", "あ"), ("\xa0", "a")])
def test_encodes_leading_whitespace_of_any_length(tokenizer, plain_encode, space, word):
    for length in (1, 2, 999, 1000, 1001, 1002, 2001, 50_000):
        text = space * length + word
        assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_encode(text)
    whitespace_run = space * 1_200_000
    total_count, *part_counts = tokenizer.count(
        pa.array([whitespace_run + space + word, whitespace_run, space + word])
    )
    assert total_count == sum(part_counts)


@pytest.mark.parametrize("leaf_chars", [1, 8])
def test_counts_stay_exact_over_revisions(spark, tokenizer, plain_encode, leaf_chars):
    rng = random.Random(leaf_chars)
    texts = [random_text(rng, 60) for _ in range(400)]
    trees_df = with_token_trees(
        documents(spark, texts).coalesce(2), tokenizer, leaf_chars
    )
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 6)))
            for start, max_end in reversed(
                list(zip(offsets[::2], offsets[1::2] or offsets))
            ):
                end = rng.randint(start, max_end)
                replacement = random_text(rng, rng.choice([2, 30]))
                edits.append((doc_id, start, end - start, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        edited_df = apply_edits(
            attach_edits(trees_df, make_df(spark, EDITS_SCHEMA, edits)),
            tokenizer,
            leaf_chars,
        )
        trees_df = materialize_parquet(edited_df)
        counts = rows(trees_df.orderBy("doc_id").select("text", "n_tokens"))
        assert counts == [(text, len(plain_encode(text))) for text in texts]


def test_applies_edge_case_edits_with_bounded_reencoding(
    spark, tokenizer, plain_encode
):
    long_text = prose(1, 20_000)
    docs = documents(spark, [long_text, "abcdef", "abc", None, None, "same"]).coalesce(
        1
    )
    edits = [(0, 5000, 3, "new"), (0, 5000, 3, "new"), (1, 1, 3, "X"), (1, 2, 3, "Y")]
    edits += [
        (2, -5, 6, None),
        (2, 99, 9, "!"),
        (2, None, 1, "?"),
        (3, 0, None, "born"),
    ]
    edits += [(None, 0, 1, "lost"), (77, 0, 1, "lost")]
    trees_df = attach_edits(
        with_token_trees(docs, tokenizer), make_df(spark, EDITS_SCHEMA, edits)
    )
    result = apply_edits(trees_df, tokenizer).toArrow().sort_by("doc_id").to_pydict()
    expected_texts = [
        long_text[:5000] + "new" + long_text[5003:],
        "aXYf",
        "bc!",
        "born",
        None,
        "same",
    ]
    assert result["text"] == expected_texts
    assert result["n_tokens"] == [len(plain_encode(text)) for text in expected_texts]
    assert result["n_chars_encoded"][0] < 600 and result["n_chars_encoded"][-1] == 0


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffled"), [(10**6, False), (1000, True)]
)
def test_edits_below_broadcast_threshold_avoid_shuffle(
    spark, tokenizer, broadcast_bytes, shuffled
):
    trees_df = with_token_trees(documents(spark, ["one", "two"]), tokenizer)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = attach_edits(
            trees_df,
            make_df(spark, EDITS_SCHEMA, [(1, 0, 2, "o" * 1000)]),
            broadcast_bytes,
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        texts = dict(rows(apply_edits(joined_df, tokenizer).select("doc_id", "text")))
    assert texts == {0: "one", 1: "o" * 1001}
    assert ("Exchange hashpartitioning" in plan) == shuffled


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer, plain_encode):
    trees_df = with_token_trees(
        odd_docs.withColumn("n_tokens", F.lit("stale")), tokenizer
    )
    expected = [
        (len(plain_encode(row[1])), *["mine"] * len(CONFLICTING_COLUMNS))
        for row in edge_case_rows()
    ]
    assert rows(trees_df.select("n_tokens", *CONFLICTING_COLUMNS)) == expected
    assert rows(with_token_trees(no_docs, tokenizer)) == []


def test_rejects_stale_token_tree(spark, tokenizer):
    trees_df = with_token_trees(documents(spark, ["old"]), tokenizer)
    trees_df = trees_df.withColumn("text", F.lit("newer"))
    with pytest.raises(PythonException, match="changed after its tree"):
        apply_edits(
            attach_edits(trees_df, make_df(spark, EDITS_SCHEMA, [])), tokenizer
        ).collect()
