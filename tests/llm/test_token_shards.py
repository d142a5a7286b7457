"""Test the shuffle permutation and lossless round trips through token shards."""

import zlib
from collections import Counter

import numpy as np
import pytest

from hireledger.llm.token_shards import (
    permuted,
    read_index,
    read_sequences,
    write_token_shards,
)
from tests.helpers import rows, settings
from tests.llm.corpus import documents, edge_case_rows, prose


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permuted(np.arange(size), size, key=7)) == list(range(size))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(5000)
    first, second = (permuted(indices, 5000, key) for key in (1, 2))
    assert (first == second).sum() < 10 and abs(
        np.corrcoef(indices, first)[0, 1]
    ) < 0.05
    assert permuted(indices[77:99], 5000, 1).tolist() == first[77:99].tolist()
    assert 10**12 < permuted(indices, 10**13, 1).max() < 10**13


def test_edge_case_rows_round_trip(spark, odd_docs, tokenizer, plain_encode, tmp_path):
    output_dir = str(tmp_path / "with space")
    layout = write_token_shards(odd_docs, output_dir, tokenizer, 5, 64, 1500)
    sequences = list(read_sequences(output_dir))
    index = sorted(read_index(spark, output_dir).collect())
    assert layout.n_shards > 1 and [row.slot for row in index] == list(
        range(len(sequences))
    )
    assert [row.crc32 for row in index] == list(map(zlib.crc32, sequences))
    assert all(
        divmod(row.slot, 1500) == (row.shard, row.byte_offset / 128) for row in index
    )

    restored_docs, token_buffer = [], []
    for row in sorted(index, key=lambda row: row.sequence):
        doc_ids = iter(row.doc_ids)
        for token in sequences[row.slot][: row.n_tokens].tolist():
            token_buffer.append(token)
            if token == tokenizer.end_of_text:
                restored_docs.append((next(doc_ids), *token_buffer[:-1]))
                token_buffer = []
    assert Counter(restored_docs) == Counter(
        (row[0], *plain_encode(row[1])) for row in edge_case_rows()
    )
    for slot in (1499, 1500, 1501, len(sequences) + 5):
        assert np.array_equal(list(read_sequences(output_dir, slot)), sequences[slot:])


def test_shard_bytes_are_independent_of_partitioning(spark, tokenizer, tmp_path):
    docs = documents(spark, [prose(seed, seed % 40) for seed in range(300)])
    write_token_shards(docs, str(tmp_path / "a"), tokenizer, 1, 32, 200)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_token_shards(
            docs.repartition(2), str(tmp_path / "b"), tokenizer, 1, 32, 200
        )
    shards_a, shards_b = (sorted((tmp_path / name).glob("*.bin")) for name in "ab")
    assert shards_a and [file.read_bytes() for file in shards_a] == [
        file.read_bytes() for file in shards_b
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, no_docs, tokenizer, tmp_path):
    output_dir = str(tmp_path / "shards")
    assert write_token_shards(no_docs, output_dir, tokenizer).n_shards == 0
    assert list(read_sequences(output_dir)) == rows(read_index(spark, output_dir)) == []
    with pytest.raises(FileExistsError):
        write_token_shards(no_docs, output_dir, tokenizer)
