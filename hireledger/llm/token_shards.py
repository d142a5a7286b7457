"""Binary shards of token ids, stored in training order for sequential reads.

Documents are terminated with the end-of-text id, ordered by a keyed hash and concatenated into
one stream, which is split into fixed-length sequences. A keyed Feistel permutation assigns each
sequence its slot in the training order, with no sort or lookup table. Each task writes one range
of slots, so slot ``s`` has a fixed offset in a known file, and training can resume there.

The same documents and key produce identical bytes regardless of input partitioning.
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm.tasks import (
    Columns,
    map_batches,
    slice_texts,
    slices_by_size,
    with_derived_columns,
)
from hireledger.llm.tokenizer import ENCODE_BYTES, Tokenizer
from hireledger.storage.files import FileSystem

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192

_ROUNDS = 6
_MANIFEST = "manifest.json"
_PIECES_SCHEMA = "slot bigint, start bigint, doc_ids array<bigint>, packed binary"
_INDEX_SCHEMA = (
    "slot bigint, shard int, byte_offset bigint, sequence bigint, n_tokens int,"
    " doc_ids array<bigint>, crc32 bigint"
)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def permuted(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` defined by ``key``.

    A Feistel network permutes the range up to the next power of four. Out-of-range results are
    permuted again until they are in range (cycle walking), taking under four passes on average.
    """
    if ((indices < 0) | (indices >= size)).any():
        raise ValueError(f"only the numbers below {size} have a slot")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(b"%d" % key).digest(8 * _ROUNDS), "<u8"
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] % 2**half_bits
        for round_key in round_keys:
            left, right = (
                right,
                left ^ _splitmix64_finalize(right ^ round_key) % 2**half_bits,
            )
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a folder of shards, saved there as a JSON manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def n_sequences(self) -> int:
        """The number of slots. The stream's last sequence is padded with end-of-text ids."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of files. All but the last hold ``sequences_per_shard`` sequences."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def shard_path(folder: str, shard: int) -> str:
    """Return the file path of a shard."""
    return f"{folder}/shard-{shard:07d}.bin"


def _compress(payloads: Iterable[bytes]) -> list[bytes]:
    """Compress shuffle payloads with Zstandard, as Spark's default codec compresses them poorly."""
    return list(map(zstandard.ZstdCompressor().compress, payloads))


def _decompress(payloads: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, payloads.to_pylist()))


def _compress_texts(texts: pa.Array) -> Columns:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return _compress(encoded), list(map(len, encoded))


def _encode_sequence_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    starts: np.ndarray,
    layout: ShardLayout,
) -> Iterator[Columns]:
    """Tokenize one partition, split it at sequence boundaries and assign each piece its slot."""
    seq_len, n_processed = layout.sequence_length, 0
    for batch in batches:
        for row_slice in slices_by_size(batch["size"].to_numpy(), ENCODE_BYTES):
            texts = pa.array(_decompress(batch["packed"][row_slice]), pa.large_binary())
            token_ids, offsets = tokenizer.encode(texts)
            token_ids = np.insert(
                token_ids.astype(layout.dtype), offsets[1:], layout.end_of_text
            )
            doc_ends = np.cumsum(np.diff(offsets) + 1)
            start = starts[batch["stretch"][0].as_py()] + n_processed
            sequence_ids = np.arange(
                start // seq_len, (start + len(token_ids) - 1) // seq_len + 1
            )
            boundaries = np.append(
                np.maximum(sequence_ids * seq_len - start, 0), len(token_ids)
            )
            first_docs, last_docs = doc_ends.searchsorted(
                boundaries[:-1], "right"
            ), doc_ends.searchsorted(boundaries[1:])
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            yield (
                permuted(sequence_ids, layout.n_sequences, layout.key),
                start + boundaries[:-1],
                [
                    doc_ids[first : last + 1]
                    for first, last in zip(first_docs, last_docs)
                ],
                _compress(
                    token_ids[first:stop].tobytes()
                    for first, stop in pairwise(boundaries)
                ),
            )
            n_processed += len(token_ids)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, layout: ShardLayout
) -> Iterator[Columns]:
    """Write a range of slots from its sorted pieces and yield its index rows.

    Data goes to a temporary file that is renamed when complete. Task retries write identical bytes.
    """
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    decompressor = zstandard.ZstdDecompressor()
    padding = np.array(layout.end_of_text, layout.dtype)
    pieces = (
        piece
        for batch in batches
        for row_slice in slice_texts(batch["packed"])
        for piece in batch[row_slice].to_pylist()
    )
    for shard, shard_pieces in groupby(
        pieces, lambda piece: piece["slot"] // layout.sequences_per_shard
    ):
        temp_path = f"{root}/_{uuid.uuid4().hex}.draft"
        index_rows = []
        with fs.open_output_stream(temp_path) as file:
            for slot, slot_pieces in groupby(shard_pieces, itemgetter("slot")):
                slot_pieces = list(slot_pieces)
                token_bytes = b"".join(
                    decompressor.decompress(piece["packed"]) for piece in slot_pieces
                )
                n_tokens = len(token_bytes) // padding.itemsize
                token_bytes += padding.tobytes() * (layout.sequence_length - n_tokens)
                sequence_id = slot_pieces[0]["start"] // layout.sequence_length
                doc_ids = [
                    doc_id for piece in slot_pieces for doc_id in piece["doc_ids"]
                ]
                location = (slot, shard, file.tell(), sequence_id)
                index_rows.append(
                    (*location, n_tokens, doc_ids, zlib.crc32(token_bytes))
                )
                file.write(token_bytes)
        fs.move(temp_path, shard_path(root, shard))
        yield list(zip(*index_rows))


def _count_partition_tokens(
    docs_df: DataFrame, tokenizer: Tokenizer, n_partitions: int
) -> np.ndarray:
    counts_df = with_derived_columns(
        docs_df,
        lambda texts: [tokenizer.count(texts) + 1],
        "size bigint",
        ["text"],
        ENCODE_BYTES,
    )
    token_counts = dict(counts_df.groupBy("stretch").sum("size").collect())
    return np.array(
        [token_counts.get(partition_id, 0) for partition_id in range(n_partitions)]
    )


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
) -> ShardLayout:
    """Write the shards of ``docs_df`` to a new ``folder``, then the index, then the manifest.

    Every row is written in full, including duplicates. A null or empty text produces only the
    end-of-text id, and empty input produces no shards. ``folder`` may be on any file system that
    both Spark and Arrow can access. Ids take two bytes if the vocabulary allows, otherwise four.

    ``docs_df`` is scanned twice: counting tokens first is cheaper than storing a third copy of
    them. The job fails without writing a manifest if the two scans differ in size.
    """
    spark = docs_df.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)

    # Split the stream into equal hash ranges (the "stretch" column), one per shuffle partition.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed_df = docs_df.selectExpr(
        "doc_id", "text", f"xxhash64({key:d}L, doc_id, text) AS place"
    )
    partition_sql = f"int(shiftright((shiftright(place, 32) + {2**31}) * {n_partitions}, 32)) AS stretch"
    hashed_df = hashed_df.selectExpr("*", partition_sql)
    token_counts = _count_partition_tokens(hashed_df, tokenizer, n_partitions)
    dtype = "<u2" if tokenizer.end_of_text < 2**16 else "<u4"
    layout = ShardLayout(
        int(token_counts.sum()),
        sequence_length,
        sequences_per_shard,
        dtype,
        tokenizer.end_of_text,
        key,
    )

    sorted_docs_df = (
        with_derived_columns(hashed_df, _compress_texts, "packed binary, size int")
        .drop("text")
        .repartitionById(n_partitions, "stretch")
        .sortWithinPartitions("place", "doc_id", "packed")
    )
    encode_partition = partial(
        _encode_sequence_pieces,
        tokenizer=tokenizer,
        starts=np.cumsum(token_counts) - token_counts,
        layout=layout,
    )
    pieces_df = (
        map_batches(sorted_docs_df, encode_partition, _PIECES_SCHEMA)
        .repartitionById(
            max(layout.n_shards, 1), F.expr(f"int(slot div {sequences_per_shard:d})")
        )
        .sortWithinPartitions("slot", "start")
    )
    fs.make_folder(folder)
    write_partition = partial(_write_shard, folder=fs.uri(folder), layout=layout)
    map_batches(pieces_df, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    written_counts = (
        read_index(spark, folder)
        .selectExpr("count(*)", "coalesce(sum(n_tokens), 0)")
        .first()
    )
    if tuple(written_counts) != (layout.n_sequences, layout.n_tokens):
        raise RuntimeError(f"the documents changed while {folder} was being written")
    manifest = json.dumps(asdict(layout), indent=1)
    fs.publish_text(f"{folder}/{_MANIFEST}", f"{folder}/_{_MANIFEST}.draft", manifest)
    return layout


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each slot's file location, stream position, document ids and checksum."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order from ``first_slot``, for a data loader.

    ``folder`` is an absolute path or a URI. No Spark session is needed.
    """
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    with fs.open_input_stream(f"{root}/{_MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(shard_path(root, shard)) as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while sequence := file.read(layout.stride):
                yield np.frombuffer(sequence, layout.dtype)
