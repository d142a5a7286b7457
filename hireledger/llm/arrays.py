"""Flat array representations of text batches for vectorized tokenization and counting."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

ASCII_SPACE = b" \t\n\v\f\r"


def byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true at ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


@dataclass(frozen=True)
class Utf8:
    """Texts in a contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        """Create a view of ``texts``, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def cut(self, boundaries: np.ndarray) -> pa.Array:
        """Return zero-copy byte slices between consecutive ascending ``boundaries``."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match ``mask``, a ``byte_mask`` lookup table."""
        return np.diff(np.searchsorted(np.flatnonzero(mask[self.data]), self.offsets))

    def runs(self, byte_classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return all maximal runs of same-class bytes, and the text index of each run.

        ``byte_classes`` maps the 256 byte values to classes. Class 0 separators are dropped.
        """
        class_ids = byte_classes[self.data]
        is_boundary = np.zeros(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_token = class_ids[boundaries[:-1]] != 0
        run_counts = np.diff(np.searchsorted(boundaries[:-1][is_token], self.offsets))
        return self.cut(boundaries).filter(is_token), np.repeat(
            np.arange(len(run_counts)), run_counts
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash for each word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]


def hash_to_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit ``keys`` to ``2 ** bits`` buckets using Fibonacci hashing."""
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(
        np.int64
    )


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def damped_counts(
        cls, rows: np.ndarray, keys: np.ndarray, bits: int, height: int
    ) -> "Sparse":
        """Build a row-sorted matrix of square-root counts of ``keys`` per row and hash bucket."""
        flat_indices, counts = np.unique(
            rows << bits | hash_to_buckets(keys, bits), return_counts=True
        )
        return cls(
            flat_indices >> bits, flat_indices & (2**bits - 1), np.sqrt(counts), height
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        return np.bincount(self.rows, values, self.height).astype(float)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the dense vector ``weights``."""
        return self.row_sums(weights[self.columns] * self.values)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense ``matrix`` in a single pass. Entries must be sorted by row."""
        product = np.empty((self.height, matrix.shape[1]))
        row_offsets = np.searchsorted(self.rows, np.arange(self.height + 1)).tolist()
        for row, (start, stop) in enumerate(pairwise(row_offsets)):
            weights = matrix.take(self.columns[start:stop], axis=0).astype(float)
            product[row] = np.einsum("i,ij->j", self.values[start:stop], weights)
        return product

    def with_unit_rows(self) -> "Sparse":
        """Return a new matrix with every non-empty row L2-normalized."""
        return replace(
            self, values=self.values / np.sqrt(self.row_sums(self.values**2))[self.rows]
        )


@dataclass(frozen=True)
class PatchedColumns:
    """A matrix stored as a shared ``base`` column and one ``(rows, values)`` patch per column."""

    base: np.ndarray
    patches: tuple[tuple[np.ndarray, np.ndarray], ...]

    def __getitem__(self, key: tuple[np.ndarray, slice]) -> np.ndarray:
        """Return the dense submatrix for an array of distinct row indices and a column slice."""
        rows, patches = key[0], self.patches[key[1]]
        # Writes to unselected rows go to an extra last row, which is discarded.
        row_positions = np.full(len(self.base), len(rows))
        row_positions[rows] = np.arange(len(rows))
        dense = np.empty((len(rows) + 1, len(patches)), self.base.dtype)
        dense[:-1] = self.base[rows, None]
        for column, (patch_rows, values) in zip(dense.T, patches):
            column[row_positions.take(patch_rows)] = values
        return dense[:-1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of ``scores`` to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
