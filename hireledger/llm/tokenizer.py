"""Vectorised byte-level BPE tokenization using a public merge ranks file."""

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from hireledger.llm.arrays import ASCII_SPACE, Utf8, byte_mask

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# Larger batches have a higher share of repeated words, which cost almost nothing to encode.
ENCODE_BYTES = 2**22

# The standard byte-level BPE pre-token pattern, made possessive so that long runs need no stack.
# Whitespace must leave its last character for the next word, so it is matched in bounded chunks.
_PRE_TOKEN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|\s++$|(?>\s{1,1000}(?=\s))+|\s"
)

_SPACES = [
    chr(code_point).encode()
    for code_point in range(0x3001)
    if chr(code_point).isspace()
]
_IS_SPACE = byte_mask(ASCII_SPACE)
_IS_NON_SPACE_START = ~byte_mask(bytes(space[0] for space in _SPACES))
_IS_NON_SPACE_END = ~byte_mask(bytes(space[-1] for space in _SPACES))


@lru_cache(maxsize=2)
def _load_encoding(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Return the encoder and each token's byte length, cached per Python process."""
    lines = map(bytes.split, rank_file.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    token_lengths = np.zeros(len(ranks), np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    special_tokens = {"<|endoftext|>": len(ranks)}
    encoding = tiktoken.Encoding(
        "corpus",
        pat_str=_PRE_TOKEN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return encoding, token_lengths


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer serialized with its vocabulary, so executors need no copy of the ranks file."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Read a ``.tiktoken`` file; by default the multilingual one in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a .tiktoken file, or set TOKENIZER_DIR")
        return cls(
            Path(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}").read_bytes()
        )

    @cached_property
    def end_of_text(self) -> int:
        """The end-of-text id, one past the last vocabulary id. Encoding never produces it."""
        return self.rank_file.strip().count(b"\n") + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens.

        A pre-token always starts at the last space before a word, regardless of context. Texts
        are split there, and each distinct piece is encoded once.
        """
        utf8 = Utf8.of(texts)
        if not len(utf8.data):
            return np.zeros(0, np.uint32), utf8.offsets
        is_boundary = np.zeros(len(utf8.data) + 1, bool)
        is_boundary[:-2] = (
            _IS_SPACE[utf8.data[:-1]] & _IS_NON_SPACE_START[utf8.data[1:]]
        )
        is_boundary[utf8.offsets - 1] = False
        is_boundary[utf8.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = utf8.cut(boundaries).dictionary_encode()
        token_ids = self._encode_pieces(Utf8.of(pieces.dictionary)).take(pieces.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, utf8.offsets)],
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each of ``texts``."""
        return np.diff(self.encode(texts)[1])

    def _encode_pieces(self, pieces: Utf8) -> pa.LargeListArray:
        """Return each piece's token ids, batching adjacent pieces where no token can span them."""
        encoding, token_lengths = _load_encoding(self.rank_file)
        boundaries = pieces.offsets[1:-1]
        can_concat = (
            _IS_NON_SPACE_END[pieces.data[boundaries - 1]]
            & _IS_SPACE[pieces.data[boundaries]]
        )
        chunks = pieces.cut(
            np.concatenate([[0], boundaries[~can_concat], pieces.offsets[-1:]])
        )
        token_ids = np.concatenate(
            [
                encoding.encode_to_numpy(chunk.decode(), disallowed_special=())
                for chunk in chunks.to_numpy(zero_copy_only=False)
            ]
        )
        token_ends = np.cumsum(token_lengths[token_ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, pieces.offsets, "right"), token_ids
        )
