"""Fixtures for the corpus tests."""

import base64

import pytest
import tiktoken

from hireledger.llm.tokenizer import Tokenizer
from hireledger.operators import skew
from tests.helpers import make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def plain_encode(tokenizer):
    """Return a whole-text reference encoder with the same vocabulary and the GPT-2 pattern."""
    lines = map(bytes.split, tokenizer.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    encoding = tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, edge_case_rows())
    ).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
