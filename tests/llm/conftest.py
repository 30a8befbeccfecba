"""Fixtures for the corpus operators."""

import base64
from pathlib import Path

import pytest
import tiktoken

from tallymine.llm.bpe import SPLIT_PATTERN
from tallymine.llm.queries import BYTE_RANKS_FILE, get_tokenizer_path
from tests.llm.corpus import make_documents_df


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def library_bpe():
    entries = map(
        bytes.split, Path(get_tokenizer_path(BYTE_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
