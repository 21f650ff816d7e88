"""Fixtures for the corpus operator tests."""

import pytest
import tiktoken
from hypothesis import settings

from barrelbook.llm.bpe import read_ranks
from barrelbook.llm.pretokens import PATTERN

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks):
    return tiktoken.Encoding(
        "whole texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
