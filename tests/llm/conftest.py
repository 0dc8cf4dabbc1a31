import pytest
from tokenizers import Tokenizer

from airside.llm.jobs import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_path():
    return default_tokenizer()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text into token IDs with the tokenizers library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
