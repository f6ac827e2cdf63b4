import os

import pytest
from tokenizers import Tokenizer

from stayscore.llm.tokenizer import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Function that encodes a full text to token IDs with the reference tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
