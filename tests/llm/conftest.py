import pytest
from tokenizers import Tokenizer

from tarnworks.llm.byte_pairs import default_tokenizer_path


@pytest.fixture(scope="session")
def encode():
    """Provide a reference encoder that maps a whole text to token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
