import pytest
from tokenizers import Tokenizer

from adfunnel.llm.corpus import TOKENIZER_FILE
from adfunnel.llm.tokenization import get_vocabulary_path


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that maps a whole text to token ids using the tokenizer library directly."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
