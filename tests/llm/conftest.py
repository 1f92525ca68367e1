import pytest
from tokenizers import Tokenizer

from logtally.llm import corpus
from logtally.llm.bpe import BytePairVocabulary


@pytest.fixture(scope="session")
def byte_pairs() -> BytePairVocabulary:
    return BytePairVocabulary(corpus.vocabulary_path(corpus.BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the reference tokenizer whose output the encoder must match."""
    return Tokenizer.from_file(corpus.vocabulary_path(corpus.BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def sentencepiece_path() -> str:
    return corpus.vocabulary_path(corpus.SENTENCEPIECE_FILE)
