import pytest
from tokenizers import Tokenizer

from batchlens.llm.tokenizer import Vocabulary
from tests.llm.corpora import load_docs


@pytest.fixture(scope="session")
def word_bpe() -> Vocabulary:
    return Vocabulary.read("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_bpe() -> Vocabulary:
    return Vocabulary.read("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that passes the full text to the ``tokenizers`` library."""
    tokenizer_cache = {}

    def encode(vocabulary: Vocabulary, text: str | None) -> list[int]:
        if vocabulary not in tokenizer_cache:
            tokenizer_cache[vocabulary] = Tokenizer.from_buffer(vocabulary.content)
        return (
            tokenizer_cache[vocabulary].encode(text or "", add_special_tokens=False).ids
        )

    return encode


@pytest.fixture(scope="session")
def small_corpus(small_data) -> list[tuple[int, str]]:
    return load_docs(small_data)


@pytest.fixture
def spread_out(spark):
    """Yield the session with AQE coalescing off, so small shuffles span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield spark
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
