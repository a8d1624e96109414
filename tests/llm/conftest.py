import pyarrow.parquet as pq
import pytest

from rosterlake.llm.encoding import tokenizer_path
from rosterlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the rows of the documents table, sorted by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path(WORD_TOKENIZER)
