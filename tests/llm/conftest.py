import pandas as pd
import pytest

from claimrisk.llm import queries, tokenizing


@pytest.fixture(scope="session")
def sample_documents(medium_data) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_data}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="session")
def sample_labels(medium_data) -> pd.DataFrame:
    return pd.read_parquet(f"{medium_data}/labels.parquet").set_index("doc_id")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return tokenizing.resolve_tokenizer_path(queries.TOKENIZER_FILE)
