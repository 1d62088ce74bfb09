import pandas as pd
import pytest

from tests.support import data_dir


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the data directory used for end-to-end job tests."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def documents(corpus) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{corpus}/documents.parquet").set_index("doc_id").sort_index()
    )
