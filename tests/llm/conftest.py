import pandas as pd
import pytest


@pytest.fixture(scope="session")
def documents(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id")


@pytest.fixture(scope="session")
def pages(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/pages.parquet").set_index("page_id")
