"""Fixtures that load sample tables as Python rows for computing expected results."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
