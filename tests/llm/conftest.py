"""Shared data fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from cardloom.sources.tables import table_path


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return pq.read_table(table_path(data_dir, "documents")).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents):
    return {row["doc_id"]: row["text"] for row in sample_documents}


@pytest.fixture(scope="session")
def sample_labels(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(table_path(data_dir, "labels")).to_pylist()
    }
