import pytest

from mirqam.operators.skew import join_skewed
from tests.llm.corpus import DOCUMENTS_SCHEMA, odd_documents
from tests.support import read_records, write_parquet

_LABELS_SCHEMA = "doc_id long, quality int"
_EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="session")
def documents(sample_dir):
    """Return 1,000 realistic sample documents as dictionaries."""
    return read_records(sample_dir, "documents")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of edge-case tables.

    They contain nulls in every column, duplicate rows, and both very long and empty texts.
    """
    folder = tmp_path_factory.mktemp("odd-documents")
    labels = [
        (1, 1),
        (1, 0),
        (2, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (7, 5),
        (8, 0),
        (999, 0),
    ]
    vectors = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1.0, 0.1]),
        (2, None),
        (3, [None, 1.0]),
    ]
    write_parquet(folder / "documents.parquet", odd_documents(), DOCUMENTS_SCHEMA)
    write_parquet(folder / "labels.parquet", labels, _LABELS_SCHEMA)
    write_parquet(folder / "embeddings.parquet", vectors, _EMBEDDINGS_SCHEMA)
    return str(folder)


@pytest.fixture(scope="session")
def no_documents_dir(spark, tmp_path_factory):
    """Return a directory with empty documents, labels and embeddings tables."""
    folder = tmp_path_factory.mktemp("no-documents")
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": _LABELS_SCHEMA,
        "embeddings": _EMBEDDINGS_SCHEMA,
    }
    for name, schema in schemas.items():
        write_parquet(folder / f"{name}.parquet", [], schema)
    return str(folder)


@pytest.fixture
def skewed_joins(monkeypatch):
    """Return a function that patches a module's ``join_skewed`` to record both input row counts."""
    row_counts = []

    def join_spy(df, lookup_df, *args, **kwargs):
        row_counts.append((df.count(), lookup_df.count()))
        return join_skewed(df, lookup_df, *args, **kwargs)

    def patch_module(module):
        monkeypatch.setattr(f"{module}.join_skewed", join_spy)
        return row_counts

    return patch_module
