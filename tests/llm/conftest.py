"""Small corpora shared by the corpus operator tests. All texts are synthetic."""

import os

import pytest

from tests.llm.plain import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, EDGE_CASE_SCHEMA


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame(
        "doc_id bigint, text string", list(enumerate(texts))
    ).coalesce(3)


@pytest.fixture(scope="session")
def odd_documents(frame):
    """Return edge-case documents with columns that collide with the operators' internal columns."""
    schema = ", ".join(
        [EDGE_CASE_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return frame(
        schema, [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCUMENTS]
    ).coalesce(3)


@pytest.fixture(scope="session")
def no_documents(frame):
    return frame(EDGE_CASE_SCHEMA, [])
