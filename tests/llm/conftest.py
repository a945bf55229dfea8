"""Shared fixtures for the corpus operator tests."""

import pytest

from commentmill.llm import latent_space
from commentmill.runtime.sizing import create_local_df
from tests.llm.texts import CLASHING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with the operators' internal columns."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CLASHING_COLUMNS)]
    )
    return create_local_df(
        spark, [(*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS], schema
    ).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture
def fitted_passages(monkeypatch):
    """Record the number of passages each latent space is fitted on during the test."""
    counts = []
    term_directions = latent_space.term_directions

    def spy_term_directions(passages, *args):
        counts.append(passages.count())
        return term_directions(passages, *args)

    monkeypatch.setattr(latent_space, "term_directions", spy_term_directions)
    return counts
