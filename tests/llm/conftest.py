"""Fixtures for the corpus tests."""

import pytest

from neighborframe.llm.jobs import VOCABULARY_FILE
from neighborframe.llm.subwords import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(VOCABULARY_FILE)
