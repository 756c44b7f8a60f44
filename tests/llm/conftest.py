import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Path to the sample corpus: 1,000 documents, with labels and benchmark items."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir():
    """Path to a corpus ten times the size of ``corpus_dir``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
