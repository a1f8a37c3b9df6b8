import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from texts import documents, frame


@pytest.fixture(scope="session")
def rows():
    return documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return frame(spark, rows).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])
