"""Input rows shared by the tests of the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
