import os

import pytest

from tests.conditions import settings


@pytest.fixture
def spark(spark):
    """Use a few partitions and small Arrow batches, so small inputs still span several of each."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the vocabularies"
    )
