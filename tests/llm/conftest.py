import os

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use enough partitions to parallelize every stage while keeping small jobs fast."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.leafNodeDefaultParallelism", 3)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizers")
    return os.environ["TOKENIZER_DIR"]
