import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()), T.StructField("h", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) or longer tuples; column h clashes with a name that operators use."""

    def make(rows):
        return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: words(seed, count) gives a text of its own for each seed."""
    import random

    def words(seed, count=120):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(("ka", "lo", "mi", "ten", "ra", "su", "vel")) for _ in range(draw.randint(1, 4))) for _ in range(count))

    return words


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
