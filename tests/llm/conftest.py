"""Small invented document tables with awkward rows, shared by the operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a document table from texts; ids are their positions."""

    def make(texts, **constants):
        from pyspark.sql import functions as F

        rows = [(i, t, None if i % 3 else "s") for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, SCHEMA)
        return df.withColumns({k: F.lit(v) for k, v in constants.items()})

    return make
