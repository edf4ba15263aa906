from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("row", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of texts numbered from 0, with an extra column whose name operators use inside."""

    def make(texts: list[str | None]):
        return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENT).repartition(3)

    return make
