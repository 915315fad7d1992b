import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Documents from (doc_id, text) rows, with further columns whose names clash with internal ones."""

    def rows(texts, id_col="doc_id"):
        return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts],
                                     f"{id_col} long, text string, key string, id long, kept string")

    return rows
