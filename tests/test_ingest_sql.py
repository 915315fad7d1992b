"""Landed-record conforming and the read-only ingestion queries agree with their reference SQL."""

import pytest

from metroframe.plans import ingest
from metroframe.plans.ingest_sql import INGEST_SQL
from tests.rows import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(INGEST_SQL))
def test_ingest_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(ingest, name)(spark, data_dir)
    res = duck(data_dir).execute(INGEST_SQL[name])
    assert [d[0] for d in res.description] == df.columns
    assert_same_rows(df.collect(), res.fetchall())
