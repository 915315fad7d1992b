"""Quality queries agree with their reference SQL on the sample and odd-row tables."""

import pytest

from metroframe.plans import ingest, quality
from metroframe.plans.quality_sql import QUALITY_SQL
from tests.rows import assert_same_rows, duck

JOBS = {"raw_quality_gate": quality.raw_quality_gate, "feed_revision_audit": quality.feed_revision_audit,
        "high_water_marks": ingest.high_water_marks, "test_accepted_values": quality.test_accepted_values,
        "test_unique_keys": quality.test_unique_keys, "raw_suite_summary": quality.raw_suite_summary,
        "test_relationships": quality.test_relationships, "test_not_null": quality.test_not_null}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_quality_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, data_dir)
    res = duck(data_dir).execute(QUALITY_SQL[name])
    assert [d[0] for d in res.description] == df.columns
    assert_same_rows(df.collect(), res.fetchall())
