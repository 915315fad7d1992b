"""Staged tables and marts agree with their reference SQL on the sample tables."""

import pytest

from metroframe.operators.models_sql import MODEL_SQL
from metroframe.plans import models
from tests.rows import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
def test_model_matches_sql(spark, sf001, name):
    df = getattr(models, name)(spark, sf001)
    con = duck(sf001)
    res = con.execute(MODEL_SQL[name])
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    assert_same_rows(df.collect(), res.fetchall())


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
def test_model_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(models, name)(spark, odd)
    assert_same_rows(df.collect(), duck(odd).execute(MODEL_SQL[name]).fetchall())
