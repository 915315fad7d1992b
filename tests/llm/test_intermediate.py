"""Tables written on the way to a result go when the result is stored; all others stay."""

import os

from metroframe.llm.exact_dedup import exact_duplicates
from metroframe.llm.intermediate import new_table, removed_after


def test_only_tables_of_the_block_are_removed(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, None)], "doc_id long, text string")
    outside = new_table(spark, "outside")
    docs.write.parquet(outside)
    with removed_after(spark):
        inside = new_table(spark, "inside")
        docs.write.parquet(inside)
        new_table(spark, "never-written")
        stored = exact_duplicates(docs).checkpoint()
        assert os.path.isdir(inside.removeprefix("file:"))
    assert not os.path.exists(inside.removeprefix("file:")) and os.path.isdir(outside.removeprefix("file:"))
    assert {r.doc_id: r.keep_id for r in stored.collect()} == {1: 1, 2: 1, 3: 3}
