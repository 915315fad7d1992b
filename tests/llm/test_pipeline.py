"""The corpus pipeline from documents to packed pieces, on made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    words = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    first, second = text(80), text(90)
    near = second.split()
    near[40] = "changed"
    rows = [(1, first), (2, first.replace(" ", "  ")), (3, second), (4, " ".join(near)), (5, "too short"), (6, text(60) + " mail me@example.com"),
            (7, None), (None, text(70)), (8, text(50)), (8, text(50))]
    spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path)).select(docs.columns)
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    assert kept["quality rules"] == [1, 2, 3, 4, 6, 8, 8, None]
    assert kept["exact dedup"] == [1, 3, 4, 6, 8, 8, None]
    assert kept["near dedup"] == kept["personal data"] == [1, 3, 6, 8, 8, None]
    assert not docs.where("text like '%example.com%'").count() and docs.where("n_chars <> length(text)").count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(pieces) == 6 and {p.offset for p in pieces} >= {0}
