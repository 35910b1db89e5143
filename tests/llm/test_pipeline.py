"""The pipeline keeps clean documents, drops the rest, and bears odd rows."""

import corpus_pipeline


def test_stages_over_odd_rows(spark, data_root):
    root = data_root("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = spark.createDataFrame(stage(spark, before, root).toArrow())
        assert after.columns == docs.columns, name
        assert 0.6 * before.count() < after.count() <= 1.2 * before.count(), name
        before = after
    sharded = corpus_pipeline.make_shards(spark, before, root)
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1 and sum(sizes) == before.count()


def test_run_writes_every_stage(spark, data_root):
    made = corpus_pipeline.run(spark, data_root("sf0.001"))
    assert {"doc_id", "text", "shard", "slot"} <= {*made.columns} and made.count() > 100
