"""The stages of the corpus pipeline, written and read again between each other."""

import corpus_pipeline
from chemsift.llm import mixing


def test_mixed_order_outlasts_several_files(spark, make_docs, scratch, monkeypatch):
    # Uneven lengths, so that the order of the files' sizes is not that of their names.
    docs = make_docs([(i, f"text {i} " * (1 + i * i % 97), "en", f"s{i % 3}") for i in range(400)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    order = [r["doc_id"] for r in mixing.mix(docs).orderBy("slot", "place").collect()]
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokens = corpus_pipeline.run(spark, scratch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tokens.inputFiles()) > 1
    assert [r["doc_id"] for r in tokens.orderBy("position").collect()] == order
