"""The stages in order over the small tables."""

import corpus_pipeline
from telemetra.llm.tables import read, stored


def test_stages_keep_columns_and_good_documents(spark, odd_dir):
    docs = source = read(spark, odd_dir, "documents")
    good = {r.doc_id for r in read(spark, odd_dir, "labels").where("quality = 1").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir), "test")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "packing" or (docs.columns == source.columns and docs.dtypes == source.dtypes)
    words = {r.doc_id: len((r.text or "").split()) for r in source.collect()}
    clean = {i for i in good if words[i] >= 60}
    assert len(clean & kept["quality rules"]) >= 0.99 * len(clean)
    assert 1 < len(kept["near-duplicates"]) < len(kept["quality rules"])
    assert kept["packing"] == kept["source mix"] <= kept["repeated passages"] <= kept["near-duplicates"]


def test_empty_table(spark, odd_dir):
    docs = read(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir), "test")
    assert docs.count() == 0
