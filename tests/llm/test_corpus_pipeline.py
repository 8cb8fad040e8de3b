"""The whole pipeline: every stage keeps the columns, and its decisions hold in the result."""

import corpus_pipeline
from crewlens.llm import decontaminate, simhash
from crewlens.sources.tables import read_table


def test_pipeline_result(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    result = corpus_pipeline.run(spark, sf_dir)
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert result.count() > 300
    kept = result.select(docs.columns).distinct()
    assert kept.join(docs, docs.columns).count() == kept.count()
    assert simhash.near_duplicates(kept).where("doc_id <> component_id").isEmpty()
    report = decontaminate.contamination_report(kept, read_table(spark, sf_dir, "benchmark"))
    assert report.where("contaminated").isEmpty()


def test_stages_accept_an_empty_table(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_dir).count() == 0, name
