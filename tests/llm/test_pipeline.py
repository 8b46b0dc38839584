"""The corpus pipeline on tables with NULLs, repeated rows and repeated keys."""

import corpus_pipeline
from quibble.operators.staging import Staging


def test_every_stage_keeps_what_it_should(spark, odd):
    staging = Staging(spark, "pipeline-test")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = staging.write(stage(spark, docs, odd))
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name == "near-duplicate removal":
            assert docs.select("doc_id", "text").distinct().count() == counts[-1]
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] == counts[5] > 0.8 * counts[0]
    assert docs.where("not exact").count() == 0
