"""The stages' decisions take effect, and clean documents pass."""

import os

import corpus_pipeline
from flowlens.llm.shared import table


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    # Made up for the test: an odd row of each kind.
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "12 -- 34", "en", "x", 8),
                                 (10**6 + 2, "", None, None, 0), (None, "Mail jo.doe7@mail7.example.com now", "en", None, 1)],
                                docs.schema)
    kept, counts = docs.unionByName(odd), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns
        counts.append(kept.count())
    n = docs.count()
    assert counts == sorted(counts, reverse=True) and counts[0] <= n + 1 and counts[-1] > 0.6 * n
    assert kept.where("text like '%@mail7.example.com%'").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert pieces.where("sample = 1").count() == counts[-1]


def test_documents_without_labels_stay(spark):
    texts = ["Plain words", "слова", None, "", "12 -- 34"]
    schema = "doc_id long, text string, lang string"
    unlabelled = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], schema)
    without_ids = spark.createDataFrame([(None, t, "en") for t in texts], schema)
    for docs in (unlabelled, without_ids):
        kept = corpus_pipeline.keep_recognised_language(spark, docs, "")
        assert sorted(r.text for r in kept.collect()) == texts[:2]


def test_run_writes_every_stage(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).where("sample = 1").count() > 100
