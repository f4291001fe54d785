from pyspark.sql import functions as F

import corpus_pipeline
from urbanflow.llm.common import written


def test_stages_hand_over_documents(spark, documents, odd_docs):
    for start in (documents.withColumn("row", F.lit("x")), odd_docs, odd_docs.where("false")):
        docs = start
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = written(stage(spark, docs, "unused"), "test")
            assert after.columns == docs.columns
            if name != "mix":
                assert after.count() <= docs.count()
            docs = after
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "unused").count() == docs.count()


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, text), (1, text), (None, text), (2, text + " more"), (3, "something else entirely is written here"), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as _row", "'x' as component_id").repartition(3)
    kept = corpus_pipeline.distinct_documents(spark, docs, "unused")
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert sum(bool(t) and t.startswith("word") for t in texts) == 1 and sum(not t for t in texts) == 1 and len(texts) == 3
