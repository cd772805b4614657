"""The chained corpus stages on the sample tables, each judged on what its predecessor kept."""

import corpus_pipeline
from pyspark.sql import functions as F

from scribeflow.llm import decontaminate, near_duplicates, toxicity
from scribeflow.llm.queries import table


def test_each_stage_works_on_what_the_last_one_kept(spark, odd, scratch):
    docs = table(spark, odd, "documents")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, odd).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        assert kept.columns == columns
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).count() == 0
        if name == "toxicity":
            judged = toxicity.toxic_documents(docs, table(spark, odd, "labels"))
            gone = judged.where("predicted = 1").select("doc_id").distinct()
            assert kept.join(gone, "doc_id", "left_semi").count() == 0 and kept.count() == docs.join(gone, "doc_id", "left_anti").count()
        if name == "near_duplicates":
            groups = near_duplicates.duplicate_groups(docs)
            assert kept.select("doc_id").distinct().count() == groups.where("kept").select("doc_id").distinct().count()
        if name == "decontamination":
            assert decontaminate.contamination(kept, table(spark, odd, "benchmark")).where("contaminated").count() == 0
        if name == "secrets":
            assert kept.count() == docs.count() and kept.select("text").exceptAll(docs.select("text")).count() > 0
        left.append(kept.count())
        docs = kept
    assert left == sorted(left, reverse=True) and left[-1] > 100

    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
