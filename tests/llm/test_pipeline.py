"""The whole pipeline on a small corpus."""

import corpus_pipeline
from footfall.llm.store import documents, stored
from tests.llm.samples import odd_documents


def test_every_stage_keeps_a_part_of_the_rows(spark, tables):
    folder = str(tables / "sf0.01")
    docs = stored(documents(spark, folder).unionByName(
        odd_documents(spark).select("doc_id", "text", "lang", "source", "n_chars")), "raw")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), name)
        assert kept.columns == columns and 0 < kept.count() <= docs.count()
        assert kept.exceptAll(docs).isEmpty()
        docs = kept
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(100)]
    changed = words[:30] + ["new"] + words[31:60] + ["new"] + words[61:]  # 86 of 106 shingles in common
    more = changed[:15] + ["more"] + changed[16:]  # 81 of 111 with the first text
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    apart = spark.createDataFrame([(1, " ".join(words)), (3, " ".join(more))], "doc_id long, text string")
    assert corpus_pipeline.drop_near_copies(spark, apart, "").count() == 2
