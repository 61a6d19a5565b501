"""Stages of the corpus pipeline over small odd tables."""

import corpus_pipeline
from tests.llm.conftest import PLAIN


def test_rows_without_an_id_pass_the_quality_stage(spark, tmp_path):
    # Clean text and symbol noise, made up for the test.
    rows = [(i if i % 3 else None, PLAIN if i % 4 else "%% $$ ## " * 20) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(i, int(i % 4 > 0), 0) for i in range(240) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.good_documents(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect() if r.text == PLAIN)


def test_one_row_of_a_near_duplicate_group_stays(spark, tmp_path):
    docs = spark.createDataFrame([(None, PLAIN), (7, PLAIN), (7, PLAIN), (8, PLAIN), (None, "no id and no copy"), (None, "twice"),
                                  (None, "twice")], "doc_id long, text string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, PLAIN), (None, "no id and no copy"), (None, "twice")], key=str)


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    items = [(1, "the"), (2, " ".join(PLAIN.split()[:10])), (3, "clean text")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, PLAIN), (2, "the clean text"), (3, " ".join(PLAIN.split()[1:])), (None, "the")], "doc_id long, text string")
    kept = corpus_pipeline.without_benchmark_text(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == {2, 3, None}
