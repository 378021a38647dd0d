import corpus_pipeline
from franchise.llm.queries import tokenizer_path
from tests.llm.rows import documents, prose


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    # The credential is made up.
    texts = [prose(1, 200), prose(1, 200), None, "123 456", prose(2, 50) + " " + prose(9, 20), prose(3, 100) + ' token = "4f3e2d1c0b9a8877665544332211ffee"']
    docs = documents(spark, texts).drop("id", "hash")
    spark.createDataFrame([(1, prose(9, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{0, 1, 4, 5}, {0, 4, 5}, {0, 5}, {0, 5}]
    last = {r.doc_id: r for r in docs.collect()}[5]
    assert "4f3e" not in last.text and last.n_chars == len(last.text)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 5} and tokenizer_path()


def test_rows_without_ids_labels_or_company(spark, tmp_path):
    shape = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(None, prose(1, 60)), (None, prose(2, 60)), (7, prose(3, 60)), (7, prose(3, 60)), (7, prose(4, 60) + " yes"), (None, prose(5, 60) + " " + prose(9, 20)),
            (8, None), (9, "12")]
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], shape)
    spark.createDataFrame([(1, "yes"), (2, prose(9, 20)), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table, left in ((docs, [0, 1, 2, 4]), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES[:4]:
            table = stage(spark, table, str(tmp_path))
        assert sorted((r.doc_id or 0, r.text) for r in table.collect()) == sorted((rows[i][0] or 0, rows[i][1]) for i in left)
        assert (corpus_pipeline.pack_windows(spark, table, str(tmp_path)).count() > 0) == bool(left)
