"""All stages of the corpus pipeline together, on odd rows and on empty tables."""

import tempfile

import corpus_pipeline


def _run(spark, docs, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


def test_odd_rows_pass_all_stages(spark, odd_docs):
    packed = _run(spark, odd_docs, [(1, 1, 0), (7, None, None), (None, 1, 1)]).toPandas()
    # of the copies 4 and 5, of 7 and 8, and of the repeated row 7, one stays; mixing may repeat or leave out documents
    assert packed.length.between(1, 2048).all()
    assert not {5, 8} & set(packed.doc_id.dropna())
    assert packed.groupby("sequence_id").length.sum().max() <= 2048


def test_empty_tables_pass_all_stages(spark, no_docs):
    assert _run(spark, no_docs, []).count() == 0
