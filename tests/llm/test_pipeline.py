"""The corpus pipeline: every stage keeps the columns of documents, and its decisions take effect."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "piece_ids"]
    assert 0.4 * docs.count() < result.count() < docs.count()
    assert result.select("doc_id").distinct().count() == result.count()


def test_near_duplicates_with_null_and_repeated_ids(spark):
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (None, c), (5, c), (6, d), (6, d), (7, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(None, a), (None, b), (3, c), (6, d), (7, e)]


def test_stages_on_odd_and_empty_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [(None, None, 1, 2, 3), (1, "", 1, 2, 3), (2, "one two three four five six", 4, 5, 6), (2, "one two three four five six", 4, 5, 6), (None, "seven", 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, id int, gone int").withColumns(
        {"n_chars": F.length("text").cast("long"), "lang": F.lit("en"), "source": F.lit(None).cast("string")})
    for name, stage in corpus_pipeline.STAGES[1:]:
        found = stage(spark, docs, folder)
        assert found.columns[:len(docs.columns)] == docs.columns and found.where("row = id - 1 and gone = id + 1").count() == found.count() > 0, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    last = {r.text: r.piece_ids for r in found.collect()}
    assert last[None] is None and last[""] == [] and last["seven"]
