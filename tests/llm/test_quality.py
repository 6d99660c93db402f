"""Rule ensembles: held-out accuracy on the labels, and odd rows."""

from pyspark.sql import functions as F

from airpanel.llm.quality import RuleEnsemble, fit_quality, quality_scores
from airpanel.llm.queries import document_quality


def test_held_out_accuracy(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = document_quality(spark, f"{data_dir}/sf0.01")
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right >= 0.97
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "text", 7)], "doc_id long, text string, length int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    rules = fit_quality(docs, labels)
    assert isinstance(rules, RuleEnsemble) and not rules.rules
    scored = quality_scores(docs, rules)
    assert scored.columns == ["doc_id", "text", "length", "quality_score"] and scored.count() == 3
    assert fit_quality(docs, labels.limit(0)).score() is not None
    assert quality_scores(docs.limit(0), rules).count() == 0
