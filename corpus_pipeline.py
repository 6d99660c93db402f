"""Clean a text corpus in five stages: quality, repeated lines, near duplicates, benchmark leaks, piece ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm.decontaminate import without_benchmark
from airpanel.llm.lines import without_repeated_lines
from airpanel.llm.pieces import encode_texts
from airpanel.llm.quality import fit_quality, quality_scores
from airpanel.llm.queries import piece_vocabulary
from airpanel.llm.simhash import near_duplicates
from airpanel.session import brief_shuffles, materialize, scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules, learned from the labels table, take for poor text.

    Null and empty texts are scored like any other; repeated rows stay or go together.
    """
    rules = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_scores(docs, rules).where("quality_score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one; a document of which nothing is left goes.

    Null and empty texts stay. Rows that repeat an id count as one document.
    """
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id count as one document, of which one row is compared and may stay. Rows with a
    null id are documents of their own; one stays if no document with an id is in its group.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))  # no other column can clash
    rows = materialize(numbered, spark, "numbered_documents").select("row", "doc.doc_id", "doc.text", "doc")
    repeated = materialize(rows.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.min("row").alias("first"), F.count("*").alias("rows")).where("rows > 1"), spark, "repeated_ids")
    once = rows.join(repeated, F.expr("doc_id = id and row <> first"), "left_anti")
    groups = near_duplicates(once, 4, 4, "row").join(rows.select("row", "doc_id"), "row")
    kept = groups.groupBy("component_id").agg(F.min(F.expr("struct(doc_id is null, doc_id, row)")).alias("kept")).select("kept.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts stay."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's piece ids: none for an empty text, null for a null one."""
    return encode_texts(docs, piece_vocabulary())


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with brief_shuffles(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
