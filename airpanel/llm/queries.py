"""Jobs that apply the corpus operators to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.llm.decontaminate import benchmark_overlaps
from airpanel.llm.neighbours import nearest_neighbours
from airpanel.llm.pieces import PieceVocabulary, decode_ids, encode_texts
from airpanel.llm.quality import fit_quality, quality_scores
from airpanel.llm.shard import hilbert_shards
from airpanel.llm.simhash import near_duplicates
from airpanel.llm.substrings import without_repeated_passages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_vocabulary(folder: str | None = None) -> PieceVocabulary:
    """The 32,000-piece vocabulary of the tokenizer folder (default: environment variable TOKENIZER_DIR)."""
    return PieceVocabulary.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, also with some words replaced."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to its text."""
    vocabulary = piece_vocabulary()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    rows = _table(spark, folder, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), 10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents with equal row counts, each a run along the metadata curve."""
    return hilbert_shards(_table(spark, folder, "documents"), 8, ["source", "lang", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles link at four or fewer bits."""
    return near_duplicates(_table(spark, folder, "documents"), 4, 4).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by rules learned without the third of the labels that is held out."""
    docs, held_out = _table(spark, folder, "documents"), F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    rules = fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return quality_scores(docs.select("doc_id", "text"), rules).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left once passages of 35 or more words that occur elsewhere are gone."""
    return without_repeated_passages(_table(spark, folder, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
