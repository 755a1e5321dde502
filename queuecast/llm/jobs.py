"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder) and returns one table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm import (
    alignment, decontaminate, linededup, pieces, pii, sharding, simhash, toxicity, vectors, warc, webtext)
from queuecast.runtime import ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_file() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, for workers that read a shard each."""
    placed = sharding.shard_by_size(_table(spark, folder, "documents"), shards=40)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def encode_text(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with ``pieces`` (ids) and ``n_pieces``; null texts have null pieces and a count of 0."""
    ship_package(docs.sparkSession)
    model = pieces.load_pieces(model_file or piece_file())
    coded = docs.withColumn("pieces", pieces.encode_pieces(F.col("text"), model))
    return coded.withColumn("n_pieces", F.coalesce(F.array_size("pieces"), F.lit(0)).cast("long"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    ship_package(spark)
    coded = pieces.encode_and_restore(F.col("text"), pieces.load_pieces(piece_file()))
    coded = _table(spark, folder, "documents").select("doc_id", coded.alias("coded"))
    count = F.coalesce(F.array_size("coded.pieces"), F.lit(0)).cast("long")
    return coded.select("doc_id", "coded.pieces", count.alias("n_pieces"), "coded.restored")


def find_leaked_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return decontaminate.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings that are near duplicates within their label."""
    return vectors.similar_vectors(_table(spark, folder, "embeddings"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return webtext.page_texts(_table(spark, folder, "pages"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that occur, exactly or nearly, before."""
    return linededup.drop_repeated_lines(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a classifier fitted to the labelled ones."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.personal_data_digest(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as a record of a compressed web archive, read back and checked."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document: byte-level BPE, and SentencePiece."""
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]
    return alignment.alignment_scores(_table(spark, folder, "documents"), *files)
