"""From raw documents to piece ids: toxic text, repeated lines, near copies and benchmark text go.

STAGES lists the stages in order. Each takes (spark, docs, folder), works on all rows that the
stage before it kept, and returns a DataFrame; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm import decontaminate, jobs, linededup, simhash, toxicity
from queuecast.storage import TableStore


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier does not call toxic; it learns from the folder's labels.

    Null and empty texts are scored like any other, repeated rows alike; without labels nothing is toxic.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.in_fold(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document or line holds, exactly or nearly.

    No row goes: a text of which nothing is left is empty, a null text stays null.
    """
    left = linededup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least id, of every group of near copies.

    Null and blank texts are copies of each other. Missing and shared ids cost no group its document.
    """
    return simhash.first_of_groups(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "text")
    return decontaminate.find_benchmark_text(packed, benchmark).where(F.size("overlap.spans") == 0).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Id and piece ids of every document that is left; a null text has null pieces, an empty one none."""
    return jobs.encode_text(docs.select("doc_id", "text")).select("doc_id", "pieces", "n_pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored and read again by the next."""
    store = TableStore(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = store.write(stage(spark, docs, sf_dir), f"stage_{k}")
    return docs
