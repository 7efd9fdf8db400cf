"""From raw documents to packed training sequences, in five stages.

Toxic documents and those of low quality are dropped, one document of each
group of near duplicates stays, sources are mixed to their target weights, and
what the mix takes is packed into sequences.  Each stage reads what the one
before it has written, so a failed run can be taken up at the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import jobs
from crease.llm.near_duplicates import near_duplicate_groups
from crease.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return docs.where(jobs.toxicity_of(docs, spark, tables_dir) < 0.5)


def of_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely of low quality than not."""
    return docs.where(jobs.quality_of(docs, spark, tables_dir) >= 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group that shares 80 % of
    its five-word shingles, and one of rows that repeat."""
    copies = near_duplicate_groups(docs, words=5, percent=80).where(~F.col("kept"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(
        ["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; rows of one id
    are taken alike."""
    rows, _ = jobs.mixed(docs.select("doc_id", "source", jobs.word_count("text").alias("size")))
    taken = rows.where("copies > 0").groupBy("id").agg(F.max("copies").alias("copies")).select(
        "id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["id"])).select(
        *(docs[c] for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each stretch of each document goes in the training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_quality),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
