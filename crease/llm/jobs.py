"""The corpus jobs: each reads its table from a folder and returns a result
for every row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (byte_pairs, main_text, near_duplicates, packing, partial_matching, quality,
                        sharding, source_mix as mixing, toxicity, vector_duplicates)

#: Rank file of the vocabulary that documents are encoded with.
RANKS = "byte_bpe_50k.tiktoken"
#: Sources in order weigh so much in a mix, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text: str) -> Column:
    """Words of a text column; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repeating_weights(sources: list) -> list[int]:
    """``SOURCE_WEIGHTS`` for as many sources as there are."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether an id belongs to one of the folds into which its hash deals it."""
    return F.crc32(F.col(column).cast("string")) % folds == fold


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return (pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates.near_duplicate_groups(docs, words=3, percent=85)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_duplicates.near_duplicate_vectors(vectors)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies side by side."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return sharding.shard_rows(rows, 16, "key", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def mixed(docs: DataFrame) -> tuple[DataFrame, dict]:
    """The mix of documents with a ``source`` and a ``size`` in words."""
    return mixing.mix_sources(docs.withColumn("sources", F.array("source")), "doc_id", "size",
                              "sources", repeating_weights)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus
    takes, with sources weighed 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", word_count("text").alias("size"))
    rows, sources = mixed(docs)
    targets = spark.createDataFrame([(s, *x) for s, x in sources.items()],
                                    "source string, source_size long, target double")
    rows = rows.withColumn("source", F.element_at("sources", 1))
    return rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 words, near duplicates (80 % of their
    five-word shingles) kept apart."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = near_duplicates.near_duplicate_groups(docs).where("component_id IS NOT NULL").select(
        "doc_id", "component_id").distinct()
    return _packed(_sizes(docs).join(groups, "doc_id", "left").withColumn(
        "cluster", F.coalesce("component_id", "cluster")))


def packed(docs: DataFrame) -> DataFrame:
    """Where the words of documents go; equal texts are copies of each other."""
    return _packed(_sizes(docs))


def _sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count("text").alias("words"),
                       F.xxhash64("text").alias("cluster"))


def _packed(sizes: DataFrame) -> DataFrame:
    return packing.pack_documents(sizes, "doc_id", "words", "source", "cluster")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document under models of six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = in_fold("doc_id", 7, 2)
    scores = partial_matching.text_likelihood(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
                    ) -> DataFrame:
    """Token ids of every document as digests, with that of the text that they
    decode to.  The vocabulary's folder may come from ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    ranks = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANKS}"
    ids, decode = F.col("ids"), byte_pairs.decoder(docs, ranks)
    return byte_pairs.encode_texts(docs, ranks).select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2(decode(ids), 256).alias("decoded_sha256"))


def toxicity_of(docs: DataFrame, spark: SparkSession, tables_dir: str) -> Column:
    """Toxicity of the texts of ``docs``, learned from four fifths of the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    return toxicity.toxicity_scorer(docs, labels)(F.col("text"))


def quality_of(docs: DataFrame, spark: SparkSession, tables_dir: str) -> Column:
    """Quality of the texts of ``docs``, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~in_fold("doc_id", 3, 1))
    return quality.quality_scorer(docs, labels)(F.col("text"))


def _classified(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _classified(docs, in_fold("doc_id", 3, 1), quality_of(docs, spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _classified(docs, in_fold("doc_id", 5, 0), toxicity_of(docs, spark, tables_dir))
