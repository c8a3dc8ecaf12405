"""The corpus pipeline: quality rules, near duplicates, benchmark passages, secrets, mixing.

Each stage takes the documents that the stage before it kept and returns documents again; the
last adds how much of each document the mix takes. A row is known by its ``doc_id`` and text
together, so rows without a ``doc_id``, or with one that others have too, are judged by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import decontaminate, mixing, quality, secret_scan, similar_sets
from visitlens.session import fresh_path


def row_key(text_key: Column) -> Column:
    """What tells a row from all others but its exact repeats."""
    return F.xxhash64("doc_id", text_key)


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without page furniture. A null text has no words and fails."""
    key = F.xxhash64(row_key(F.xxhash64("text")), "source")
    good = quality.judge(docs.select(key.alias("key"), "source", "text")).where("kept").select("key", "removed").dropDuplicates(["key"])
    text = quality.without_lines(F.col("text"), F.col("removed"))
    kept = docs.withColumn("key", key).join(good, "key").withColumn("text", text)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, by ``doc_id``; repeated rows count once.

    A document without a ``doc_id`` goes if one of its group has one.
    """
    classes = similar_sets.near_duplicates(docs).where("doc_id <=> class_id")
    first = classes.select(row_key(F.col("text_key")).alias("key")).distinct()
    return docs.withColumn("key", row_key(F.xxhash64("text"))).join(first, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark item. A null text repeats none and stays."""
    hits = decontaminate.benchmark_hits(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(hits.select("text_key").distinct(), F.xxhash64(docs["text"]) == F.col("text_key"), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in them replaced by a mark. A null text stays null."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target`` and ``taken``: how many of their words the mix takes.

    All documents are returned; those of which the mix takes nothing, such as null texts, have 0 there.
    Of rows that repeat, each gets what the mix takes of the one that gives least.
    """
    key = row_key(F.xxhash64("text", "source"))
    taken = mixing.mix(docs.select("doc_id", "source", "text", key.alias("key"))).groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("size", "source_size", "target")], F.min("taken").alias("taken")
    )
    return docs.withColumn("key", key).join(taken, "key").select(*docs.columns, "size", "source_size", "target", "taken")


STAGES = [
    ("quality rules", reject_poor_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("mixing to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
