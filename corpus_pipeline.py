"""Cleaning a corpus for language-model training, stage by stage.

Toxic documents go, then exact and near duplicates, then documents that
contain benchmark items; what is left is tokenized. Every stage takes
``(spark, docs, folder)``, the folder holding the other lake tables, and
works on all that the one before it kept.

Rows are judged by their text: a null one counts as empty, which is neither
toxic nor a leak. Rows without id are kept like others, and different texts
under one id each stand for themselves. Of equal texts the smallest id
stays, of repeated rows one. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskferry.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from maskferry.llm.jobs import TOXIC_FROM, tokenizer_file
from maskferry.session import fresh_dir, join_path
from maskferry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text scores below the toxicity threshold, by a grammar fitted on the labelled ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    grammar = toxicity.fit_grammar(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their packed token ids and the number of tokens."""
    found = bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))
    return found.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet to the shared folder and read again."""
    docs, out = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := join_path(out, f"stage_{k}"))
        docs = spark.read.parquet(path)
    return docs
