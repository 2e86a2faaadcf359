"""The corpus operators applied to whole lake tables.

Each job takes ``(spark, folder)``, the folder holding the tables as
``<name>.parquet``. Tokenizer files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskferry.llm import bpe, chat, decontaminate, exact_dedup, language, lexical, lm_scores, phrases, secrets, shards, simhash, toxicity
from maskferry.llm.staging import remainder_of_id
from maskferry.sources.tables import read_table

# From this score on a text counts as toxic.
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its component of near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    docs = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode_tokens(docs, path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a grammar fitted on the labelled documents of the training split."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), remainder_of_id("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    grammar = toxicity.fit_grammar(docs, labels)
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by models fitted on the documents of the training split."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text", "lang"), remainder_of_id("doc_id", 5) == 0
    models = language.fit_languages(docs.where(~held_out), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language.identify_languages(docs.drop("lang"), models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, word for word or reworded."""
    return decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """For every conversation, digests of its turns and of all trained text, read back from the formatted examples."""
    examples = chat.expand_replies(turns).select(
        "conv_id", "example", "formatted", chat.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("trained")
    )
    # The last example of a conversation holds all its turns.
    found = examples.groupBy("conv_id").agg(
        chat.read_turns(F.max_by("formatted", "example")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "trained")))["trained"], "").alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )


# Text in a shard of the documents table, at most.
SHARD_BYTES = 64 << 20


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    return shards.assign_shards(read_table(spark, folder, "documents"), SHARD_BYTES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each known form, a digest of their places, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_models(secrets.labelled_strings(docs)))
    known = F.filter("secrets", lambda s: ~s.startswith("random:"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secrets.FORMS), F.sha2(F.array_join(known, ","), 256).alias("base_sha256"), F.array_join("secrets", ",").alias("spans")
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under language models fitted on the documents of the training split."""
    held_out = remainder_of_id("doc_id", 7) == 2
    found = lm_scores.score_texts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), ~held_out)
    return found.withColumn("held_out", held_out)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand strongest phrases of each language."""
    return phrases.find_collocations(read_table(spark, folder, "documents"))
