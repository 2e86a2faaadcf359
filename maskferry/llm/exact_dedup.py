"""Exact duplicates of texts, found by merging sorted runs of digests in a tree.

Every input partition first reduces its rows to a run: one row per digest
with the smallest id and the number of copies. Runs then meet in rounds. In
each round ``FAN_IN`` neighbouring runs are merged into one, digest range by
digest range, until a single run is left. A text that fills a third of the
table is one row per run after the first step, so no round sees a hot key.

Texts themselves never move: only digests, a second check value and ids do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.llm.staging import keep_marked, pin, row_mark

# Runs merged into one per round: 4 turns 4,096 partitions into one run in six rounds.
FAN_IN = 4


def normalized(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the SHA-256 of its normalized text, and a check value of another hash family and the length."""
    flat = docs.select(F.col(key).alias("id"), normalized(F.col(text)).alias("flat"))
    return flat.select(
        "id",
        F.unhex(F.sha2("flat", 256)).alias("digest"),
        F.xxhash64(F.octet_length("flat"), "flat").alias("verify"),
    )


def _merge(runs: DataFrame) -> DataFrame:
    """One row per run and digest. Rows that agree in the digest but not in the check value stay apart."""
    return runs.groupBy("run", "digest", "verify").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies")
    )


def merge_digest_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """``digest, verify, keep_id, copies``: the smallest id and the size of every group of equal texts."""
    local = digests.select(
        F.spark_partition_id().alias("run"), "digest", "verify", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("copies")
    )
    width = (digests.select(F.spark_partition_id().alias("run")).agg(F.max("run")).first()[0] or 0) + 1
    runs = _merge(local)
    while width > 1:
        width = -(-width // fan_in)
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        runs = _merge(runs.repartition("run", "digest").sortWithinPartitions("run", "digest"))
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: which row of its group of equal texts stays, and how large the group is.

    Texts are equal if they agree once each run of ASCII white space is one
    space. Columns: ``key``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept``, ``text_sha256`` of the normalized text.

    Null texts count as empty and so equal each other. Of ties nothing is
    left open: ids decide. Rows repeated under the same id count in the group
    size and carry the same answer. A row without id stays only if no row of
    its group has one. An empty table gives no rows. Other
    columns are not read, whatever their names.
    """
    digests = pin(text_digests(docs, key, text))
    groups = merge_digest_runs(digests)
    return digests.join(groups, ["digest", "verify"]).select(
        F.col("id").alias(key),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest id; all columns stay as they are.

    A null id comes after all others, so a text that only rows without an id
    have keeps one of them. Different texts under one id all stay.
    """
    groups = merge_digest_runs(pin(text_digests(docs, key, text)))
    digest = F.unhex(F.sha2(normalized(F.col(text)), 256))
    return keep_marked(docs, groups.select(row_mark(F.col("keep_id"), F.col("digest"))), row_mark(F.col(key), digest))
