"""Fixity audit of web archives: two replicas compared by trees of hashes.

Every record is hashed. Records of a file are gathered into ranges of
offsets, ranges into larger ranges, up to one root for each file. Two
replicas agree if their roots do. Where they differ, only the branches below
are compared, level by level, down to the records that are damaged, missing
or new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.llm.staging import pin

# Bytes of a file in the lowest ranges, and ranges gathered into one on the next level.
RANGE_BYTES, FAN_OUT = 1 << 18, 16
HEADER = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: {}\r\nContent-Type: text/html\r\nContent-Length: {}\r\n\r\n"


def warc_record(uri: Column, body: Column) -> Column:
    """A WARC resource record of a page as text: headers, an empty line, the body, two empty lines. Nulls count as empty."""
    before, between, after = HEADER.split("{}")
    body = F.coalesce(body, F.lit(""))
    return F.concat(F.lit(before), F.coalesce(uri, F.lit("")), F.lit(between), F.octet_length(body).cast("string"), F.lit(after), body, F.lit("\r\n\r\n"))


def record_hashes(records: DataFrame, file: str = "file", offset: str = "offset", record: str = "record") -> DataFrame:
    """``file, offset, hash`` of every record; a null record has the hash of an empty one."""
    return records.select(F.col(file).alias("file"), F.col(offset).alias("offset"), F.sha2(F.coalesce(F.col(record), F.lit("")), 256).alias("hash"))


def _gather(nodes: DataFrame, width: int) -> DataFrame:
    """Ranges ``width`` times as wide: each the hash of its parts in order, with their places."""
    parts = F.sort_array(F.collect_list(F.struct("at", "hash")))
    return nodes.groupBy("file", F.floor(F.col("at") / width).alias("range")).agg(parts.alias("parts")).select(
        "file", F.col("range").alias("at"),
        F.sha2(F.array_join(F.transform("parts", lambda p: F.concat_ws(":", p["at"].cast("string"), p["hash"])), "\n"), 256).alias("hash"),
    )


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """The levels of all files' trees, from records up to one root for each file (``file, at, hash``)."""
    levels = [hashes.select("file", F.col("offset").alias("at"), "hash")]
    width = RANGE_BYTES
    while True:
        levels.append(pin(_gather(levels[-1], width)))
        if not (levels[-1].agg(F.max("at")).first()[0] or 0):
            return levels
        width = FAN_OUT


def compare_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """``file, offset, finding`` for every record in which two replicas differ.

    Both are tables of record hashes (see ``record_hashes``). ``finding`` is
    ``damaged`` (another content), ``missing`` (only in ``one``) or ``added``
    (only in ``other``). Records without a file or an offset are left out,
    since they have no place. Records repeated at one place count as one if
    they agree, else the smallest hash stands for them. Two empty tables
    agree.
    """
    def placed(hashes: DataFrame) -> DataFrame:
        return pin(hashes.where("file is not null and offset is not null").groupBy("file", "offset").agg(F.min("hash").alias("hash")))

    left, right = hash_tree(placed(one)), hash_tree(placed(other))
    while len(left) < len(right):  # a replica with shorter files has fewer levels; its roots stand for themselves above
        left.append(pin(_gather(left[-1], FAN_OUT)))
    while len(right) < len(left):
        right.append(pin(_gather(right[-1], FAN_OUT)))
    suspect = None
    for level in range(len(left) - 1, -1, -1):
        a, b = left[level], right[level]
        if suspect is not None:
            up = F.floor(F.col("at") / (RANGE_BYTES if level == 0 else FAN_OUT)).alias("up")
            a, b = (x.select("file", "at", "hash", up).join(suspect, ["file", "up"], "left_semi") for x in (a, b))
        both = a.select("file", "at", F.col("hash").alias("a")).join(b.select("file", "at", F.col("hash").alias("b")), ["file", "at"], "full")
        differing = both.where(~F.col("a").eqNullSafe(F.col("b")))
        suspect = pin(differing.select("file", F.col("at").alias("up"))) if level else None
    finding = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("damaged")
    return differing.select("file", F.col("at").alias("offset"), finding.alias("finding"))
