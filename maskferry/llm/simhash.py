"""Near duplicates by SimHash fingerprints, with pigeonring filtering of the candidates.

A 64-bit fingerprint is cut into five segments on a ring. If two fingerprints
differ in at most two bits, then from some segment on every chain of
consecutive segments stays within its proportional share of the two bits:
none in the first, none in the first two, one in three and in four. So
candidates must agree in two neighbouring segments (26 bits), and most of
those fail the longer chains before a full comparison.

Only distinct fingerprints are compared, and what a bucket yields are the
links of a spanning forest, not all its pairs. Buckets too large to compare
in one task are linked through common neighbours instead: two fingerprints
differ in at most two bits exactly if one number lies within one bit of both,
and at most 65 fingerprints lie that near any number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.llm.components import connected_components
from maskferry.llm.staging import keep_marked, pin, row_mark

SEED = 42
MAX_BITS = 2
# Where the five segments start, counted from the highest bit, and where the fifth ends.
SEGMENTS = (0, 13, 26, 39, 52, 64)
# Distinct fingerprints that one task compares with each other; larger buckets go by common neighbours.
MAX_BUCKET = 2048
# Shingles hashed at a time, which bounds the memory that one very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The fingerprint of one text: a bit is set if it is set in over half the shingles' XXH64 hashes.

    Shingles are runs of ``words`` words, ASCII letters in lower case. A
    shorter text is one shingle; a null text or one without words gives zero.
    """
    from xxhash import xxh64_intdigest

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = tokens[at : at + BLOCK + words - 1]
        runs = zip(*(part[k:] for k in range(words))) if len(tokens) >= words else [part]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int = 3) -> Column:
    """The fingerprints of a text column, as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return compute(text)


def _rotated(column: str, start: int) -> Column:
    c = F.col(column)
    return c if not start else F.shiftleft(c, start).bitwiseOR(F.shiftrightunsigned(c, 64 - start))


def _buckets(nodes: DataFrame) -> DataFrame:
    """Five rows for each fingerprint: turned so that a segment stands first, with that and the next one as key."""
    turned = []
    for k, start in enumerate(SEGMENTS[:-1]):
        width = (SEGMENTS[:-1] * 2)[k + 2] - start
        turned.append(F.struct(F.lit(k).alias("turn"), F.shiftrightunsigned(_rotated("fp", start), 64 - width % 64).alias("bits")))
    return nodes.select("fp", "node", F.explode(F.array(*turned)).alias("key")).select("fp", "node", "key.turn", "key.bits")


def forest(fps: np.ndarray, turn: int, max_bits: int = MAX_BITS) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of one bucket (as positions), enough to reach all that are near each other."""
    lengths = [(SEGMENTS[(turn + k) % 5 + 1] - SEGMENTS[(turn + k) % 5]) for k in range(5)]
    start = np.uint64(SEGMENTS[turn])
    ring = (fps << start) | (fps >> np.uint64(64 - int(start))) if start else fps
    rest = np.arange(len(fps))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = queue.pop()
            apart, ok = ring[rest] ^ ring[near], np.ones(len(rest), bool)
            for chain in range(3, 6):
                bits = sum(lengths[:chain])
                ok &= np.bitwise_count(apart >> np.uint64(64 - bits)) <= max_bits * chain // 5
            found, rest = rest[ok], rest[~ok]
            queue += found.tolist()
            yield from zip(repeat(int(near)), found.tolist())


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        a, b = [], []
        for turn, fps, nodes in zip(pdf["turn"], pdf["fps"], pdf["nodes"]):
            for i, j in forest(np.asarray(fps, np.int64).view(np.uint64), turn):
                a.append(nodes[i])
                b.append(nodes[j])
        yield pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})


def _common_neighbours(nodes: DataFrame) -> DataFrame:
    """Links between all fingerprints within two bits of each other, by the numbers within one bit of both."""
    near = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), k)))
    around = nodes.select("node", F.explode(F.concat(F.array("fp"), near)).alias("centre"))
    return (
        around.groupBy("centre").agg(F.min("node").alias("a"), F.collect_list("node").alias("all")).where(F.size("all") > 1)
        .select("a", F.explode("all").alias("b")).where("a < b").distinct()
    )


def near_links(nodes: DataFrame, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """``a, b``: links between nodes whose distinct fingerprints (``fp``) differ in at most two bits.

    Not every near pair is listed, but every two of them are joined by a path.
    """
    members = _buckets(nodes)
    sizes = members.groupBy("turn", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = pin(members.join(sizes, ["turn", "bits"]))
    small = shared.where(F.col("n") <= max_bucket).groupBy("turn", "bits").agg(
        F.collect_list(F.struct("fp", "node")).alias("rows")
    )
    compared = small.select("turn", F.col("rows.fp").alias("fps"), F.col("rows.node").alias("nodes")).mapInPandas(_compare, "a long, b long")
    return compared.union(_common_neighbours(shared.where(F.col("n") > max_bucket).select("fp", "node").distinct()))


def _with_components(marked: DataFrame, node: Column) -> DataFrame:
    """``marked`` with the smallest node reachable from each fingerprint, ``node`` naming those of equal ones."""
    nodes = pin(marked.groupBy("fp").agg(node.alias("node")))
    roots = connected_components(near_links(nodes), "a", "b")
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "fp")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``key, fingerprint, component_id`` for every row.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the
    smallest id reachable over fingerprints that differ in at most two bits;
    a text without near duplicates has its own id. Ids may be of any type
    that has an order; null ones count only if no other is reachable.

    Null texts and texts without words have fingerprint zero and are linked
    like all others. Repeated rows get the same answer. An empty table gives
    no rows. Other columns are not read, whatever their names.
    """
    marked = pin(docs.select(F.col(key).alias("id"), fingerprints(F.col(text), words).alias("fp")))
    linked = _with_components(marked, F.min("fp"))
    first = linked.groupBy("component_id").agg(F.min("id").alias("first"))
    return linked.join(first, "component_id").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with one row for each component of near duplicates, the one with the smallest id.

    A null id comes after all others. Texts under one id are linked only if
    their fingerprints are near, so different ones all stay.
    """
    digest = F.xxhash64(F.octet_length(text), text)
    marked = pin(docs.select(F.col(key).alias("id"), digest.alias("digest"), fingerprints(F.col(text), words).alias("fp")))
    first = F.min(F.struct(F.isnull("id").alias("nameless"), "id", "digest")).alias("first")
    kept = _with_components(marked, F.min("fp")).groupBy("component_id").agg(first)
    return keep_marked(docs, kept.select(row_mark(F.col("first.id"), F.col("first.digest"))), row_mark(F.col(key), digest))
