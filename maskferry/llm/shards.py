"""Shards of bounded size by extendible hashing.

Rows go to buckets by the first bits of a hash. A bucket above the byte limit
is split on one more bit, all others stay whole, so shards differ in how many
bits name them. Sizes are added up for fine buckets first; the directory is
found from those sums without touching the rows again. Only built-in
functions are used.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.llm.staging import pin

# Bits looked at in one go, beyond those that an even split needs.
AHEAD = 5


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _directory(rows: DataFrame, above: int, bits: int, max_bytes: int) -> DataFrame:
    """``cell, depth, bytes, fits`` for every bucket of ``bits`` bits: the first depth below ``above`` at which its rows fit."""
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    cells = pin(cells)
    levels = cells.select("bytes", "low", "high", "cell", F.explode(F.sequence(F.lit(above), F.lit(bits))).alias("depth"))
    node = F.call_function("shiftrightunsigned", F.col("cell"), F.lit(bits) - F.col("depth")).alias("node")
    nodes = levels.groupBy("depth", node).agg(F.sum("bytes").alias("total"), (F.min("low") == F.max("high")).alias("single"))
    # A bucket whose rows all have one hash cannot be split further.
    fitting = nodes.where((F.col("total") <= max_bytes) | F.col("single"))
    first = levels.select("cell", "depth", node).join(fitting, ["depth", "node"]).groupBy("cell").agg(F.min(F.struct("depth", "total")).alias("best"))
    return cells.select("cell").join(first, "cell", "left").select("cell", "best.depth", F.col("best.total").alias("shard_bytes"))


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, shard, shard_bytes`` for every row: the bits that name its shard, and the shard's bytes of text.

    No shard holds more than ``max_bytes`` of UTF-8 text, unless it is a
    single text above that. Repeated rows may lie in different shards. Null
    texts have no bytes. If everything fits one
    shard, its name is empty. An empty table gives no rows; other columns are
    not read.
    """
    rows = pin(docs.select(F.col(key).alias("id"), F.xxhash64(F.col(key), F.col(text), F.monotonically_increasing_id()).alias("hash"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes")))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    above, bits, done = 0, min(64, ceil(log2(max(1.0, total / max_bytes))) + AHEAD), None
    while True:
        found = pin(_directory(rows, above, bits, max_bytes))
        placed = rows.withColumn("cell", _prefix(bits)).join(found, "cell")
        named = placed.where("depth is not null").select(
            "id", F.when(F.col("depth") > 0, F.substr(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.col("depth"))).otherwise("").alias("shard"), "shard_bytes"
        )
        done = named if done is None else done.union(named)
        if bits == 64 or found.where("depth is null").isEmpty():
            return done.withColumnRenamed("id", key)
        # Only buckets that are still too large are looked at with more bits.
        rows = pin(placed.where("depth is null").select("id", "hash", "bytes"))
        above, bits = bits + 1, min(64, bits + AHEAD)
