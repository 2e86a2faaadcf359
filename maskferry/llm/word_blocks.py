"""Texts as numbered words, in blocks of many texts, and sums over all blocks for each distinct word or other key.

A block lists its distinct keys once. To count a key everywhere, blocks send
their keys and counts, dealt into shards by a hash; each shard adds up its
keys and answers every block. So a key travels once for each block that has
it, however frequent it is, and no list of all keys is ever in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words in a block, about, and text for each shard of keys.
BLOCK_WORDS, SHARD_BYTES = 1 << 20, 1 << 24
# Stands between the words of a list; no UTF-8 text has this byte.
BETWEEN = b"\xff"


class Numbers(defaultdict):
    """Gives each new key the next number."""

    def __init__(self):
        super().__init__()
        self.default_factory = self.__len__

    def of(self, keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on, each in as few bytes as the largest takes, and that size."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return small.tobytes() + bytes([small.itemsize])


def unsqueezed(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed[-1]}", len(packed) // packed[-1] - (packed[-1] == 1)).astype(np.int64)


def shards_for(docs: DataFrame, text: str = "text") -> int:
    """As many shards as keep what one of them gathers small."""
    return (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // SHARD_BYTES + 1


def dealt(words: list[bytes], shards: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """``words`` ordered by shard, the new place of each, and the number in each shard."""
    shard = np.fromiter(map(crc32, words), np.uint32, len(words)) % shards
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words))
    return [words[k] for k in order], place, np.bincount(shard, minlength=shards)


def new_block(seen: int) -> int:
    """The number of a task's next block."""
    return (TaskContext.get().partitionId() << 32) + seen


def _send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for block, words, held, counts in zip(pdf["block"], pdf["words"], pdf["held"], pdf["counts"]):
            every, own = words.split(BETWEEN), unsqueezed(counts)
            ends = np.cumsum(unsqueezed(held))
            rows = [(k, block, BETWEEN.join(every[a:b]), squeezed(own[a:b])) for k, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if b > a]
            yield pd.DataFrame(rows, columns=["shard", "block", "words", "counts"])


def added(pdf: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For one shard: each block's keys as places in the list of all, that list, and the total of each."""
    lists = [w.split(BETWEEN) for w in pdf["words"]]
    at, every = pd.factorize(np.array([w for own in lists for w in own], object))
    totals = np.zeros(len(every), np.int64)
    np.add.at(totals, at, np.concatenate([unsqueezed(c) for c in pdf["counts"]]))
    return np.split(at, np.cumsum([len(own) for own in lists])[:-1]), every, totals


def over_all_blocks(blocks: DataFrame, answer: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``answer`` applied to every shard of the blocks' keys.

    ``blocks`` has the columns ``block, words`` (joined, ordered by shard), ``held`` (the number in each shard)
    and ``counts``, both squeezed.
    """
    sent = blocks.select("block", "words", "held", "counts").mapInPandas(_send, "shard int, block long, words binary, counts binary")
    return sent.groupBy("shard").applyInPandas(answer, schema)
