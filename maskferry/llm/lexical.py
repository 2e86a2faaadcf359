"""Lexical search: the best documents for every item of a query set, by dense products of term weights.

Documents are read once and leave only the terms that items have. Items are
then scored in tiles: a matrix of the tile's own terms in each item times one
of those terms' impacts in some documents. Impacts are whole numbers and all
sums of a product stay below 2^53, where doubles are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskferry.llm.staging import pin, sum_over_tasks

# Text of the items searched at once. More text takes more passes over the documents.
BLOCK_BYTES = 1 << 20
# Items, terms and documents in one product.
ITEMS, TERMS, DOCS = 64, 2048, 2048
# Terms are runs of ASCII letters (in lower case), digits and all signs beyond ASCII; what lies between becomes a space.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
# No term has a share of its weight in a score above this.
FULL = 10**6


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def _read(source, text: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = source.value
        for pdf in batches:
            rows = []
            for t in pdf["text"]:
                terms = terms_of(t)
                own = np.fromiter(map(places.get, terms, repeat(-1)), np.int32, len(terms))
                held, times = np.unique(own[own >= 0], return_counts=True)
                rows.append((len(terms), held.tobytes(), times.astype(np.int32).tobytes()))
            yield pd.concat([pdf[["nameless", "id"]], pd.DataFrame(rows, columns=["n", "held", "times"], index=pdf.index)], axis=1)

    return read


def _count_documents(size: int):
    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(size)
        for pdf in batches:
            total += np.bincount(np.frombuffer(b"".join(pdf["held"]), np.int32), minlength=size)
        return total

    return count


class Tiles:
    """The items' term counts, cut into tiles of items and of those items' terms."""

    def __init__(self, items: list[Counter], weights: np.ndarray):
        self.parts = []
        for first in range(0, len(items), ITEMS):
            some = items[first : first + ITEMS]
            every = np.array(sorted({t for own in some for t in own}), np.int64)
            table = np.zeros((len(some), len(every)))
            for k, own in enumerate(some):
                table[k, np.searchsorted(every, list(own))] = list(own.values())
            start = 0
            while start < len(every):
                upto = np.cumsum(table[:, start : start + TERMS] * (weights[every[start : start + TERMS]] * float(FULL)), axis=1).max(axis=0)
                size = max(1, int(np.searchsorted(upto, 2.0**53)))
                place = np.full(len(weights), -1, np.int32)
                place[every[start : start + size]] = np.arange(min(size, len(every) - start))
                self.parts.append((first, place, table[:, start : start + size]))
                start += size

    def scores(self, count: int, docs: int, terms: np.ndarray, at: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Scores of ``count`` items in ``docs`` documents, given each term's impact at a document."""
        total = np.zeros((count, docs), np.int64)
        for first, place, table in self.parts:
            own = place[terms]
            some = own >= 0
            dense = np.zeros((table.shape[1], docs))
            dense[own[some], at[some]] = impacts[some]
            total[first : first + len(table)] += (table @ dense).astype(np.int64)
        return total


def _best(source, top: int):
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, items, weights, documents, length = source.value
        tiles, kept = Tiles(items, weights), [[] for _ in items]
        for pdf in batches:
            for start in range(0, len(pdf), DOCS):
                # In the order of ids, so that the first of equal scores are the right ones.
                part = pdf.iloc[start : start + DOCS].sort_values(["nameless", "id"], kind="stable")
                terms, times = (np.frombuffer(b"".join(part[c]), np.int32).astype(np.int64) for c in ("held", "times"))
                at = np.repeat(np.arange(len(part)), part["held"].map(len) // 4)
                drag = 75 + 25 * part["n"].to_numpy(np.int64) * documents // length
                impacts = weights[terms] * (10**9 * times // (1000 * times + 12 * drag[at]))
                keys = list(zip(part["nameless"], part["id"]))
                for k, own in enumerate(tiles.scores(len(items), len(part), terms, at, impacts)):
                    likely = np.nonzero(own >= max(1, -kept[k][-1][0] if len(kept[k]) == top else 1))[0]
                    first = likely[np.argsort(-own[likely], kind="stable")[:top]]
                    if len(first):
                        kept[k] = sorted(kept[k] + [(-int(own[d]), *keys[d]) for d in first])[:top]
        yield pd.DataFrame([(names[k], *row) for k, own in enumerate(kept) for row in own], columns=["item", "score", "nameless", "id"]).assign(score=lambda x: -x["score"])

    return best


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``item, rank, key, score``: the ``top`` documents of each item that score above 0, equal scores by ascending id.

    With N documents that have terms, L terms in all, n in the document, and
    df documents that have the term, a term that occurs tf times adds
    ``w * (1000000000 * tf div (1000 * tf + 12 * m))`` each time the item has
    it, where ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
    ``m = 75 + 25 * n * N div L``.

    Null texts have no terms. All texts under one item id make one item; a
    null item id is one like others. A null document id comes after all
    others, and repeated rows take a rank each. Without documents or items
    the result is empty. Other columns are not read, whatever their names.
    """
    spark, number = docs.sparkSession, docs.schema[key].dataType.typeName() != "string"
    id_type, item_type = docs.schema[key].dataType.simpleString(), items.schema[item].dataType.simpleString()
    rows = docs.select(F.isnull(key).alias("nameless"), F.coalesce(F.col(key), F.lit(0 if number else "")).alias("id"), F.col(text).alias("text"))
    size, found = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0, []
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        own: dict = {}
        for name, t in items.where(F.pmod(F.xxhash64(item), F.lit(blocks)) == k).select(item, item_text).collect():
            own.setdefault(name, Counter()).update(terms_of(t))
        places = {t: n for n, t in enumerate(sorted(set().union(*own.values())))}
        if not places:
            continue
        read = pin(rows.mapInPandas(_read(spark.sparkContext.broadcast(places), text), f"nameless boolean, id {id_type}, n long, held binary, times binary"))
        documents, length = read.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not documents:
            continue
        having = sum_over_tasks(read.select("held"), len(places), _count_documents(len(places)))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in having], np.int64)
        source = spark.sparkContext.broadcast((list(own), [Counter({places[t]: n for t, n in c.items()}) for c in own.values()], weights, documents, length))
        found.append(read.mapInPandas(_best(source, top), f"item {item_type}, score long, nameless boolean, id {id_type}"))
    if not found:
        return spark.createDataFrame([], f"{item} {item_type}, rank int, {key} {id_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "nameless", "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").alias(item), "rank", F.when(~F.col("nameless"), F.col("id")).alias(key), "score")
