"""Documents that contain benchmark items, also reworded ones, by latent semantic retrieval.

Documents are read as overlapping passages. Passages and items become TF-IDF
vectors over the words of the benchmark, and a randomised singular value
decomposition finds the directions in which they vary. An item is a candidate
if a passage is near it there, or holds most of it beside other words. A
candidate counts if most of the item's words stand in the passage in the same
order, its answer included.

The benchmark is the query set: it is taken in blocks of bounded size, each
sent to all executors and compared with every passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskferry.llm.staging import pin, sum_over_tasks
from maskferry.llm.word_blocks import squeezed, unsqueezed

# Words in a passage, at most, and between the starts of two passages.
WIDTH, STRIDE = 64, 16
# Text of the benchmark that is compared at once. More text takes more passes over the documents.
BLOCK_BYTES = 1 << 19
# Directions kept, and more of them while they are sought.
RANK, SPARE = 160, 32
# Words of documents computed with at once.
AT_ONCE = 1 << 18
# Words in more than this share of all documents say little; an item's rarest words count however frequent they are.
COMMON, RAREST = 0.02, 8
# Least cosine of a candidate, or else least part of the item that the passage holds.
NEAR, HELD = 0.6, 0.5
# Least shares of an item's and of its answer's words found in order.
SHARE, ANSWERED = 0.8, 0.5
# ASCII signs other than letters and digits separate words.
SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(SIGNS).split()


def longest_common(words: list[int], others: list[int]) -> int:
    """The length of the longest common subsequence, one bit for each of ``words``."""
    places: dict[int, int] = {}
    for k, w in enumerate(words):
        places[w] = places.get(w, 0) | 1 << k
    everything = (1 << len(words)) - 1
    open_ = everything
    for w in others:
        if found := open_ & places.get(w, 0):
            open_ = (open_ + found | open_ - found) & everything
    return len(words) - open_.bit_count()


@dataclass
class Items:
    """A block of the benchmark, its words as numbers from 1 on: words and answers of each item, and what makes them comparable.

    ``features`` has each word's place among those that count, or -1;
    ``weights`` and ``directions`` have a row for each of those. Travels to
    executors as the plain tuple of its fields.
    """

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    features: np.ndarray | None = None
    weights: np.ndarray | None = None
    directions: np.ndarray | None = None

    def fields(self) -> tuple:
        return self.ids, self.words, self.answers, self.features, self.weights, self.directions


def read_items(benchmark: DataFrame, key: str, text: str, answer: str | None) -> tuple[Items, dict[bytes, int]]:
    """One block on the driver, and the number of each word. Without an answer column an item's last sentence is its answer."""
    rows = [(k, t, a) for k, t, a in benchmark.select(key, text, F.col(answer) if answer else F.lit(None)).orderBy(key, text).collect() if words_of(t)]
    last = [a if a else [s for s in t.replace("\n", " ").split(". ") if words_of(s)][-1] for _, t, a in rows]
    every: dict[bytes, int] = {}
    words, answers = ([np.array([every.setdefault(w, len(every) + 1) for w in words_of(t)], np.int64) for t in texts] for texts in ([t for _, t, _ in rows], last))
    return Items([k for k, _, _ in rows], words, answers), every


def _read(source):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = source.value
        for pdf in batches:
            texts = map(words_of, pdf["text"])
            yield pd.DataFrame({"id": pdf["id"], "words": [squeezed(np.fromiter(map(every.get, own, repeat(0)), np.int32, len(own))) for own in texts]})

    return read


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and words of some documents at a time."""
    for pdf in batches:
        ids, docs, size = [], [], 0
        for key, packed in zip(pdf["id"], pdf["words"]):
            ids.append(key)
            docs.append(unsqueezed(packed))
            size += len(docs[-1])
            if size >= AT_ONCE:
                yield ids, docs
                ids, docs, size = [], [], 0
        if ids:
            yield ids, docs


def _pairs(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each two neighbouring words, -1 if either is not from the benchmark."""
    return np.where((words[:-1] > 0) & (words[1:] > 0), words[:-1] * size + words[1:], -1)


def _count_documents(size: int, pairs: np.ndarray):
    """For each word the documents that have it elsewhere than beside a neighbour from the benchmark.

    So an item that stands in many documents does not make its own words frequent.
    """

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(size)
        for _, docs in _groups(batches):
            words = np.concatenate([x for own in docs for x in (own, [0])])
            doc = np.repeat(np.arange(len(docs)), [len(own) + 1 for own in docs])
            own = _pairs(words, size)
            both = np.nonzero(own >= 0)[0]
            both = both[pairs[np.searchsorted(pairs, own[both]).clip(max=len(pairs) - 1)] == own[both]] if len(pairs) else both[:0]
            words[both] = words[both + 1] = 0
            some = np.nonzero(words)[0]
            total += np.bincount(np.unique(doc[some] * size + words[some]) % size, minlength=size)
        return total

    return count


def weigh_words(read: DataFrame, items: Items, size: int) -> Items:
    """Choose the words that count (of those numbered below ``size``) and weigh them by how few of all documents have them outside of items."""
    inside = np.unique(np.concatenate([_pairs(own, size) for own in items.words]))
    seen, rows = sum_over_tasks(read, size, _count_documents(size, inside[inside >= 0])), read.count()
    chosen = seen <= COMMON * rows
    for own in items.words:
        rare = np.unique(own)
        chosen[rare[np.argsort(seen[rare], kind="stable")[:RAREST]]] = True
    chosen[0] = False
    items.features = np.where(chosen, np.cumsum(chosen) - 1, -1)
    items.weights = np.log(1 + (rows + 1) / (seen[chosen] + 1)).astype(np.float32)
    return items


def _grams(items: Items, docs: list[np.ndarray], basis: np.ndarray) -> np.ndarray:
    """The product AᵀA·basis, where A has a row of length one for each passage of ``docs``."""
    feature = items.features[np.concatenate(docs)]
    begins = np.cumsum([0, *(len(own) // WIDTH + 1 for own in docs)])
    at = np.concatenate([b + np.arange(len(own)) // WIDTH for b, own in zip(begins, docs)])[feature >= 0]
    feature = feature[feature >= 0]
    if not len(at):
        return np.zeros_like(basis)
    row = np.cumsum(np.diff(at, prepend=at[0]) > 0)
    value = items.weights[feature] / np.sqrt(np.bincount(row, items.weights[feature] ** 2)).astype(np.float32)[row]
    onto = np.add.reduceat(value[:, None] * basis[feature], np.searchsorted(row, np.arange(row[-1] + 1)))
    order = np.argsort(feature, kind="stable")
    present, first = np.unique(feature[order], return_index=True)
    out = np.zeros_like(basis)
    out[present] = np.add.reduceat((value[:, None] * onto[row])[order], first)
    return out


def _sketch(source):
    def sketch(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        fields, basis = source.value
        items, total = Items(*fields), np.zeros(basis.shape)
        for _, docs in _groups(batches):
            total += _grams(items, docs, basis)
        return total.ravel()

    return sketch


def find_directions(read: DataFrame, items: Items) -> Items:
    """Randomised decomposition of the passages of all documents, and of all items, in one pass.

    Each task multiplies the products of its own passages' words with a random
    basis. The sum over all tasks holds enough to find the directions of most
    variation. Items weigh more than the documents, so that their own words
    span the space they are sought in.
    """
    rng, features = np.random.default_rng(0), len(items.weights)
    size = min(RANK + SPARE, features)
    basis = np.linalg.qr(rng.standard_normal((features, size)))[0].astype(np.float32)
    source = read.sparkSession.sparkContext.broadcast((items.fields(), basis))
    found, own = sum_over_tasks(read, features * size, _sketch(source)).reshape(basis.shape), _grams(items, items.words, basis).astype(float)
    product = found / max(np.linalg.norm(found), 1e-9) + 4 * own / max(np.linalg.norm(own), 1e-9)
    product += 1e-6 * np.linalg.norm(product) * basis  # keeps the inner matrix positive
    inner = basis.T @ product
    root = np.linalg.cholesky((inner + inner.T) / 2)
    vectors = np.linalg.svd(np.linalg.solve(root, product.T).T, full_matrices=False)[0][:, :RANK]
    items.directions = (vectors * items.weights[:, None]).astype(np.float32)
    return items


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Finder:
    """Finds the items of one block in documents."""

    def __init__(self, items: Items):
        self.items, self.queries = items, []
        self.words, self.answers = ([own.tolist() for own in texts] for texts in (items.words, items.answers))
        for k, own in enumerate(items.words):  # long items are sought by each of their own passages
            self.queries += [(k, at) for at in range(0, max(1, len(own) - WIDTH // 2), WIDTH // 2)]
        rows = [items.features[items.words[k][at : at + WIDTH]] for k, at in self.queries]
        vectors = np.array([items.directions[r[r >= 0]].sum(axis=0) for r in rows])
        # Each query is compared with the narrowest passages that hold it wherever it begins, in cells of STRIDE words.
        cells = np.array([min(WIDTH // STRIDE, 1 - (1 - len(r)) // STRIDE) for r in rows])
        self.widths = {}
        for width in np.unique(cells).tolist():
            own = np.nonzero(cells == width)[0]
            self.widths[width] = own, _unit(vectors[own]).astype(np.float32), np.linalg.norm(vectors[own], axis=1)

    def candidates(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int, float]]:
        """Document, first word, query and cosine of all passages near an item in the latent space or holding most of it, nearest first.

        Documents lie on a row of cells of ``STRIDE`` words, with as many empty
        cells between them as keep passages apart. A passage may begin there,
        before the first word.
        """
        lead = WIDTH // STRIDE - 1
        begins = np.cumsum([0, *(lead + len(own) // STRIDE + 1 for own in docs)])
        numbers = [self.items.features[own] for own in docs]
        hits = [np.nonzero(n >= 0)[0] for n in numbers]
        feature = np.concatenate([n[h] for n, h in zip(numbers, hits)])
        if not len(feature):
            return
        cell, first = np.unique(np.concatenate([b + lead + h // STRIDE for b, h in zip(begins, hits)]), return_index=True)
        sums = np.zeros((begins[-1] + lead, self.items.directions.shape[1]), np.float32)
        sums[cell] = np.add.reduceat(self.items.directions[feature], first)
        passages, near = np.zeros((begins[-1], sums.shape[1]), np.float32), []
        for width in range(1, lead + 2):
            passages += sums[width - 1 : width - 1 + begins[-1]]
            if width not in self.widths:
                continue
            queries, vectors, lengths = self.widths[width]
            full = np.nonzero(passages.any(axis=1))[0]
            norms = np.linalg.norm(passages[full], axis=1)
            along = passages[full] @ vectors.T
            row, query = np.nonzero(along >= np.minimum(NEAR * norms[:, None], HELD * lengths).clip(1e-9))
            near.append((full[row], queries[query], along[row, query] / norms[row]))
        at, query, cosine = map(np.concatenate, zip(*near))
        for k in np.argsort(-cosine, kind="stable"):
            doc = int(np.searchsorted(begins, at[k], side="right")) - 1
            yield doc, int(at[k] - begins[doc] - lead) * STRIDE, int(query[k]), float(cosine[k])

    def found(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, float, float]]:
        """Document, item, cosine and share of its words, for every item that a document contains."""
        done = set()
        for doc, start, query, cosine in self.candidates(docs):
            item, offset = self.queries[query]
            if (doc, item) in done:
                continue
            words, answer = self.words[item], self.answers[item]
            start = start - offset
            place = docs[doc][max(0, start - STRIDE - len(words) // 4) : max(0, start + WIDTH + len(words))].tolist()
            if sum(map(set(place).__contains__, words)) < SHARE * len(words):  # no order can make up for missing words
                continue
            share = longest_common(words, place) / len(words)
            if share >= SHARE and longest_common(answer, place) >= ANSWERED * len(answer):
                done.add((doc, item))
                yield doc, item, cosine, share


def _search(source):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(Items(*source.value))
        for ids, docs in _groups(batches):
            rows = [(ids[doc], finder.items.ids[item], cosine, share) for doc, item, cosine, share in finder.found(docs)]
            yield pd.DataFrame(rows, columns=["id", "item", "cosine", "share"])

    return search


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", answer: str | None = None
) -> DataFrame:
    """``key, item, cosine, share``: one row for each benchmark item that a document contains.

    ``share`` is the part of the item's words found in order in one place of
    the document; ``cosine`` is that of the passage in the latent space.

    Null and empty texts contain nothing, and items without words are not
    sought. Repeated documents and repeated items each give their own rows.
    Without documents or without items the result is empty. Texts of any
    length are read whole. Columns other than those named are not read.
    """
    id_type, item_type = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks, found, context = max(1, -(-size // BLOCK_BYTES)), [], docs.sparkSession.sparkContext
    for k in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == k)
        items, every = read_items(part, item, item_text, answer)
        if items.ids:
            # Texts are read once and leave the numbers of their words, 0 for those outside of the benchmark.
            words = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(_read(context.broadcast(every)), f"id {id_type}, words binary")
            items = find_directions(read := pin(words), weigh_words(read, items, len(every) + 1))
            found.append(read.mapInPandas(_search(context.broadcast(items.fields())), f"id {id_type}, item {item_type}, cosine double, share double"))
    if not found:
        return docs.sparkSession.createDataFrame([], f"{key} {id_type}, {item} {item_type}, cosine double, share double")
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": key, "item": item})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that contain an item of the benchmark (columns ``item_id`` and ``text``).

    Each row is judged by its own text: rows without id go or stay like
    others, and of two texts under one id only the one with an item goes. Of
    repeated rows all go or all stay. Null and empty texts stay.
    """
    name = "_".join([*docs.columns, "mark"])  # longer than any column's name
    marked = docs.withColumn(name, F.concat_ws("/", F.sha2(text, 256), key))
    leaks = find_contamination(marked, benchmark, name, text).select(name).distinct()
    return marked.join(leaks, name, "left_anti").drop(name)
