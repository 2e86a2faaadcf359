"""The probability of texts under a causal self-attention model over subwords, beside that of a plain word model.

Words (ASCII letters in lower case) are cut into pieces of a fixed public
vocabulary. The counts of all pieces and of all neighbouring ones in the
training texts come first; attention is then trained on every window of the
training texts, by all tasks at once, whose parameters are averaged. The
most frequent pieces are symbols of their own, the others share symbols with
pieces of similar frequency and split their probability by frequency.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.llm import attention
from maskferry.llm.staging import pin, sum_over_tasks
from maskferry.llm.word_blocks import BETWEEN, Numbers, added, dealt, new_block, over_all_blocks, shards_for, squeezed, unsqueezed

# The pace of training, windows in one step of it, and symbols shared by several pieces.
RATE, AT_ONCE, SHARED = 0.01, 256, 32
# Words in a block, about: what a task computes with at once takes about a hundred bytes for each.
BLOCK_WORDS = 1 << 18
BLOCKS = "block long, ids array<string>, ends binary, trains binary, numbers binary, words binary, held binary, counts binary, pieces binary, sizes binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary's pieces: one in base64 on each line, followed by its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


def piece_lengths(ranks: dict[bytes, int]) -> np.ndarray:
    """The bytes of each piece, by its rank."""
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(p) for p in ranks]
    return lengths


def cut_words(words: list[bytes], lengths: np.ndarray, encoder) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words, each with a space before it, and how many each word has."""
    text = (b" " + b" ".join(words)).decode("utf-8", "replace")
    pieces = np.array(encoder.encode_ordinary(text), np.int32)
    upto = np.cumsum(lengths[pieces])
    # Words hold no space, so that each one begins at a space.
    starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == ord(" "))
    return pieces, np.diff(np.searchsorted(upto, starts, side="right"), append=len(pieces))


def _pack(source, shards: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tiktoken import Encoding

        ranks, seen = source.value, 0
        encoder, lengths = Encoding("pieces", pat_str=r" ?[^ ]+", mergeable_ranks=ranks, special_tokens={}), piece_lengths(ranks)

        def block(ids: list, trains: list, texts: list[np.ndarray], numbers: Numbers) -> pd.DataFrame:
            words, place, held = dealt(list(numbers), shards)
            flat, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
            pieces, cut = cut_words(words, lengths, encoder) if words else (np.zeros(0, np.int32), np.zeros(0, np.int64))
            flat = place[flat] if words else flat
            counts = np.bincount(flat[np.repeat(trains, sizes)], minlength=len(words))
            held, counts = squeezed(held), squeezed(counts)
            ends, marks, flat, pieces, cut = map(packed, (np.cumsum(sizes), np.array(trains), flat, pieces, cut))
            return pd.DataFrame([(new_block(seen), ids, ends, marks, flat, BETWEEN.join(words), held, counts, pieces, cut)], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        ids, trains, texts, size, numbers = [], [], [], 0, Numbers()
        for pdf in batches:
            for key, text, train in zip(pdf["id"], pdf["text"], pdf["train"]):
                ids.append(key)
                trains.append(bool(train))
                texts.append(numbers.of((text or "").encode("utf-8", "replace").lower().split()))
                size += len(texts[-1]) + 1
                if size >= BLOCK_WORDS:
                    yield block(ids, trains, texts, numbers)
                    ids, trains, texts, size, numbers, seen = [], [], [], 0, Numbers(), seen + 1
        if ids:
            yield block(ids, trains, texts, numbers)

    return pack


def packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(squeezed(numbers), 1)


def unpacked(data: bytes) -> np.ndarray:
    return unsqueezed(zstandard.decompress(data))


class Texts:
    """The texts of one block, as pieces one after another, each text with an end."""

    def __init__(self, row, end: int):
        ends, trains, numbers, pieces, sizes = (unpacked(row[c]) for c in ("ends", "trains", "numbers", "pieces", "sizes"))
        self.trains = trains > 0
        # The end of a text is one more word, whose only piece is ``end``.
        self.words = np.insert(numbers, ends, len(sizes))
        self.word_ends = ends + np.arange(1, len(ends) + 1)
        pieces, sizes = np.append(pieces, end), np.append(sizes, 1)
        own = sizes[self.words]
        upto = np.cumsum(own)
        self.ends = upto[self.word_ends - 1]
        self.pieces = pieces[np.repeat((np.cumsum(sizes) - sizes)[self.words] - upto + own, own) + np.arange(upto[-1])]

    def windows(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each window reads and where it predicts (see ``attention.windows``), and the symbols there."""
        symbols = symbol[self.pieces].astype(np.int32)
        seen, at = attention.windows(symbols, self.ends)
        return seen, at, symbols[np.maximum(at, 0)]

    def in_training(self, at: np.ndarray) -> np.ndarray:
        return np.repeat(self.trains, np.diff(self.ends, prepend=0))[np.maximum(at, 0)] & (at >= 0)


def share_symbols(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's symbol, and the logarithm of the piece's share of it."""
    order, own = np.argsort(-counts, kind="stable"), attention.SYMBOLS - SHARED
    symbol, rest = np.zeros(len(counts), np.int64), order[own:]
    symbol[order[:own]] = np.arange(min(own, len(order)))
    upto = np.cumsum(counts[rest] + 1)
    symbol[rest] = own + (upto - 1) * SHARED // (upto[-1:] + 1)
    return symbol, np.log((counts + 1) / np.bincount(symbol, counts + 1)[symbol])


def fit_model(blocks: DataFrame, size: int) -> tuple[np.ndarray, ...]:
    """Symbols of pieces, their shares, tables of pairs and attention's parameters; pieces are numbered below ``size``, the last being the end."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for pdf in batches:
            yield from pdf.to_dict("records")

    def count_pieces(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(size)
        for row in rows(batches):
            counts, pieces, sizes, trains = unsqueezed(row["counts"]), *(unpacked(row[c]) for c in ("pieces", "sizes", "trains"))
            total += np.bincount(pieces, np.repeat(counts, sizes), size)
            total[-1] += trains.sum()
        return total

    symbol, share = share_symbols(sum_over_tasks(blocks.select("counts", "pieces", "sizes", "trains"), size, count_pieces))
    pairs_shape = (attention.SYMBOLS + 2, attention.SYMBOLS)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros(pairs_shape[0] * pairs_shape[1])
        for row in rows(batches):
            texts = Texts(row, size - 1)
            symbols = symbol[texts.pieces]
            last = np.concatenate([[attention.START], symbols[:-1]])
            last[texts.ends[:-1]] = attention.START
            some = np.repeat(texts.trains, np.diff(texts.ends, prepend=0))
            total += np.bincount(last[some] * attention.SYMBOLS + symbols[some], minlength=len(total))
        return total

    texts = blocks.select("block", "ends", "trains", "numbers", "pieces", "sizes")
    tables = attention.foretold(sum_over_tasks(texts, pairs_shape[0] * pairs_shape[1], count_pairs).reshape(pairs_shape))
    source = blocks.sparkSession.sparkContext.broadcast((symbol, tables))

    def train(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        symbol, tables = source.value
        flat, weight = attention.untrained(), 0
        for row in rows(batches):
            seen, at, wanted = (texts := Texts(row, size - 1)).windows(symbol)
            counted = texts.in_training(at)
            some = np.nonzero(counted.any(axis=1))[0]
            if len(some):
                flat = attention.trained(flat, tables, seen[some], wanted[some], counted[some], RATE, AT_ONCE)
                weight += len(some)
        return np.append(flat * weight, weight)

    total = sum_over_tasks(texts, attention.SIZE + 1, train)
    return symbol, share, *tables, (total[:-1] / total[-1] if total[-1] else attention.untrained()).astype(np.float32)


def _totals(pdf: pd.DataFrame) -> pd.DataFrame:
    own, _, totals = added(pdf)
    rows = pd.DataFrame({"block": pdf["block"], "shard": pdf["shard"], "totals": [squeezed(totals[at]) for at in own], "distinct": 0, "tokens": 0})
    rows.loc[0, ["distinct", "tokens"]] = (totals > 0).sum(), totals.sum()
    return rows


def _score(source, end: int, texts: int, tokens: int, distinct: int):
    def score(blocks: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        symbol, share, groups, insides, flat = source.value
        row = blocks.iloc[0]
        own, model = Texts(row, end), attention.Model(flat, groups, insides)
        known = np.concatenate([*map(unsqueezed, totals.sort_values("shard")["totals"]), [texts]])[own.words]
        begins = np.concatenate([[0], own.word_ends[:-1]])
        seen, at, wanted = own.windows(symbol)
        found = share[own.pieces]
        found[at[at >= 0]] += model.log_probabilities(seen, wanted)[at >= 0]
        return pd.DataFrame({
            "id": row["ids"],
            "n_tokens": own.word_ends - begins,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), begins),
            "base_score": np.add.reduceat(np.log10((known + 1) / (tokens + distinct + 1)), begins),
            "score": np.add.reduceat(found, np.concatenate([[0], own.ends[:-1]])) / np.log(10),
        })

    return score


def score_texts(docs: DataFrame, vocabulary: str, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Both models learn from the rows for which ``train`` holds. Tokens are the
    words between ASCII white space and one end for each text. ``base_score``
    adds up log10 of each token's share of the training tokens, one added to
    every count and once more for all unknown words. ``score`` is log10 of
    the text's probability under the attention model.

    A null text is scored like an empty one, which has its end alone; a null
    ``train`` counts as false. Repeated rows get the same answer each; texts
    of any length are read whole. Without training rows all words are
    unknown; an empty table gives no rows. Other columns are not read,
    whatever their names.
    """
    kind, ranks = docs.schema[key].dataType, read_ranks(vocabulary)
    end, spark = max(ranks.values()) + 1, docs.sparkSession
    rows = docs.select(F.col(key).cast("string").alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    blocks = pin(rows.mapInPandas(_pack(spark.sparkContext.broadcast(ranks), shards_for(docs, text)), BLOCKS))
    model = fit_model(blocks, end + 1)
    totals = pin(over_all_blocks(blocks, _totals, "block long, shard int, totals binary, distinct long, tokens long"))
    texts = rows.where("train").count()
    distinct, tokens = (n or 0 for n in totals.agg(F.sum("distinct"), F.sum("tokens")).first())
    distinct, tokens = distinct + (texts > 0), tokens + texts  # the end of a text is a token too
    score = _score(spark.sparkContext.broadcast(model), end, texts, tokens, distinct)
    found = blocks.drop("words", "held", "counts").groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(score, "id string, n_tokens long, n_known long, base_score double, score double")
    return found.select(F.col("id").cast(kind).alias(key), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
