"""Phrases whose words occur together more often than their parts, counted exactly over a whole corpus.

Phrases grow word by word. Frequent words get numbers by rank, so that the
pairs of the most frequent ones form a dense tile that a plain array counts;
all other pairs are sorted lists of places and counts. Frequent pairs get
numbers in turn, and two that overlap are the next longer phrase. A phrase
is counted only if both its parts are frequent, as they must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maskferry.llm.staging import pin
from maskferry.llm.word_blocks import BETWEEN, BLOCK_WORDS, Numbers, added, dealt, new_block, over_all_blocks, shards_for, squeezed

LONGEST, LEAST, BEST = 4, 30, 2000
# Pairs of symbols below this number are counted in a dense tile.
DENSE = 1024
# Each sign that ends a piece of text, and what stands between a language and a word (no UTF-8 text has either byte).
ENDS, OF = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)), b"\xfe"
SYMBOLS, FOUND = "block long, symbols binary", "block long, shard int, names binary, phrases array<struct<id: long, left: long, right: long, lang: string, word: string, n: long>>"


def _pack(shards: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, size, texts, numbers = 0, 0, [], {}

        def block() -> pd.DataFrame:
            # Every language has numbers of its own, from 1 on; 0 ends a piece.
            starts = dict(zip(numbers, np.cumsum([0, *(len(own) - 1 for own in numbers.values())]).tolist()))
            words, place, held = dealt([language + OF + w for language, own in numbers.items() for w in own if w != BETWEEN], shards)
            place = np.append(place, np.int32(-1))
            flat = place[np.concatenate([np.where(own > 0, own + (starts[language] - 1), -1) for language, own in texts])]
            counts = np.bincount(flat[flat >= 0], minlength=len(words))
            return pd.DataFrame({"block": [new_block(seen)], "symbols": [flat.tobytes()], "words": [BETWEEN.join(words)], "held": [squeezed(held)], "counts": [squeezed(counts)]})

        for pdf in batches:
            for text, language in zip(pdf["text"], pdf["language"]):
                language = language.encode()
                if language not in numbers:
                    numbers[language] = Numbers()
                    numbers[language][BETWEEN]
                words = ((text or "").encode("utf-8", "replace").lower().translate(ENDS) + BETWEEN).replace(BETWEEN, b" \xff ").split()
                texts.append((language, numbers[language].of(words)))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield block()
                    seen, size, texts, numbers = seen + 1, 0, [], {}
        if texts:
            yield block()

    return pack


def _name(pdf: pd.DataFrame, own: list[np.ndarray], totals: np.ndarray, shards: int, least: int) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Number what a shard has often enough, the most frequent first, and answer every block."""
    order = np.argsort(-totals, kind="stable")[: (totals >= least).sum()]
    names = np.full(len(totals), -1, np.int64)
    names[order] = np.arange(len(order)) * shards + int(pdf["shard"].iloc[0])
    if names.max(initial=0) >= 1 << 31:
        raise ValueError("too many frequent phrases for pairs of them to fit one number: count fewer by a higher least count")
    rows = pd.DataFrame({"block": pdf["block"], "shard": pdf["shard"], "names": [names[at].astype(np.int32).tobytes() for at in own], "phrases": None})
    return order, names, rows


def _count_words(shards: int, least: int, pdf: pd.DataFrame) -> pd.DataFrame:
    own, every, totals = added(pdf)
    order, names, rows = _name(pdf, own, totals, shards, least)
    phrases = [{"id": int(names[k]), "n": int(totals[k])} | dict(zip(("lang", "word"), (part.decode() for part in every[k].split(OF)))) for k in order]
    # All words of a language together, as a phrase without number.
    at, languages = pd.factorize(np.array([w[: w.index(OF)] for w in every], object))
    whole = np.zeros(len(languages), np.int64)
    np.add.at(whole, at, totals)
    rows.at[rows.index[0], "phrases"] = phrases + [{"lang": x.decode(), "n": int(n)} for x, n in zip(languages, whole)]
    return rows


def pairs_in(symbols: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct neighbouring symbols by shard, as one number each, with counts and the number in each shard.

    Also where pairs begin, and which of the distinct ones each is.
    """
    starts = np.nonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))[0]
    left, right = symbols[starts].astype(np.int64), symbols[starts + 1]
    dense = (left < DENSE) & (right < DENSE)
    cell = left[dense] * DENSE + right[dense]
    tile = np.bincount(cell, minlength=DENSE * DENSE)
    full = np.nonzero(tile)[0]
    tile_place = np.zeros(DENSE * DENSE, np.int32)
    tile_place[full] = np.arange(len(full))
    sparse, at, counts = np.unique(left[~dense] << 32 | right[~dense], return_inverse=True, return_counts=True)
    pairs = np.concatenate([full // DENSE << 32 | full % DENSE, sparse])
    which = np.empty(len(starts), np.int32)
    which[dense], which[~dense] = tile_place[cell], at + len(full)
    shard = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(pairs), np.int32)
    place[order] = np.arange(len(pairs))
    return pairs[order], np.concatenate([tile[full], counts])[order], np.bincount(shard.astype(np.int64), minlength=shards), starts, place[which]


def _send_pairs(shards: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for block, symbols in zip(pdf["block"], pdf["symbols"]):
                pairs, counts, held, *_ = pairs_in(np.frombuffer(symbols, np.int32), shards)
                ends = np.cumsum(held)
                rows = [(k, block, pairs[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if b > a]
                yield pd.DataFrame(rows, columns=["shard", "block", "pairs", "counts"])

    return send


def _count_pairs(shards: int, least: int, pdf: pd.DataFrame) -> pd.DataFrame:
    pairs = [np.frombuffer(p, np.int64) for p in pdf["pairs"]]
    at, every = pd.factorize(np.concatenate(pairs))
    totals = np.zeros(len(every), np.int64)
    np.add.at(totals, at, np.concatenate([np.frombuffer(c, np.int64) for c in pdf["counts"]]))
    order, names, rows = _name(pdf, np.split(at, np.cumsum([len(p) for p in pairs])[:-1]), totals, shards, least)
    rows.at[rows.index[0], "phrases"] = [{"id": int(names[k]), "left": int(every[k]) >> 32, "right": int(every[k]) & 0xFFFFFFFF, "n": int(totals[k])} for k in order]
    return rows


def _rename(shards: int | None):
    """A block's next symbols: words become frequent words (without ``shards``), or neighbours become frequent pairs."""

    def rename(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        symbols = np.frombuffer(block["symbols"].iloc[0], np.int32)
        names = np.frombuffer(b"".join(found.sort_values("shard")["names"]), np.int32)
        if shards is None:
            new = np.append(names, np.int32(-1))[symbols]
        else:
            *_, starts, which = pairs_in(symbols, shards)
            new = np.full(len(symbols), -1, np.int32)
            new[starts] = names[which]
        # One break is as good as many.
        new = new[(new >= 0) | np.append(new[1:] >= 0, False)] if len(new) else new
        return pd.DataFrame({"block": block["block"], "symbols": [new.tobytes()]})

    return rename


def _renamed(blocks: DataFrame, found: DataFrame, shards: int | None) -> DataFrame:
    named = found.select("block", "shard", "names")
    return pin(blocks.select("block", "symbols").groupBy("block").cogroup(named.groupBy("block")).applyInPandas(_rename(shards), SYMBOLS))


def count_phrases(docs: DataFrame, text: str, language: str, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words of each language, and for each length the frequent phrases.

    Phrases are ``id, words, lang, n, starts, ends``: the last two hold the
    counts of the first 1, 2, ... words and of the last ones.
    """
    shards = shards_for(docs, text)
    rows = docs.select(F.col(text).alias("text"), F.coalesce(language, F.lit("und")).alias("language"))
    blocks = pin(rows.mapInPandas(_pack(shards), "block long, symbols binary, words binary, held binary, counts binary"))
    found = pin(over_all_blocks(blocks, lambda pdf: _count_words(shards, least, pdf), FOUND))
    listed = found.select(F.inline("phrases"))
    one = F.array("n")
    words = listed.where("id is not null").select("id", F.array("word").alias("words"), "lang", "n", one.alias("starts"), one.alias("ends"))
    sizes = listed.where("id is null").groupBy("lang").agg(F.sum("n").alias("size"))
    every, blocks = [words], _renamed(blocks, found, None)
    for length in range(2, LONGEST + 1):
        sent = blocks.mapInPandas(_send_pairs(shards), "shard int, block long, pairs binary, counts binary")
        found = pin(sent.groupBy("shard").applyInPandas(lambda pdf: _count_pairs(shards, least, pdf), FOUND))
        left, right = (every[-1].select(*(F.col(c).alias(f"{side}_{c}") for c in every[-1].columns)) for side in ("left", "right"))
        pairs = found.select(F.inline("phrases")).join(left, F.col("left") == F.col("left_id")).join(right, F.col("right") == F.col("right_id"))
        every.append(pin(pairs.select(
            "id", F.concat("left_words", F.slice("right_words", -1, 1)).alias("words"), F.col("left_lang").alias("lang"), "n",
            F.concat("left_starts", F.array("n")).alias("starts"), F.concat("right_ends", F.array("n")).alias("ends"), "left", "right",
        )))
        if length < LONGEST:
            blocks = _renamed(blocks, found, shards)
    return sizes, every


def find_collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST, top: int = BEST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of two to four words.

    Words are what spaces and tabs separate inside pieces of text, which end
    at line breaks and ``.,;:!?``; ASCII letters are in lower case. ``a``
    counts the phrase (at least ``least``), ``l`` and ``r`` the two parts of
    its lowest-scoring cut, ``n`` all words of the language. The score is
    ``floor(2000000 * a / (l + r))``. A phrase inside a longer one that
    occurs at least four fifths as often is left out.

    Equal scores go by higher ``a``, then by the phrase in byte order; of
    equal cuts the first counts. A null language is ``und``, a null text
    empty. Repeated rows count each time; an empty table gives no rows. Other
    columns are not read, whatever their names.
    """
    sizes, every = count_phrases(docs, text, language, least)
    found = []
    for length, phrases in enumerate(every[1:], 2):
        cuts = [
            F.struct(F.expr(f"(cast(2000000 as decimal(20, 0)) * n) div (starts[{k - 1}] + ends[{length - k - 1}])").alias("score"), F.lit(k).alias("k"),
                     F.col("starts")[k - 1].alias("l"), F.col("ends")[length - k - 1].alias("r"))
            for k in range(1, length)
        ]
        phrases = phrases.select("id", "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.array_min(F.array(*cuts)).alias("cut"))
        if length < LONGEST:
            longer = every[length].select(F.explode(F.array_distinct(F.array("left", "right"))).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longer"))
            phrases = phrases.join(longer, "id", "left").where("longer is null or cast(100 as decimal(20, 0)) * longer < cast(80 as decimal(20, 0)) * a").drop("longer")
        found.append(phrases)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("size").alias("n"), "cut.score")
