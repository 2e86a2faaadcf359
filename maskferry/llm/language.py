"""Language of texts by unigram models over subword pieces, summed over all ways to cut a word into pieces.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all its segmentations, which a forward
pass over its bytes adds up, for many words at once. The probabilities are
estimated from labelled texts by expected piece counts (forward-backward).
"""

from __future__ import annotations

import base64
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskferry.llm.staging import bounded_sample, slices

# Labelled texts that the models are fitted on at most, and rounds of estimating piece probabilities.
FIT_ROWS, FIT_ROUNDS = 15_000, 2
# Bytes of the longest piece used (eight fit one number), and bytes of a word scored at once: longer words are scored in parts.
LONGEST, PART = 8, 24
# Word scores that a task remembers.
REMEMBERED = 1 << 19
UNKNOWN = "und"
# Signs that regular expressions count as parts of words though they are numbers, such as fractions.
NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
LETTERS, SIGNS = re.compile(r"[^\W\d_]+"), re.compile(f"[{NUMBERS}]")
SINGLE = frozenset(NUMBERS)


def read_pieces(source: bytes) -> np.ndarray:
    """Sorted codes of a vocabulary's pieces: all single bytes, and what the rank file lists, in lower case, without spaces.

    The file has one base64 piece and its rank per line.
    """
    listed = {base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower().encode() for line in source.splitlines() if line.strip()}
    pieces = {p for p in listed if 0 < len(p) <= LONGEST} | {bytes([b]) for b in range(1, 256)}
    return np.sort(np.array([int.from_bytes(p.ljust(LONGEST, b"\0"), "big") for p in pieces], np.uint64))


class Lattice:
    """All pieces inside a list of words: ``cut[start][size]`` has each word's piece there, or one past the last piece for none."""

    def __init__(self, words: list[bytes], pieces: np.ndarray):
        self.count = len(words)
        # Longest words first, so that those that reach a position are a leading block.
        self.order = np.argsort([-len(w) for w in words], kind="stable")
        block = np.array([words[k].ljust(PART + LONGEST, b"\0") for k in self.order], f"S{PART + LONGEST}")
        letters = np.frombuffer(block.tobytes(), np.uint8).reshape(len(words), -1).astype(np.uint64)
        self.sizes = np.array([len(words[k]) for k in self.order])
        self.width = int(self.sizes.max(initial=0))
        self.reach = [int((self.sizes >= k).sum()) for k in range(self.width + 1)]
        self.cut = {}
        for start in range(self.width):
            code = np.zeros(self.reach[start + 1], np.uint64)
            for size in range(1, min(LONGEST, self.width - start) + 1):
                n = self.reach[start + size]
                code = code[:n] | (letters[:n, start + size - 1] << np.uint64(8 * (LONGEST - size)))
                at = np.searchsorted(pieces, code)
                at[at == len(pieces)] = 0
                self.cut[start, size] = np.where(pieces[at] == code, at, len(pieces))

    def forward(self, table: np.ndarray) -> np.ndarray:
        """For each word and position, the probability of all segmentations up to there; a column for each language."""
        sums = np.zeros((self.width + 1, self.count, table.shape[1]))
        sums[0] = 1
        for start in range(self.width):
            for size in range(1, min(LONGEST, self.width - start) + 1):
                at = self.cut[start, size]
                sums[start + size, : len(at)] += sums[start, : len(at)] * table[at]
        return sums

    def word_scores(self, table: np.ndarray) -> np.ndarray:
        """The log-probability of each word in each language, in the order the words came in."""
        found = np.empty((self.count, table.shape[1]))
        found[self.order] = np.log(self.forward(table)[self.sizes, np.arange(self.count)])
        return found

    def expected(self, table: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected piece counts over all segmentations, each word taken ``weight`` times (a column for each language)."""
        ahead = self.forward(table)
        behind = np.zeros_like(ahead)
        behind[self.sizes, np.arange(self.count)] = weight[self.order] / ahead[self.sizes, np.arange(self.count)]
        counts = np.zeros_like(table)
        for start in range(self.width - 1, -1, -1):
            for size in range(1, min(LONGEST, self.width - start) + 1):
                at = self.cut[start, size]
                step = table[at] * behind[start + size, : len(at)]
                behind[start, : len(at)] += step
                for k in range(table.shape[1]):
                    counts[:, k] += np.bincount(at, (ahead[start, : len(at), k] * step[:, k]), len(table))
        return counts


def words_of(text: str | None) -> list[str]:
    """The words of a text, in lower case: its longest runs of letters."""
    lower = (text or "").lower()
    # Few texts hold such signs, and looking for them in an expression takes longer than all the rest.
    return LETTERS.findall(lower if lower.isascii() or SINGLE.isdisjoint(set(lower)) else SIGNS.sub(" ", lower))


def parts_of(word: str) -> list[bytes]:
    raw = word.encode("utf-8", "replace")
    return [raw[at : at + PART] for at in range(0, len(raw), PART)]


def _count_words(text: str):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            counts: Counter = Counter()
            for t, language in zip(pdf[text], pdf["language"]):
                counts.update((p, language) for w in words_of(t) for p in parts_of(w))
            yield pd.DataFrame({"word": [w for w, _ in counts], "language": [x for _, x in counts], "n": list(counts.values())})

    return count


def _expected_counts(pieces: np.ndarray, table: np.ndarray, languages: list[str]):
    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(table)
        for pdf in batches:
            for at in range(0, len(pdf), 20_000):
                part = pdf.iloc[at : at + 20_000]
                weight = np.zeros((len(part), len(languages)))
                weight[np.arange(len(part)), part["language"].map(languages.index)] = part["n"]
                total += Lattice([bytes(w) for w in part["word"]], pieces).expected(table, weight)
        at, language = np.nonzero(total)
        yield pd.DataFrame({"piece": at, "language": language, "n": total[at, language]})

    return expect


class Languages:
    """Fitted piece probabilities: ``table`` has a row for each piece (and one of zeros) and a column for each language."""

    def __init__(self, names: list[str], pieces: np.ndarray, table: np.ndarray):
        self.names, self.pieces, self.table = names, pieces, table


def fit_languages(labelled: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", language: str = "lang", max_rows: int = FIT_ROWS) -> Languages:
    """Learn piece probabilities from texts with a known language (rows without one are left out).

    Fitted on at most about ``max_rows`` rows. ``vocabulary`` is the path of
    the rank file that names the pieces, read on the driver.
    """
    with open(vocabulary, "rb") as f:
        pieces = read_pieces(f.read())
    rows = bounded_sample(labelled.where(F.col(language).isNotNull()).select(key, text, F.col(language).alias("language")), key, max_rows)
    words = rows.mapInPandas(_count_words(text), "word binary, language string, n long").groupBy("word", "language").agg(F.sum("n").alias("n")).persist()
    names = [r.language for r in words.select("language").distinct().orderBy("language").collect()]
    table = np.full((len(pieces) + 1, len(names)), 1 / len(pieces))
    table[-1] = 0
    for _ in range(FIT_ROUNDS if names else 0):
        counts = words.mapInPandas(_expected_counts(pieces, table, names), "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        table = np.full_like(table, 0.01)
        table[counts["piece"], counts["language"]] += counts["n"]
        table[-1] = 0
        table /= table.sum(axis=0)
    words.unpersist()
    return Languages(names, pieces, table)


def _predict(source) -> callable:
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = Languages(*source.value)
        known, scores = {}, np.empty((0, len(models.names)))
        for texts in batches:
            found: list[tuple[str, float]] = []
            for some in slices(texts):
                words = [words_of(t) for t in some]
                if len(known) > REMEMBERED:
                    known, scores = {}, scores[:0]
                new = list({w for own in words for w in own if w not in known})
                parts = [(k, p) for k, w in enumerate(new) for p in parts_of(w)]
                if parts and models.names:
                    own = np.zeros((len(new), len(models.names)))
                    np.add.at(own, [k for k, _ in parts], Lattice([p for _, p in parts], models.pieces).word_scores(models.table))
                    known |= zip(new, range(len(known), len(known) + len(new)))
                    scores = np.concatenate([scores, own])
                for own in words:
                    if not own or not models.names:
                        found.append((UNKNOWN, 0.0))
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, own), np.int64, len(own))].sum(axis=0)
                    best = int(total.argmax())
                    found.append((models.names[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(found, columns=["language", "score"])

    return predict


def predicted_language(text: Column, models: Languages, spark: SparkSession) -> Column:
    """A struct of the likeliest language and its probability among the learned ones."""
    predict = _predict(spark.sparkContext.broadcast((models.names, models.pieces, models.table)))

    @F.pandas_udf("language string, score double")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from predict(batches)

    return compute(text)


def identify_languages(docs: DataFrame, models: Languages, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of every whole text and its probability.

    A null text, and one without any letter, is ``und`` with score 0. Ties go
    to the language first in the alphabet. Equal texts get equal answers; an
    empty table gives no rows. Columns already called ``language`` and
    ``score`` are replaced.
    """
    name = "_".join([*docs.columns, "found"])  # longer than any column's name
    found = docs.withColumn(name, predicted_language(F.col(text), models, docs.sparkSession))
    return found.withColumns({language: F.col(f"`{name}`.language"), score: F.col(f"`{name}`.score")}).drop(name)
