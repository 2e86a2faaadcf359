"""Byte-level BPE as a stream: tokens leave as soon as no later byte can change them.

Encoding reads a piece of text byte by byte. For every position it knows the
last token of the encoding of everything up to there; that is the one token
ending there which may stand behind the last token at its own start. Later
text continues from one of the newest positions, as many as the longest
token has bytes. What lies before the position where all of their encodings
meet is final, so it is emitted and forgotten. Decoding turns tokens into
bytes and bytes into text, holding back at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How text is cut into pieces before merging: contractions, words, numbers, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode has it, and runs of it with the signs up to the next one. No piece spans two such runs.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Characters taken from a text at a time; the cut falls before the next space between two letters.
STRETCH = 1 << 18
# Encoded words, and checked pairs of tokens, that a task remembers.
REMEMBERED = 1 << 17
# Bytes up to which words are remembered.
SHORT = 64
# Bytes of a piece after which finished tokens are sought, so that memory stays the same however long it is.
FLUSH = 4096
# A rank behind all merges.
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in vocabulary files: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file (``tokenizers`` JSON)."""

    def __init__(self, source: str):
        spec, letters = json.loads(source), byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(self.ids[raw(a)], self.ids[raw(b)]): (rank, self.ids[raw(a + b)]) for rank, (a, b) in enumerate(merges)}
        self.halves = {merged: pair for pair, (_, merged) in self.merges.items()}
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))

    @property
    def lookahead(self) -> int:
        """A number of bytes after which an earlier token can no longer change.

        A later byte moves a token border only by a chain of merges of rising
        rank, each reaching back by one token at most.
        """
        return len(self.merges) * self.longest


class Encoder:
    """Encodes text with a vocabulary. One encoder serves one task, as it remembers what it has encoded."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        import regex

        self.vocabulary = vocabulary
        self._tokens = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            self._tokens.add_word(token.decode("latin-1"), (i, len(token)))
        self._tokens.make_automaton()
        self._pieces = regex.compile(PIECES)
        self._seam = regex.compile(r"(?<=\p{L}) (?=\p{L})")
        self._special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self._spines: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._checked: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._heads: dict[bytes, bytes] = {}

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one end of ``token`` (0 left, 1 right) while it was built, each with the rank that ended it."""
        if (found := self._spines.get((token, side))) is None:
            found = self._spines[token, side] = [(token, NEVER)]
            while halves := self.vocabulary.halves.get(token):
                token = halves[side]
                found.append((token, self.vocabulary.merges[halves][0]))
        return found

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens can stand side by side: no merge across their border ever comes before those inside them.

        Of equal merges the left one comes first. ``-1`` is the start of the text.
        """
        if (known := self._checked.get(pair)) is not None:
            return known
        if len(self._checked) >= REMEMBERED:
            self._checked.clear()
        rank = self.vocabulary.merges.get
        self._checked[pair] = fits = pair[0] < 0 or not any(
            (found := rank((a, b))) and found[0] < a_ended and found[0] <= b_ended
            for a, a_ended in self._spine(pair[0], 1)
            for b, b_ended in self._spine(pair[1], 0)
        )
        return fits

    def tokens(self, piece: bytes) -> Iterator[int]:
        """The tokens of one piece, each as soon as it is final."""
        last, start, gone = [-1], [0], 0  # by position from ``gone`` on: the last token and where it starts
        follows, known = self._follows, 0
        for end, (token, size) in self._tokens.iter(piece.decode("latin-1")):
            if end < known or size > end + 1 - gone or not follows((last[end + 1 - gone - size], token)):
                continue
            known = end + 1
            last.append(token)
            start.append(known - gone - size)
            if known - gone == FLUSH:
                alive = set(range(FLUSH + 1 - self.vocabulary.longest, FLUSH + 1))
                while len(alive) > 1:
                    alive.add(start[top := max(alive)])
                    alive.discard(top)
                final = alive.pop()
                yield from self._back(last, start, final)
                last, start, gone = last[final:], [max(0, s - final) for s in start[final:]], gone + final
        yield from self._back(last, start, len(last) - 1)

    @staticmethod
    def _back(last: list[int], start: list[int], at: int) -> list[int]:
        found = []
        while at:
            found.append(last[at])
            at = start[at]
        return found[::-1]

    def _short(self, piece: bytes) -> bytes:
        """The packed ids of a piece of up to ``SHORT`` bytes, from those of its remembered beginnings.

        The same rule as in ``tokens``, taken backwards: new words mostly
        begin like known ones, so few positions are worked out anew.
        """
        ids = self.vocabulary.ids.get
        for size in range(len(piece), 0, -1):
            if (token := ids(piece[-size:])) is None:
                continue
            own = token.to_bytes(4, "little")
            if size == len(piece):
                found = own
                break
            head = piece[:-size]
            before = self._heads.get(head) or self._short(head)
            if self._follows((int.from_bytes(before[-4:], "little"), token)):
                found = before + own
                break
        self._heads[piece] = found
        return found

    def _packed(self, run: str) -> bytes:
        """The packed ids of white space and the signs after it."""
        heads = self._heads
        if len(heads) + len(self._known) >= REMEMBERED:
            heads.clear()
            self._known.clear()
        found = []
        for piece in self._pieces.findall(run):
            raw = piece.encode("utf-8", "replace")
            if len(raw) <= SHORT:
                found.append(heads.get(raw) or self._short(raw))
            else:
                found.append(array("I", self.tokens(raw)).tobytes())
        ids = b"".join(found)
        if len(run) <= SHORT:
            self._known[run] = ids
        return ids

    def _stretches(self, text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            seam = self._seam.search(text, at + STRETCH) if len(text) - at > STRETCH else None
            yield text[at : (to := seam.start() if seam else len(text))]
            at = to

    def encode(self, text: str) -> Iterator[bytes]:
        """The token ids of ``text`` as little-endian unsigned 32-bit numbers, stretch by stretch."""
        at = 0
        for special in [*self._special.finditer(text), None]:
            for part in self._stretches(text[at : special.start() if special else len(text)]):
                known = self._known.get
                yield b"".join([known(r) or self._packed(r) for r in RUNS.findall(part)])
            if special:
                yield self.vocabulary.special[special.group()].to_bytes(4, "little")
                at = special.end()


def decode(tokens: dict[int, bytes], ids: bytes) -> Iterator[str]:
    """Text of packed token ids, stretch by stretch, from the bytes of each token. Bytes that are no UTF-8 become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    token = tokens.__getitem__
    for at in range(0, len(ids), 4 * STRETCH):
        yield state.decode(b"".join(map(token, memoryview(ids[at : at + 4 * STRETCH]).cast("I"))))
    yield state.decode(b"", final=True)


def load_vocabulary(spark: SparkSession, path: str):
    """The tokenizer file at ``path``, read on the driver and sent once to each executor (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoded(text: Column, source) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit numbers. ``source``: see ``load_vocabulary``."""

    @F.pandas_udf("binary")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(Vocabulary(source.value))
        for texts in batches:
            yield pd.Series([b"".join(encoder.encode(t or "")) for t in texts], dtype=object)

    return compute(text)


def decoded(ids: Column, tokens) -> Column:
    """Text of a column of packed token ids. ``tokens``: a broadcast of the bytes of each token, all that decoding needs."""

    @F.pandas_udf("string")
    def compute(packed: pd.Series) -> pd.Series:
        return pd.Series(["".join(decode(tokens.value, p or b"")) for p in packed], dtype=object)

    return compute(ids)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of every text in a new column ``ids``.

    Texts encode as the ``tokenizers`` library encodes them without adding
    special tokens; special tokens written out in a text are found. A null or
    empty text gives no tokens. A column already called ``ids`` is replaced.
    Every row is encoded by itself, so repeated rows and an empty table need
    no care.
    """
    return docs.withColumn(ids, encoded(F.col(text), load_vocabulary(docs.sparkSession, tokenizer)))


def decode_tokens(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed token ids in column ``ids``, special tokens included."""
    with open(tokenizer, encoding="utf-8") as f:
        tokens = Vocabulary(f.read()).bytes
    return docs.withColumn(text, decoded(F.col(ids), docs.sparkSession.sparkContext.broadcast(tokens)))
