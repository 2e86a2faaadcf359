"""Secrets in texts: known forms, and strings that look random to a character model.

Passwords and tokens in assignments, access keys and long hexadecimal strings
have fixed forms. Other secrets are found by two Markov models of characters,
one of random strings and one of ordinary words and identifiers: a string is
reported if it is much likelier under the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.llm.staging import bounded_sample

# Known forms, the group whose length counts, and the least length.
FORMS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*FORMS, "random")
# Strings that the models judge: runs of the characters that keys and identifiers are made of.
SHORTEST = 16
STRINGS = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
# What ordinary strings are learned from: words and identifiers of some length.
ORDINARY = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
# A string is reported from this log-likelihood ratio on: it outweighs one secret in about a million strings.
LEAST_RATIO = 14.0
# Documents whose strings the models are trained on, at most.
FIT_ROWS = 20_000


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (by its place in ``KINDS``) and end of all secrets of known form, in this order."""
    return sorted(
        (m.start(), k, m.end())
        for k, (form, group, least) in enumerate(FORMS.values())
        for m in form.finditer(text)
        if len(m.group(group)) >= least
    )


def _codes(string: str) -> np.ndarray:
    """The characters as numbers, with 0 before the first and after the last."""
    return np.frombuffer(b"\0" + string.encode("ascii", "replace") + b"\0", np.uint8)


def transition_counts(strings: list[str]) -> np.ndarray:
    """How often each of 128 characters follows another in ``strings``."""
    codes = [_codes(s) for s in strings]
    pairs = np.concatenate([c[:-1].astype(np.int64) * 128 + c[1:] for c in codes]) if codes else np.zeros(0, np.int64)
    return np.bincount(pairs, minlength=128 * 128)


def _labelled(text: str):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            random, ordinary = set(), set()
            for t in pdf[text]:
                spans = known_secrets(t or "")
                random.update(FORMS["assign"][0].match(t, a).group(2) if kind == 0 else t[a:b] for a, kind, b in spans)
                ordinary.update(m.group() for m in ORDINARY.finditer(t or "") if not any(a < m.end() and m.start() < b for a, _, b in spans))
            yield pd.DataFrame({"string": [*random, *ordinary], "random": [True] * len(random) + [False] * len(ordinary)})

    return find


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", max_rows: int = FIT_ROWS) -> DataFrame:
    """``string, random``: values of known secrets, and ordinary strings, each once, from at most about ``max_rows`` documents."""
    rows = bounded_sample(docs.select(key, text), key, max_rows).select(text)
    return rows.mapInPandas(_labelled(text), "string string, random boolean").distinct()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((2, 128 * 128), np.int64)
    for pdf in batches:
        for label in (0, 1):
            total[label] += transition_counts(pdf["string"][pdf["random"] == bool(label)].tolist())
    label, pair = np.nonzero(total)
    yield pd.DataFrame({"label": label, "pair": pair, "n": total[label, pair]})


def fit_models(strings: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of random against ordinary for each pair of characters, from labelled strings.

    Without samples of both kinds nothing is told apart: all ratios are 0.
    """
    counts = strings.mapInPandas(_count, "label int, pair int, n long").groupBy("label", "pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((2, 128, 128))
    table.reshape(2, -1)[counts["label"], counts["pair"]] = counts["n"]
    if not table.any(axis=(1, 2)).all():
        return np.zeros((128, 128))
    # Pairs never seen get the share of their second character.
    ends = (table.sum(axis=1, keepdims=True) + 0.5) / (table.sum(axis=(1, 2), keepdims=True) + 64)
    logs = np.log((table + 8 * ends) / (table.sum(axis=2, keepdims=True) + 8))
    return logs[1] - logs[0]


def ratio(string: str, models: np.ndarray) -> float:
    """How much likelier ``string`` is as a random one (a logarithm)."""
    codes = _codes(string)
    return float(models[codes[:-1], codes[1:]].sum())


def _outside(start: int, end: int, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts from ``start`` to ``end`` that no span covers."""
    for a, _, b in spans:
        if start < b and a < end:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def secrets_in(text: str | None, models: np.ndarray) -> list[tuple[int, int, int]]:
    """All secrets of known form, and random-looking strings beside and between them."""
    found, text = known_secrets(text or ""), text or ""
    more = [
        (a, len(FORMS), b)
        for m in STRINGS.finditer(text)
        for a, b in _outside(m.start(), m.end(), found)
        if b - a >= SHORTEST and ratio(text[a:b], models) >= LEAST_RATIO
    ]
    return sorted(found + more)


def secret_spans(text: Column, models: np.ndarray) -> Column:
    """An array of ``kind:start:end`` for each text, by start; places count characters, the end excluded."""

    @F.pandas_udf("array<string>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[f"{KINDS[kind]}:{a}:{b}" for a, kind, b in secrets_in(t, models)] for t in texts], dtype=object)

    return scan(text)


def find_secrets(docs: DataFrame, models: np.ndarray, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` with the spans of all secrets of every whole text.

    Null and empty texts have none. Equal texts have equal spans; an empty
    table gives no rows. A column already called ``spans`` is replaced.
    """
    return docs.withColumn(spans, secret_spans(F.col(text), models))
