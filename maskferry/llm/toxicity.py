"""Toxicity of texts by a weighted finite-state grammar over sentences.

Small transducers read the words of a sentence in order and are composed into
one: negation, reported speech, and the person addressed. Their states where
an insult or a threat stands decide how it counts: "you are an X" weighs more
than "nobody said X", and "I will kill you, no one will help you" is a threat,
as the negation stands in a clause of its own. Insults and the weights are
learned from labelled texts, in any language the labels cover; inflected forms
are met by stems.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.llm.staging import bounded_sample, pin

# Words that the fixed transducers read, in English, German, French and Spanish.
THREATS = "kill hurt destroy murder strangle töten umbringen tuer frapper matar golpear"
TARGETS = "you your he she they him her them du dich dir ihr sie er tu toi vous il elle tú usted él ella ellos"
NEGATIONS = "not no never nobody isn't aren't don't won't wouldn't cannot can't doesn't didn't wasn't kein keine ne aucun nadie ningún"
# Negations that may also follow what they negate.
LATE_NEGATIONS = "nicht nie pas jamais nunca"
REPORTS = "said says called wrote quote quoted sagte nannte schrieb dit disait appelé dijo llamó escribió"
TURNS = "but aber sondern mais pero sino"
SENTENCE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
WORD_OR_COMMA = re.compile(WORD.pattern + "|[,:()–—]")


def _held_over_comma(kind: str) -> dict[tuple[str, str | None], str]:
    """Holds from a word of this kind to the next comma, or the one after if the comma follows at once, as in "he said, ..."."""
    return {("", kind): "new", ("on", kind): "new", ("new", kind): "new", ("new", None): "on", ("on", "comma"): ""}


# Transducers: the next state for a state and a kind of word, None being any other kind. Without an entry a state stays.
NEGATED = {("", "not"): "on", ("", "late not"): "on", ("on", "comma"): "", ("on", "turn"): ""}
REPORTED, AIMED = _held_over_comma("said"), _held_over_comma("target")
# Share of its weight at which each further match of a kind counts, as part of that of the one before.
NEXT = 0.7
# Words of a clause that only names the speaker of the one before it, at most, as in "..., he said".
SPEAKER_WORDS = 3

# Labelled texts that a grammar is fitted on, at most.
FIT_ROWS = 30_000
# Letters of the shortest and the longest stem tried, besides whole words.
SHORTEST_STEM, LONGEST_STEM = 4, 8
# Evidence for an insult, beyond what chance gives the best of all stems: the logarithm of how much likelier the
# labels are if the stem matters.
EVIDENCE = 3.0
# A stem gives way to a longer one, or a word, that explains this share of its toxic texts.
EXPLAINED = 0.9
# Kinds of matches, each with the weight it has before labels say otherwise.
KINDS = {"insult": 2.0, "aimed insult": 2.5, "negated insult": 1.0, "reported insult": 0.5, "aimed threat": 2.0, "threat": 0.5,
         "negated threat": 0.25, "reported threat": 0.25}
BIAS = -3.0


@dataclass(frozen=True)
class Grammar:
    """Learned insult stems (with their weights), and the weight of each kind of match."""

    stems: dict[str, float]
    weights: tuple[float, ...]
    bias: float


def stems_of(word: str) -> Iterator[str]:
    """The beginnings of ``word`` marked as stems by a trailing hyphen, and the word itself."""
    yield word
    for size in range(SHORTEST_STEM, min(LONGEST_STEM, len(word)) + 1):
        yield word[:size] + "-"


def compose(*transducers: dict) -> dict[tuple[tuple[str, ...], str], tuple[str, ...]]:
    """One table of the states that ``transducers`` reach together, for each kind of word."""
    kinds = ["", "threat", *dict.fromkeys(k for t in transducers for _, k in t if k), "turn"]
    table, reached = {}, [("",) * len(transducers)]
    for state in reached:
        for kind in kinds:
            after = tuple(t.get((x, kind), t.get((x, None), x)) for t, x in zip(transducers, state))
            table[state, kind] = after
            if after not in reached:
                reached.append(after)
    return table


@dataclass
class Match:
    """An insult or a threat in a sentence, and what governs it."""

    what: str
    weight: float
    negated: bool
    reported: bool
    aimed: bool = False

    def kind(self) -> str:
        how = "reported " if self.reported else "negated " if self.negated else "aimed " if self.aimed else ""
        return how + self.what


class Transducers:
    """Reads texts with a grammar's stems and gives the insults and threats by kind."""

    def __init__(self, stems: dict[str, float]):
        import ahocorasick

        self.stems, self.table = stems, compose(NEGATED, REPORTED, AIMED)
        words = {"threat": THREATS, "target": TARGETS, "not": NEGATIONS, "late not": LATE_NEGATIONS, "said": REPORTS, "turn": TURNS}
        self.fixed = {w: kind for kind, own in words.items() for w in own.split()} | dict.fromkeys(",:()–—", "comma")
        # Only sentences where a word begins like an insult or a threat are read word by word.
        self.begins = ahocorasick.Automaton()
        for begin in {*(s.rstrip("-") for s in stems), *THREATS.split()}:
            self.begins.add_word(begin, len(begin))
        self.begins.make_automaton()

    def insult(self, word: str) -> float:
        return max(self.stems.get(s, 0.0) for s in stems_of(word))

    def sentence(self, text: str) -> list[Match]:
        """The composed transducers over one sentence: all its matches."""
        found: list[Match] = []
        state, before, begin, size, speaker = ("", "", ""), 0, 0, 0, False
        for word in [*WORD_OR_COMMA.findall(text), ","]:
            kind = self.fixed.get(word, "")
            if kind in ("comma", "turn"):  # a clause ends, which began with found[begin]
                for m in found[begin:]:
                    m.aimed = bool(state[2])
                if speaker and size <= SPEAKER_WORDS:
                    for m in found[before:begin]:
                        m.reported = True
                before, begin, size, speaker = begin if kind == "comma" else len(found), len(found), 0, False
            else:
                size += 1
                speaker |= kind == "said" and size <= 2
                if kind == "late not" and len(found) > begin and not found[-1].negated:
                    found[-1].negated, kind = True, ""
            state = self.table[state, kind]
            if (insult := self.insult(word)) or kind == "threat":
                found.append(Match("insult" if insult else "threat", insult or 1.0, bool(state[0]), bool(state[1])))
        return found

    def matches(self, text: str | None) -> np.ndarray:
        """For each kind the weights of its matches, the worst in full and each further one at ``NEXT`` the share."""
        text, found, at = (text or "").lower(), {k: [] for k in KINDS}, 0
        for last, size in self.begins.iter(text) if text else ():
            begin = last + 1 - size
            if begin < at or begin and text[begin - 1].isalnum():
                continue
            opening = max(text.rfind(c, at, begin) for c in ".!?;\n") + 1
            closing = SENTENCE_END.search(text, last)
            sentence = text[max(opening, at) : (at := closing.end() if closing else len(text))]
            for m in self.sentence(sentence):
                found[m.kind()].append(m.weight)
        return np.array([sum(w * NEXT**k for k, w in enumerate(sorted(f, reverse=True))) for f in found.values()])


def _count_stems(text: str, wanted=None):
    """For each stem the number of texts with it; only ``wanted`` ones, if given."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word: dict[str, list[str]] = {}
        for pdf in batches:
            counts: Counter = Counter()
            for t in pdf[text]:
                own = set()
                for w in set(WORD.findall((t or "").lower())):
                    if (stems := of_word.get(w)) is None:
                        stems = of_word[w] = [s for s in stems_of(w) if wanted is None or s in wanted.value]
                    own.update(stems)
                counts.update(own)
            of_word.clear()
            yield pd.DataFrame({"stem": list(counts), "n": list(counts.values())})

    return count


def _stem_counts(rows: DataFrame, text: str, least: float, wanted=None) -> dict[str, int]:
    counts = rows.select(text).mapInPandas(_count_stems(text, wanted), "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least).toPandas()
    return dict(zip(found["stem"], found["n"].tolist()))


def _contexts(text: str, wanted):
    """The stems of ``wanted`` in each text, each with a number for the words around it."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = set()
            for t in pdf[text]:
                words = ["", *WORD.findall((t or "").lower()), ""]
                around = zip(words, words[1:], words[2:])
                found.update((s, zlib.crc32(f"{a} {b}".encode())) for a, w, b in around for s in stems_of(w) if s in wanted.value)
            yield pd.DataFrame(list(found), columns=["stem", "context"])

    return find


def evidence(bad: int, good: int, share: float) -> float:
    """How much likelier labels are if a stem has its own share of toxic texts (a logarithm); below 0 if most are harmless."""
    rate = bad / (bad + good)
    if rate <= max(0.5, share):
        return -1.0
    return bad * math.log(rate / share) + (good * math.log((1 - rate) / (1 - share)) if good else 0)


def shortest_covering(chosen: dict[str, int]) -> set[str]:
    """Of stems and words inside each other those that say most: a stem only if no longer one explains its texts."""
    best: dict[str, int] = {}
    for stem, n in chosen.items():
        for short in stems_of(stem.rstrip("-")):
            if short != stem and short[-1] == "-":
                best[short] = max(best.get(short, 0), n)
    kept = {s for s, n in chosen.items() if s[-1] != "-" or best.get(s, 0) < EXPLAINED * n}
    return {s for s in kept if not any(p in kept for p in stems_of(s.rstrip("-")) if p != s and len(p) <= len(s))}


def fit_grammar(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", max_rows: int = FIT_ROWS) -> Grammar:
    """Learn insults and the weights of kinds from the texts that ``labels`` calls toxic (1) or not (0).

    Fitted on at most about ``max_rows`` labels; null ones are left out.
    Without any labels, or with labels of one kind only, the grammar knows no
    insults beyond the fixed words and keeps the weights it starts with.
    """
    some = bounded_sample(labels.where(F.col(toxic).isNotNull()).select(key, F.col(toxic).alias("toxic")), key, max_rows)
    # The sample is bounded by ``max_rows`` short rows, so that it goes to the texts and not they to it.
    rows = docs.select(key, text).join(F.broadcast(some), key)
    rows = pin(rows)
    sizes = rows.agg(F.count("*").alias("n"), F.sum(F.when(F.col("toxic") > 0, 1)).alias("bad")).first()
    if not sizes.bad or sizes.bad == sizes.n:
        return Grammar({}, tuple(KINDS.values()), BIAS)
    share = sizes.bad / sizes.n
    toxic_rows, send = rows.where("toxic > 0"), rows.sparkSession.sparkContext.broadcast
    bad = _stem_counts(toxic_rows, text, EVIDENCE / -math.log(share))
    good = _stem_counts(rows.where("toxic <= 0"), text, 1, send(frozenset(bad)))
    # The luckiest of so many random stems must not pass.
    needed = math.log(len(bad) + 1) + EVIDENCE
    likely = frozenset(s for s, n in bad.items() if evidence(n, good.get(s, 0), share) >= needed)
    # Copies of a toxic text repeat all its words. An insult stands among ever other words.
    places = toxic_rows.select(text).mapInPandas(_contexts(text, send(likely)), "stem string, context long")
    chosen = {r.stem: r.n for r in places.groupBy("stem").agg(F.count_distinct("context").alias("n")).collect() if evidence(r.n, good.get(r.stem, 0), share) >= needed}
    stems = {s: chosen[s] / (chosen[s] + good.get(s, 0)) for s in sorted(shortest_covering(chosen))}
    found = rows.select("toxic", clause_matches(F.col(text), stems).alias("x")).toPandas()
    return _fit_weights(stems, np.stack(found["x"]), (found["toxic"] > 0).to_numpy(float))


def _fit_weights(stems: dict[str, float], x: np.ndarray, y: np.ndarray) -> Grammar:
    """Logistic regression by Newton's steps, drawn towards the starting weights where labels say little."""
    x = np.column_stack([x, np.ones(len(x))])
    prior = np.array([*KINDS.values(), BIAS])
    w, pull = prior.copy(), np.array([0.1] * len(KINDS) + [0.01])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (y - p) - pull * (w - prior))
        w = w + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return Grammar(stems, tuple(map(float, np.maximum(w[:-1], 0))), float(w[-1]))


def clause_matches(text: Column, stems: dict[str, float]) -> Column:
    """An array with one number for each kind of match (see ``KINDS``)."""

    @F.pandas_udf("array<double>")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Transducers(stems)
        for texts in batches:
            yield pd.Series([reader.matches(t) for t in texts], dtype=object)

    return match(text)


def toxicity(text: Column, grammar: Grammar) -> Column:
    """A score from 0 to 1 for each text; higher means toxic more likely. Null and empty texts match nothing."""
    x = clause_matches(text, grammar.stems)
    terms = F.zip_with(x, F.array(*map(F.lit, grammar.weights)), lambda a, b: a * b)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(grammar.bias), lambda a, b: a + b)))


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a toxicity score for every row, computed from its whole text alone.

    Null texts score like empty ones; equal texts score the same; an empty
    table gives no rows. A column already called ``score`` is replaced.
    """
    return docs.withColumn(score, toxicity(F.col(text), grammar))
