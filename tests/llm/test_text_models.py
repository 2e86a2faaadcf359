"""Language-model scores, lexical search and phrases against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from maskferry.llm import attention, lexical, lm_scores, phrases
from tests.conftest import spark

WORDS = "river Stone garden, Cloud winter. paper naïve music 12 über the the the of of a".split()
DOCS = "doc_id long, text string, lang string, id string, block int, n int"


def rows():
    """Nulls, empty texts, repeated rows and ids, one long text, and columns whose names operators use inside."""
    rng = random.Random(2)
    texts = [None, "", " \t\n", "a\x1cb   c", *(" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)), " ".join(rng.choices(WORDS, k=30_000))]
    found = [(k, t, rng.choice(["en", "de", None]), "x", 1, 2) for k, t in enumerate(texts)]
    return [*found, *found[20:24], (None, "the river, Stone", "en", "x", 1, 2), (7, "two texts under one id", "en", "x", 1, 2)]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_texts_are_scored(spark, monkeypatch):
    monkeypatch.setattr(lm_scores, "BLOCK_WORDS", 500)
    docs, path = rows(), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    frame, train = spark.createDataFrame(docs, DOCS).repartition(3), F.col("doc_id") % 3 > 0
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [""] for _, t, *_ in docs]
    counts = Counter(w for own, (k, *_) in zip(words, docs) if k and k % 3 for w in own)
    tokens, distinct = sum(counts.values()), len(counts)
    want = sorted((str(k), len(own), sum(counts[w] > 0 for w in own), tokens, round(sum(math.log10((counts[w] + 1) / (tokens + distinct + 1)) for w in own), 6)) for own, (k, *_) in zip(words, docs))
    found = lm_scores.score_texts(frame, path, train).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == want
    assert all(r.score < 0 for r in found)
    by_text = {}
    for r in found:
        by_text.setdefault((r.doc_id, r.n_tokens), set()).add(r.score)
    assert all(len(scores) == 1 for scores in by_text.values())
    assert lm_scores.score_texts(frame.limit(0), path, train).count() == 0
    alone = lm_scores.score_texts(frame, path, F.lit(None).cast("boolean")).first()
    assert alone.n_known == alone.train_tokens == 0 and alone.base_score == 0


def test_words_cut_together_have_the_pieces_of_each_alone():
    from tiktoken import Encoding

    ranks = lm_scores.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoder, lengths = Encoding("pieces", pat_str=r" ?[^ ]+", mergeable_ranks=ranks, special_tokens={}), lm_scores.piece_lengths(ranks)
    words = ["river", "zzyzx-über", "a", "\x1c", "\u00a0", "naïve" * 9, "音楽", "x"]
    pieces, sizes = lm_scores.cut_words([w.encode() for w in words], lengths, encoder)
    alone = [encoder.encode_ordinary(" " + w) for w in words]
    assert sizes.tolist() == [len(own) for own in alone] and pieces.tolist() == sum(alone, [])


def test_every_window_is_learned_from(spark, monkeypatch):
    fit, models = lm_scores.fit_model, []
    monkeypatch.setattr(lm_scores, "fit_model", lambda *given: models.append(fit(*given)) or models[-1])
    docs = spark.createDataFrame([(1, "river stone")], "doc_id long, text string").coalesce(1)
    lm_scores.score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), F.lit(True))
    assert not np.array_equal(models[0][-1], attention.untrained())


def test_order_of_words_is_learned(spark):
    cycle = [w for w in WORDS if w.isalpha()][:8]
    docs = [(k, " ".join((cycle * 8)[k % 8 : k % 8 + 50])) for k in range(300)]
    found = lm_scores.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), F.col("doc_id") > 99)
    assert all(r.score > r.base_score / 2 for r in found.where("doc_id < 100").collect())


def some_model(rng):
    pairs = rng.integers(0, 9, (attention.SYMBOLS + 2, attention.SYMBOLS))
    return attention.Model(attention.untrained() + rng.standard_normal(attention.SIZE).astype(np.float32) * 0.2, *attention.foretold(pairs))


def test_every_symbol_is_scored_once_and_shares_add_up_to_one():
    rng, ends = np.random.default_rng(0), np.array([1, 80, 80, 200])
    symbols, model = rng.integers(0, attention.SYMBOLS, 200), some_model(np.random.default_rng(1))
    seen, at = attention.windows(symbols, ends)
    assert sorted(at[at >= 0]) == list(range(200))
    one = np.repeat(seen[3:4], attention.SYMBOLS, axis=0)
    every = np.repeat(np.arange(attention.SYMBOLS)[:, None], attention.STEP, axis=1)
    assert np.exp(model.log_probabilities(one, every)).sum(axis=0) == pytest.approx(np.ones(attention.STEP), rel=1e-3)


def test_later_symbols_and_other_texts_do_not_matter():
    rng, model = np.random.default_rng(0), some_model(np.random.default_rng(1))
    symbols = rng.integers(0, attention.SYMBOLS, 100)
    changed = np.where((np.arange(100) < 20) | (np.arange(100) > 70), 5, symbols)
    scores = []
    for s in (symbols, changed):
        seen, at = attention.windows(s, np.array([20, 100]))
        found = np.empty(100)
        found[at[at >= 0]] = model.log_probabilities(seen, np.where(at >= 0, symbols[at], 0))[at >= 0]
        scores.append(found[20:71])
    assert scores[0] == pytest.approx(scores[1], abs=1e-5)


def test_gradient_equals_differences():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, attention.SYMBOLS, 90)
    seen, at = attention.windows(symbols, np.array([40, 90]))
    wanted, counted = np.where(at >= 0, symbols[at], 0), at >= 0
    tables = attention.foretold(rng.integers(0, 9, (attention.SYMBOLS + 2, attention.SYMBOLS)))
    flat = attention.untrained() + rng.standard_normal(attention.SIZE).astype(np.float32) * np.float32(0.3)
    slope = attention.Model(flat, *tables).gradient(seen, wanted, counted)
    loss = lambda p: -attention.Model(p.astype(np.float32), *tables).log_probabilities(seen, wanted)[counted].mean(dtype=np.float64)
    for name, places in attention.named(np.arange(attention.SIZE)).items():
        step = np.zeros(attention.SIZE)
        step[places.ravel()] = slope[places.ravel()]
        step *= 0.02 / np.linalg.norm(step)
        assert (loss(flat + step) - loss(flat - step)) / 2 == pytest.approx(slope @ step, rel=0.05, abs=1e-6), name


def test_training_computes_with_few_windows_at_once():
    rng, peaks = np.random.default_rng(5), []
    model = some_model(rng)
    for count in (attention.BATCH, 16 * attention.BATCH):
        seen, wanted = (rng.integers(0, attention.SYMBOLS, (count, width)) for width in (attention.BEFORE + attention.STEP, attention.STEP))
        model.gradient(seen, wanted, wanted >= 0)
        tracemalloc.start()
        whole = model.gradient(seen, wanted, wanted >= 0)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]
    halves = [model.gradient(seen[part], wanted[part], wanted[part] >= 0) for part in (slice(None, count // 2), slice(count // 2, None))]
    assert whole == pytest.approx((halves[0] + halves[1]) / 2, abs=1e-6)


def test_sums_by_place_and_products_in_parts():
    rng = np.random.default_rng(4)
    for windows in (1, 3, 4, 8):
        left, right = (rng.integers(-9, 9, (windows * attention.STEP, k)).astype(np.float32) for k in (5, 7))
        assert np.array_equal(attention._product(left, right), left.T @ right)
        at, table, want = rng.integers(0, 6, len(left)), np.ones((9, 5), np.float32), np.zeros((9, 5))
        np.add.at(want, at, left)
        attention._scatter(table, at, left)
        assert np.array_equal(table, want)


@pytest.mark.parametrize("full", [lexical.FULL, 1 << 38])
def test_best_documents(spark, monkeypatch, full):
    """Also with so little room below 2^53 that every product has few terms."""
    monkeypatch.setattr(lexical, "FULL", full)
    monkeypatch.setattr(lexical, "DOCS", 16)
    docs, items = rows(), [(1, "The river, the STONE"), (2, "naïve über paper_12"), (2, "cloud"), (3, "unheard"), (4, None), (None, "winter winter")]
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    held = [(k, Counter(terms(t))) for k, t, *_ in docs]
    count, length, having = sum(bool(c) for _, c in held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    want = []
    for item in (1, 2, 3, None):
        asked, scores = Counter(w for k, t in items if k == item for w in terms(t)), []
        for k, own in held:
            drag = 75 + 25 * own.total() * count // length
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * having[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * drag)) for t, n in asked.items())
            scores += [(-score, k is None, k)] * (score > 0)
        want += [(item, n + 1, k, -s) for n, (s, _, k) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:20])]
    frame, bench = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, lexical.rank_documents(frame, bench).collect()), key=str) == sorted(want, key=str)
    assert lexical.rank_documents(frame.limit(0), bench).count() == lexical.rank_documents(frame, bench.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [phrases.DENSE, 2])
def test_phrases(spark, monkeypatch, dense):
    monkeypatch.setattr(phrases, "DENSE", dense)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 400)
    monkeypatch.setattr(phrases, "shards_for", lambda *_: 5)
    docs, least, want = [*rows(), (99, "rare pair " * 9, "fr", "x", 1, 2), (98, "one", "es", "x", 1, 2)], 6, set()
    for lang in ("en", "de", "und", "fr", "es"):
        counts, size = Counter(), 0
        for _, text, own, *_ in docs:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)) if (own or "und") == lang else ():
                words = re.findall(r"[^\x20\x09]+", piece)
                size += len(words)
                for k in range(1, 5):
                    counts.update(zip(*(words[j:] for j in range(k))))
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[j : j + k] for p, a in found.items() for k in range(2, len(p)) for j in range(len(p) - k + 1) if 100 * a >= 80 * counts[p[j : j + k]]}
        scored = []
        for p in found.keys() - inside:
            score, k = min((2_000_000 * found[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        want |= {(lang, n + 1, p.decode(), -a, left, right, size, -s) for n, (s, a, p, left, right) in enumerate(sorted(scored)[:50])}
    frame = spark.createDataFrame(docs, DOCS).repartition(3)
    assert set(map(tuple, phrases.find_collocations(frame, least=least, top=50).collect())) == want and len(want) > 50
    assert phrases.find_collocations(frame.limit(0)).count() == 0
