"""A small causal self-attention model in numpy, trained by gradient descent on windows of symbols.

Every symbol is predicted from the ones before it inside its window. Windows
overlap: each scores ``STEP`` symbols and sees at least ``BEFORE`` earlier
ones (fewer only at the start of a text), so each symbol is scored once.
The ``SIDE * SIDE`` symbols are predicted in two steps, first the group of
``SIDE`` symbols and then the symbol inside it. Attention corrects what the
counts of neighbouring symbols foretell.
"""

from __future__ import annotations

from functools import cache

import numpy as np

SIDE = 32
SYMBOLS = SIDE * SIDE
# Symbols that a window scores, and those before them that it sees at least.
STEP, BEFORE = 24, 8
# Numbers in a query, key or value, and in the layer that predicts.
NARROW, WIDE = 16, 32
# Windows computed at once: so few that all numbers in between stay in a core's cache.
BATCH = 64
# Stands before the first symbol of a text, and outside of it.
START, OUTSIDE = SYMBOLS, SYMBOLS + 1
# As many pairs are taken to follow each symbol in proportion to the frequency of all symbols.
LEAN = 20.0
# No exponent is larger.
MOST = 30.0

SHAPES = {
    "query": (SYMBOLS + 2, NARROW), "key": (SYMBOLS + 2, NARROW), "value": (SYMBOLS + 2, NARROW), "here": (SYMBOLS + 2, WIDE),
    "mix": (NARROW, WIDE), "distance": (STEP + BEFORE,), "group": (WIDE, SIDE), "gate": (SIDE, WIDE), "inside": (WIDE, SIDE),
}
# Where each array ends in the flat one.
UPTO = dict(zip(SHAPES, np.cumsum([np.prod(s) for s in SHAPES.values()]).tolist()))
SIZE = UPTO["inside"]
# How far back each key of a window lies from each query; negative ones lie ahead.
BACK = BEFORE + np.arange(STEP)[:, None] - np.arange(STEP + BEFORE)
APART = np.abs(BACK).ravel()
# A row for each group, with a one in its own column.
MEMBER = np.eye(SIDE, dtype=np.float32)


def named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The parameters as views into one flat array."""
    found, at = {}, 0
    for name, upto in UPTO.items():
        found[name] = flat[at:upto].reshape(SHAPES[name])
        at = upto
    return found


def untrained() -> np.ndarray:
    """Parameters that leave the counts' prediction almost as it is."""
    flat = np.random.default_rng(0).standard_normal(SIZE).astype(np.float32) * np.float32(0.1)
    own = named(flat)
    own["distance"][:], own["gate"][:] = 0, 1
    return flat


def foretold(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the shares of groups after each symbol, and of symbols inside each group after each symbol.

    ``pairs`` counts how often a symbol (a column) follows another one, or
    the start of a text (a row). Rare ones lean on the symbols' own frequency.
    """
    single = (pairs.sum(axis=0) + 1) / (pairs.sum() + SYMBOLS)
    table = (pairs + LEAN * single).reshape(-1, SIDE, SIDE)
    groups = table.sum(axis=2)
    return np.log(groups / groups.sum(axis=1, keepdims=True)).astype(np.float32), np.log(table / groups[:, :, None]).reshape(-1, SIDE).astype(np.float32)


def windows(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each window reads, ``(windows, BEFORE + STEP)``, and the places of what it predicts, ``-1`` past the end of a text.

    ``symbols`` holds all texts one after another, ``ends`` where each ends.
    """
    begins = np.concatenate([[0], ends[:-1]])
    count = -(-(ends - begins) // STEP)
    text = np.repeat(np.arange(len(ends)), count)
    first = begins[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    read = first[:, None] + np.arange(-BEFORE - 1, STEP - 1)
    seen = np.where(read >= begins[text][:, None], symbols[np.clip(read, 0, max(0, len(symbols) - 1))], OUTSIDE)
    seen[read == begins[text][:, None] - 1] = START
    predicted = first[:, None] + np.arange(STEP)
    return seen, np.where(predicted < ends[text][:, None], predicted, -1)


class Model:
    """Scores windows, and computes how parameters must change to score them better."""

    def __init__(self, flat: np.ndarray, groups: np.ndarray, insides: np.ndarray):
        """Takes the parameters, and both tables of ``foretold``."""
        self.own, self.groups, self.insides = named(flat), groups, insides
        self.nearness = np.where(BACK >= 0, np.exp(self.own["distance"][np.abs(BACK)]), 0).astype(np.float32)
        # A last column of ones adds up the weights of the keys; places outside of the text have a zero there.
        self.values = np.concatenate([self.own["value"], np.ones((SYMBOLS + 2, 1), np.float32)], axis=1)
        self.values[OUTSIDE] = 0

    def attend(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """Queries, keys and values, weights of all keys for each query, their sum, the mixed values, and the layer that predicts."""
        now = seen[:, BEFORE:]
        queries, keys, values = self.own["query"].take(now, 0), self.own["key"].take(seen, 0), self.values.take(seen, 0)
        weights = queries @ _turned(keys)
        np.exp(weights, out=weights)
        weights *= self.nearness
        mixed = weights @ values
        total, mixed = mixed[:, :, -1:], mixed[:, :, :-1] / mixed[:, :, -1:]
        layer = mixed.reshape(-1, NARROW) @ self.own["mix"]
        layer += self.own["here"].take(now.ravel(), 0)
        return queries, keys, values, weights, total, mixed, np.maximum(layer, 0, out=layer)

    def predict(self, layer: np.ndarray, last: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
        """Odds of all groups, odds of the symbols inside the given groups, and what those were computed from."""
        own = self.own
        groups = layer @ own["group"]
        groups += self.groups.take(last, 0)
        gated = own["gate"].take(group, 0)
        gated *= layer
        insides = gated @ own["inside"]
        insides += self.insides.take(last * SIDE + group, 0)
        for odds in (groups, insides):
            if odds.max(initial=0) > MOST:
                np.minimum(odds, MOST, out=odds)
            np.exp(odds, out=odds)
        return groups, insides, gated

    def log_probabilities(self, seen: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each wanted symbol."""
        found, ones = np.empty(wanted.size, np.float32), np.ones(SIDE, np.float32)
        for at in range(0, len(seen), BATCH):
            part, target = seen[at : at + BATCH], wanted[at : at + BATCH].ravel()
            group, rows = target // SIDE, np.arange(len(target)) * SIDE
            groups, insides, _ = self.predict(self.attend(part)[-1], part[:, BEFORE:].ravel(), group)
            likely = groups.ravel().take(rows + group) / (groups @ ones) * (insides.ravel().take(rows + target % SIDE) / (insides @ ones))
            found[at * STEP : at * STEP + len(target)] = np.log(np.maximum(likely, 1e-30))
        return found.reshape(wanted.shape)

    def gradient(self, seen: np.ndarray, wanted: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """The gradient of the mean loss over the ``counted`` symbols."""
        flat, share = np.zeros(SIZE, np.float32), (counted / max(1, counted.sum())).astype(np.float32)
        for at in range(0, len(seen), BATCH):
            some = slice(at, at + BATCH)
            flat += self.slope(seen[some], wanted[some], share[some])
        return flat

    def slope(self, seen: np.ndarray, wanted: np.ndarray, share: np.ndarray) -> np.ndarray:
        """The gradient of the sum of losses, each times its ``share``."""
        own, flat, seen = self.own, np.zeros(SIZE, np.float32), seen.astype(np.intp)
        out, now, ones = named(flat), seen[:, BEFORE:].ravel(), np.ones(SIDE, np.float32)
        queries, keys, values, weights, total, mixed, layer = self.attend(seen)
        target, share = wanted.ravel(), share.ravel()
        group, rows = target // SIDE, np.arange(len(target)) * SIDE
        groups, insides, gated = self.predict(layer, now, group)
        for odds, at in ((groups, group), (insides, target % SIDE)):
            odds *= (share / (odds @ ones))[:, None]
            odds.ravel()[rows + at] -= share
        out["group"][:], out["inside"][:] = _product(layer, groups), _product(gated, insides)
        back = insides @ own["inside"].T
        out["gate"][:] = _product(MEMBER.take(group, 0), back * layer)
        back *= own["gate"].take(group, 0)
        back += groups @ own["group"].T
        back *= layer > 0
        out["mix"][:] = _product(mixed.reshape(-1, NARROW), back)
        onto = (back @ own["mix"].T).reshape(mixed.shape)
        onto /= total
        # The last column of the values is one for all keys, so it takes away from each what the weights have in common.
        pull = np.concatenate([onto, -np.vecdot(onto, mixed)[:, :, None]], axis=2) @ _turned(values)
        pull *= weights
        out["distance"][:] = np.bincount(APART, pull.sum(axis=0).ravel(), len(out["distance"]))
        _scatter(out["here"], now, back)
        _scatter(out["query"], now, pull @ keys)
        _scatter(out["key"], seen.ravel(), pull.transpose(0, 2, 1) @ queries)
        _scatter(out["value"], seen.ravel(), weights.transpose(0, 2, 1) @ onto)
        out["value"][OUTSIDE] = 0
        return flat


def _turned(rows: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed, as a copy, which is multiplied faster."""
    return np.ascontiguousarray(rows.transpose(0, 2, 1))


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` for long arrays, in parts of a few windows, which is faster than at once."""
    size = 4 * STEP if len(left) % (4 * STEP) == 0 else STEP
    return (left.reshape(-1, size, left.shape[1]).transpose(0, 2, 1) @ right.reshape(-1, size, right.shape[1])).sum(axis=0)


@cache
def _places(rows: int, width: int) -> np.ndarray:
    """Where each number of a table lies in the flat array."""
    return np.arange(rows * width).reshape(rows, width)


def _scatter(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Fill each row of ``table`` with the sum of those ``rows`` for which ``at`` names it."""
    width = table.shape[1]
    # Two neighbouring numbers are added at once, as one complex number.
    kind, step = (np.complex64, width // 2) if width % 2 == 0 else (np.float32, width)
    sums = np.zeros(len(table) * step, kind)
    np.add.at(sums, _places(len(table), step).take(at, 0).ravel(), rows.reshape(-1).view(kind))
    table[:] = sums.view(np.float32).reshape(table.shape)


def trained(flat: np.ndarray, tables: tuple[np.ndarray, np.ndarray], seen: np.ndarray, wanted: np.ndarray, counted: np.ndarray, rate: float, batch: int = 96) -> np.ndarray:
    """Parameters after one pass over the windows, by Adam with a falling rate."""
    flat, first, second = flat.copy(), np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32)
    steps = -(-len(seen) // batch)
    for step in range(steps):
        some = slice(step, None, steps)
        slope = Model(flat, *tables).gradient(seen[some], wanted[some], counted[some])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        pace = rate * (1 - 0.9 * step / steps)
        flat -= pace * (first / (1 - 0.9 ** (step + 1))) / (np.sqrt(second / (1 - 0.99 ** (step + 1))) + 1e-6)
        for name in ("query", "key", "distance"):  # so that no weight of a key overflows
            np.clip(named(flat)[name], -2, 2, out=named(flat)[name])
    return flat
