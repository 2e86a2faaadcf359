"""Resolving a user's comma-separated column list against a schema.

The same rule is used everywhere a list of sensitive columns is read, so a
column is never encrypted under one spelling and left in plain text under
another: items are trimmed, empty items dropped (a trailing comma is fine),
names compared ignoring case, repeats kept once, and anything unknown or
ambiguous is an error before any data is read or written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

TRIM_CHARS = " \t\r\n"


class ColumnListError(ValueError):
    """A sensitive-column list that cannot be used; ``reason`` is a short code."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def split_list(spec: str | Sequence[str] | None) -> list[str]:
    """Items of a comma-separated list (or a sequence), trimmed, empties dropped."""
    if spec is None:
        return []
    items: Iterable[str] = spec.split(",") if isinstance(spec, str) else spec
    out = []
    for item in items:
        if item is None:
            continue
        name = item.strip(TRIM_CHARS)
        if name:
            out.append(name)
    return out


def resolve(spec: str | Sequence[str] | None, available: Sequence[str]) -> list[str]:
    """Map the listed names to the ``available`` spelling, in list order, once each.

    Raises ``ColumnListError`` with reason ``empty_list``, ``unknown_column`` or
    ``ambiguous_column``. The message names the offending items but never data.
    """
    items = split_list(spec)
    if not items:
        raise ColumnListError("empty_list", "the sensitive column list is empty")
    by_lower: dict[str, list[str]] = {}
    for name in available:
        by_lower.setdefault(name.lower(), []).append(name)
    resolved: list[str] = []
    unknown: list[str] = []
    for item in items:
        matches = by_lower.get(item.lower())
        if not matches:
            unknown.append(item)
            continue
        if len(matches) > 1:
            raise ColumnListError("ambiguous_column", f"column {item!r} matches {matches} ignoring case")
        if matches[0] not in resolved:
            resolved.append(matches[0])
    if unknown:
        raise ColumnListError("unknown_column", f"unknown columns {unknown}; available: {list(available)}")
    return resolved
