"""Client side of the protection-service protocol, used inside executor tasks.

A request carries positional records -- one JSON object per row, keyed by the
decimal ordinal of the column in the sensitive list, a NULL value left out --
plus one ``{name, tablename}`` descriptor per column, the application id
``aid`` and ``tid``. The reply must carry as many records, the same column
names in the same order, and a string value for exactly the keys that were
sent. No row identifier travels, so replies are matched by position.

A transport is any picklable callable ``str -> str`` taking the request text
and returning the reply text. ``HttpTransport`` posts to a real service;
``DigestService`` is a stand-in for tests and dry runs that returns the
SHA-256 of ``aid|tid|tablename|name|value`` -- it is not encryption and is
never used unless asked for.
"""

from __future__ import annotations

import hashlib
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class ServiceContext:
    """What is sent besides the values: application id, ``tid`` and table name."""

    aid: str
    tid: str = "0"
    table: str = ""


class ServiceReplyError(RuntimeError):
    """A reply that cannot be trusted; the job fails rather than write plaintext."""


def build_request(names: Sequence[str], context: ServiceContext, rows: Sequence[Sequence[str | None]]) -> str:
    """Request text for ``rows`` (tuples of text values, None for NULL)."""
    keys = [str(i) for i in range(len(names))]
    records = [{k: v for k, v in zip(keys, row) if v is not None} for row in rows]
    columns = [{"name": n, "tablename": context.table} for n in names]
    return json.dumps(
        {"RECORDS": records, "COLUMNS": columns, "aid": context.aid, "tid": context.tid},
        ensure_ascii=False,
        separators=(",", ":"),
    )


def read_reply(reply: str, names: Sequence[str], sent: Sequence[Sequence[str | None]]) -> list[list[str | None]]:
    """Values of a reply, one list per sent row; raises on any disagreement.

    Error messages give counts and names, never values.
    """
    try:
        doc = json.loads(reply)
    except (TypeError, ValueError) as exc:
        raise ServiceReplyError(f"reply is not valid JSON ({type(exc).__name__})") from None
    if not isinstance(doc, dict):
        raise ServiceReplyError("reply is not a JSON object")
    records = doc.get("RECORDS")
    columns = doc.get("COLUMNS")
    if not isinstance(records, list) or not all(isinstance(r, dict) for r in records):
        raise ServiceReplyError("reply lacks a RECORDS array of objects")
    if not isinstance(columns, list) or not all(isinstance(c, dict) and isinstance(c.get("name"), str) for c in columns):
        raise ServiceReplyError("reply lacks a COLUMNS array of named objects")
    got_names = [c["name"] for c in columns]
    if got_names != list(names):
        raise ServiceReplyError(f"reply names columns {got_names}, expected {list(names)}")
    if len(records) != len(sent):
        raise ServiceReplyError(f"reply has {len(records)} records for {len(sent)} sent")
    out: list[list[str | None]] = []
    width = len(names)
    for pos, (rec, row) in enumerate(zip(records, sent)):
        values: list[str | None] = [None] * width
        for i in range(width):
            key = str(i)
            got = rec.get(key)
            if row[i] is None:
                if got is not None:
                    raise ServiceReplyError(f"record {pos} has a value for column {names[i]!r}, which was not sent")
                continue
            if not isinstance(got, str):
                raise ServiceReplyError(f"record {pos} lacks a text value for column {names[i]!r}")
            values[i] = got
        extra = [k for k, v in rec.items() if v is not None and not (k.isdigit() and int(k) < width and str(int(k)) == k)]
        if extra:
            raise ServiceReplyError(f"record {pos} has unexpected keys {sorted(extra)}")
        out.append(values)
    return out


def call_service(
    transport: Callable[[str], str],
    names: Sequence[str],
    context: ServiceContext,
    rows: Sequence[Sequence[str | None]],
) -> list[list[str | None]]:
    """One request/reply exchange for ``rows``; returns the protected values."""
    reply = transport(build_request(names, context, rows))
    return read_reply(reply, names, rows)


def digest_token(aid: str, tid: str, table: str, column: str, value: str) -> str:
    """Lower-case hex SHA-256 of ``aid|tid|table|column|value`` in UTF-8."""
    return hashlib.sha256(f"{aid}|{tid}|{table}|{column}|{value}".encode("utf-8")).hexdigest()


class DigestService:
    """In-process stand-in for the protection service, for tests and dry runs.

    It answers a request the way the real service is specified to, with each
    value replaced by ``digest_token(aid, tid, tablename, name, value)``. It is
    a deterministic digest, not encryption.
    """

    def __call__(self, request: str) -> str:
        doc = json.loads(request)
        aid, tid = str(doc.get("aid", "")), str(doc.get("tid", ""))
        columns = doc["COLUMNS"]
        prefixes = [f"{aid}|{tid}|{c.get('tablename', '')}|{c['name']}|" for c in columns]
        sha = hashlib.sha256
        records = [
            {k: sha((prefixes[int(k)] + v).encode("utf-8")).hexdigest() for k, v in rec.items() if v is not None}
            for rec in doc["RECORDS"]
        ]
        return json.dumps({"RECORDS": records, "COLUMNS": [{"name": c["name"]} for c in columns]})


class HttpTransport:
    """POST requests to a protection service over HTTP(S), with timeout and bounded retries.

    ``url`` is the full endpoint. Retries cover connection errors, 429 and 5xx
    replies, with exponential back-off; anything else fails at once. Errors
    carry the status and attempt count, never the body.
    """

    def __init__(self, url: str, timeout: float = 30.0, retries: int = 3, backoff: float = 0.5, opener=None):
        self.url = url
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.opener = opener

    def __call__(self, request: str) -> str:
        data = request.encode("utf-8")
        open_url = self.opener or urllib.request.urlopen
        last = "no attempt"
        for attempt in range(1, self.retries + 2):
            req = urllib.request.Request(
                self.url,
                data=data,
                method="POST",
                headers={"Content-Type": "application/json; charset=utf-8", "Accept": "application/json"},
            )
            try:
                with open_url(req, timeout=self.timeout) as resp:
                    return resp.read().decode("utf-8")
            except urllib.error.HTTPError as exc:
                last = f"HTTP {exc.code}"
                if exc.code != 429 and exc.code < 500:
                    break
            except (urllib.error.URLError, TimeoutError, ConnectionError, OSError) as exc:
                last = type(exc).__name__
            if attempt <= self.retries:
                time.sleep(self.backoff * (2 ** (attempt - 1)))
        raise ServiceReplyError(f"protection service call failed after {attempt} attempts: {last}")
