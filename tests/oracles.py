"""Brute-force, sequential versions of jobs that have no SQL statement, for cross-checking."""

from __future__ import annotations

import collections
import json

import duckdb

EXPORT_COLUMNS = ["id", "city", "first_name", "last_name", "gender", "birthday", "score", "email_address", "phone", "national_id", "notes"]


def _split(text):
    fields, quoted, cur = [], [], []
    inq = wasq = False
    i, n = 0, len(text)
    while i <= n:
        ch = text[i] if i < n else None
        if inq:
            if ch is None:
                return None
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                inq = False
                i += 1
                continue
            cur.append(ch)
            i += 1
            continue
        if ch is None or ch == ",":
            fields.append("".join(cur))
            quoted.append(wasq)
            cur, wasq = [], False
            i += 1
            if ch is None:
                break
            continue
        if ch == '"' and not cur and not wasq:
            inq = wasq = True
            i += 1
            continue
        cur.append(ch)
        i += 1
    return fields, quoted


def parse_exports(rows):
    """rows: (file_name, line_no, line). Returns good records, bad records, per-file counts."""
    files = collections.defaultdict(list)
    for f, n, line in sorted(rows):
        files[f].append((n, line))
    good, bad, inventory = [], [], {}
    for f, ls in files.items():
        head = ls[0][1]
        head = head[1:] if head.startswith("\ufeff") else head
        head = head[:-1] if head.endswith("\r") else head
        names = [x.strip().lower() for x in head.split(",")]
        cnt = dict(lines=len(ls), records=0, bad=0, blank=0, rep=0)
        i = 1
        while i < len(ls):
            start, buf, j = ls[i][0], [ls[i][1]], i
            while _split("\n".join(buf)) is None and j + 1 < len(ls):
                j += 1
                buf.append(ls[j][1])
            raw, last, i = "\n".join(buf), ls[j][0], j + 1
            if len(buf) == 1 and buf[0] in ("", "\r"):
                cnt["blank"] += 1
                continue
            text = raw[:-1] if raw.endswith("\r") else raw
            sp = _split(text)
            if sp is None:
                bad.append((f, start, last, "unclosed_quote", raw))
                cnt["bad"] += 1
                continue
            fl, q = sp
            if [x.strip().lower() for x in fl] == names:
                cnt["rep"] += 1
                continue
            if len(fl) != len(names):
                bad.append((f, start, last, "field_count", raw))
                cnt["bad"] += 1
                continue
            vals = [v if qq or v not in ("", "\\N") else None for v, qq in zip(fl, q)]
            d = dict(zip(names, vals))
            good.append((f, start) + tuple(d.get(c) for c in EXPORT_COLUMNS))
            cnt["records"] += 1
        inventory[f] = cnt
    return good, bad, inventory


def export_rows(folder):
    return duckdb.connect().execute(f"SELECT file_name, line_no, line FROM '{folder}/profile_csv_lines.parquet'").fetchall()


def _keys(rec):
    return sorted(k for k, v in rec.items() if v is not None)


def verdicts(folder):
    con = duckdb.connect()
    requests = {r[0]: json.loads(r[1]) for r in con.execute(f"SELECT request_id, body FROM '{folder}/service_requests.parquet'").fetchall()}
    seen = {}
    for r in con.execute(f"SELECT response_id, request_id, http_status, body FROM '{folder}/service_responses.parquet'").fetchall():
        seen.setdefault(r[0], r)
    out = {}
    for rid, (_, req_id, status, body) in seen.items():
        q = requests.get(req_id)
        if status != 200:
            out[rid] = (req_id, "http_error")
            continue
        try:
            d = json.loads(body) if body is not None else None
        except ValueError:
            d = None
        ok = (
            isinstance(d, dict)
            and isinstance(d.get("RECORDS"), list)
            and all(isinstance(x, dict) for x in d["RECORDS"])
            and isinstance(d.get("COLUMNS"), list)
            and all(isinstance(x, dict) and isinstance(x.get("name"), str) for x in d["COLUMNS"])
        )
        if not ok:
            out[rid] = (req_id, "malformed")
        elif [c["name"] for c in d["COLUMNS"]] != [c["name"] for c in q["COLUMNS"]]:
            out[rid] = (req_id, "column_mismatch")
        elif len(d["RECORDS"]) != len(q["RECORDS"]):
            out[rid] = (req_id, "count_mismatch")
        elif any(_keys(a) != _keys(b) for a, b in zip(d["RECORDS"], q["RECORDS"])):
            out[rid] = (req_id, "missing_value")
        else:
            out[rid] = (req_id, "ok")
    return out
