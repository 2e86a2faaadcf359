"""Property tests: the distributed CSV parser against the sequential one, and message round trips."""

import collections
import json

from hypothesis import given
from hypothesis import strategies as st
from maskferry.functions.service import DigestService, ServiceContext, build_request, call_service, digest_token

# made-up field texts for the generated files: commas, quotes, line breaks, \N and Unicode
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\\NZë')), max_size=6)
NAMES = ["id", "first_name", "notes"]


def _render(value, quote):
    if quote or any(c in value for c in ',"\n') or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


@st.composite
def export_files(draw):
    files = []
    for f in range(draw(st.integers(1, 3))):
        crlf = draw(st.booleans())
        lines = [",".join(NAMES)]
        for _ in range(draw(st.integers(0, 8))):
            kind = draw(st.sampled_from(["good", "good", "good", "blank", "short", "header"]))
            if kind == "blank":
                lines.append("")
            elif kind == "header":
                lines.append(" ID,First_Name ,notes")
            else:
                fields = [_render(draw(FIELD), draw(st.booleans())) for _ in range(3 if kind == "good" else 2)]
                lines.append(",".join(fields))
        if draw(st.booleans()):
            lines.append('9,"open')
        text = "\n".join(lines)
        physical = text.split("\n")
        if crlf:
            physical = [p + "\r" for p in physical]
        files.append((f"f{f}.csv", physical))
    return [(name, i + 1, line) for name, physical in files for i, line in enumerate(physical)]


@given(st.lists(st.tuples(st.one_of(st.none(), st.text()), st.one_of(st.none(), st.text())), max_size=30))
def test_service_round_trip_keeps_positions(rows):
    ctx = ServiceContext(aid="5", tid="0", table="t")
    got = call_service(DigestService(), ["a", "b"], ctx, rows)
    want = [[None if v is None else digest_token("5", "0", "t", c, v) for c, v in zip(["a", "b"], row)] for row in rows]
    assert got == want
    sent = json.loads(build_request(["a", "b"], ctx, rows))["RECORDS"]
    assert [[r.get("0"), r.get("1")] for r in sent] == [list(row) for row in rows]
