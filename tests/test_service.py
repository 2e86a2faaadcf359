import io
import json
import urllib.error

import pytest

from maskferry.functions.service import (
    DigestService,
    HttpTransport,
    ServiceContext,
    ServiceReplyError,
    build_request,
    call_service,
    digest_token,
    read_reply,
)

NAMES = ["first_name", "gender"]
CTX = ServiceContext(aid="5", tid="0", table="individual_profile_schema")


def test_request_leaves_out_nulls():
    doc = json.loads(build_request(NAMES, CTX, [("Zoë", "F"), ("Ada", None)]))
    assert doc == {
        "RECORDS": [{"0": "Zoë", "1": "F"}, {"0": "Ada"}],
        "COLUMNS": [
            {"name": "first_name", "tablename": "individual_profile_schema"},
            {"name": "gender", "tablename": "individual_profile_schema"},
        ],
        "aid": "5",
        "tid": "0",
    }


def test_reply_keys_in_any_order():
    reply = json.dumps({"RECORDS": [{"1": "t2", "0": "t1"}, {"0": "t3"}], "COLUMNS": [{"name": "first_name"}, {"name": "gender"}]})
    assert read_reply(reply, NAMES, [("a", "b"), ("c", None)]) == [["t1", "t2"], ["t3", None]]


def test_twelve_columns_decode_by_number():
    names = [f"c{i}" for i in range(12)]
    row = tuple(f"v{i}" for i in range(12))
    reply = json.dumps({"RECORDS": [{str(i): f"t{i}" for i in reversed(range(12))}], "COLUMNS": [{"name": n} for n in names]})
    assert read_reply(reply, names, [row]) == [[f"t{i}" for i in range(12)]]


@pytest.mark.parametrize(
    "reply",
    [
        '{"RECORDS": [{"0": "t"}]',
        json.dumps({"RECORDS": [], "COLUMNS": [{"name": "first_name"}, {"name": "gender"}]}),
        json.dumps({"RECORDS": [{"0": "t", "1": "u"}], "COLUMNS": [{"name": "first_name"}, {"name": "sex"}]}),
        json.dumps({"RECORDS": [{"0": "t"}], "COLUMNS": [{"name": "first_name"}, {"name": "gender"}]}),
        json.dumps({"RECORDS": [{"0": "t", "1": None}], "COLUMNS": [{"name": "first_name"}, {"name": "gender"}]}),
        json.dumps({"RECORDS": ["x"], "COLUMNS": [{"name": "first_name"}, {"name": "gender"}]}),
    ],
)
def test_bad_replies_raise_without_values(reply):
    with pytest.raises(ServiceReplyError) as err:
        read_reply(reply, NAMES, [("secret-value", "F")])
    assert "secret-value" not in str(err.value)


def test_digest_service_matches_known_token():
    assert digest_token("5", "0", "customer", "c_name", "Customer#000000000") == (
        "6bb660000aa8438e26b9858e480ab5940142e2d1a5b9936a6eb598718b9a5fc3"
    )
    ctx = ServiceContext(aid="5", tid="0", table="customer")
    assert call_service(DigestService(), ["c_name"], ctx, [("Customer#000000000",), (None,)]) == [
        ["6bb660000aa8438e26b9858e480ab5940142e2d1a5b9936a6eb598718b9a5fc3"],
        [None],
    ]


class _Reply(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_retries_then_succeeds():
    calls = []

    def opener(req, timeout):
        calls.append((req.full_url, req.get_method(), timeout))
        if len(calls) < 3:
            raise urllib.error.HTTPError(req.full_url, 503, "busy", {}, None)
        return _Reply(b'{"ok": true}')

    transport = HttpTransport("http://service.invalid/protect", timeout=2.0, retries=3, backoff=0.0, opener=opener)
    assert transport('{"RECORDS": []}') == '{"ok": true}'
    assert calls == [("http://service.invalid/protect", "POST", 2.0)] * 3


def test_http_transport_gives_up_without_body_in_error():
    def opener(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 500, "boom", {}, None)

    transport = HttpTransport("http://service.invalid/protect", retries=2, backoff=0.0, opener=opener)
    with pytest.raises(ServiceReplyError) as err:
        transport('{"RECORDS": [{"0": "secret-value"}]}')
    assert "3 attempts" in str(err.value) and "secret-value" not in str(err.value)


def test_http_transport_does_not_retry_client_errors():
    calls = []

    def opener(req, timeout):
        calls.append(1)
        raise urllib.error.HTTPError(req.full_url, 400, "bad", {}, None)

    with pytest.raises(ServiceReplyError):
        HttpTransport("http://service.invalid/x", retries=3, backoff=0.0, opener=opener)("{}")
    assert len(calls) == 1
