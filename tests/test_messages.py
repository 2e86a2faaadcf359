import collections
import hashlib
import json
import os

import duckdb

from maskferry.plans import export_jobs, profile_jobs
from tests.oracles import export_rows, parse_exports

SENSITIVE = ["first_name", "last_name", "gender", "birthday", "email_address"]


def test_encode_records_as_parsed_json(spark, sf001):
    got = collections.Counter(
        (r.id, json.dumps(json.loads(r.record), sort_keys=True)) for r in profile_jobs.encode_records(spark, sf001).collect()
    )
    want = collections.Counter()
    for r in spark.read.parquet(f"{sf001}/profiles.parquet").collect():
        rec = {}
        for i, c in enumerate(SENSITIVE):
            v = r[c]
            if v is not None:
                rec[str(i)] = v.isoformat() if c == "birthday" else v
        want[(r.id, json.dumps(rec, sort_keys=True))] += 1
    assert got == want


def test_build_requests_as_parsed_json(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/profiles.parquet").collect()
    batches = collections.defaultdict(list)
    for r in rows:
        vals = [None if r[c] is None else (r[c].isoformat() if c == "birthday" else r[c]) for c in SENSITIVE]
        batches[r.id // 10000].append((r.id, vals))
    got = {r.batch: (r.n_records, json.loads(r.request)) for r in profile_jobs.build_requests(spark, sf001).collect()}
    assert set(got) == set(batches)
    for b, items in batches.items():
        items.sort(key=lambda t: (t[0], [(v is not None, v or "") for v in t[1]]))
        n, req = got[b]
        assert n == len(items)
        assert req["aid"] == "5" and req["tid"] == "0"
        assert req["COLUMNS"] == [{"name": c, "tablename": "individual_profile"} for c in SENSITIVE]
        assert req["RECORDS"] == [{str(i): v for i, v in enumerate(vals) if v is not None} for _, vals in items]


def test_build_requests_customer(spark, sf001):
    got = {r.batch: json.loads(r.request) for r in profile_jobs.build_requests_customer(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(f"SELECT c_custkey, c_name, c_acctbal FROM '{sf001}/customer.parquet' ORDER BY c_custkey").fetchall()
    for key, name, bal in rows:
        rec = got[key // 100]["RECORDS"]
        assert {"0": name, "1": repr(float(bal))} in rec
    assert all(req["COLUMNS"] == [{"name": "c_name", "tablename": "customer"}, {"name": "c_acctbal", "tablename": "customer"}] for req in got.values())


def test_number_profiles_order(spark, sf001):
    rows = profile_jobs.number_profiles(spark, sf001).collect()
    assert sorted(r.rn for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.rn)
    keys = [(r.updated_at is not None, r.updated_at or 0, r.id, r.extracted_at) for r in ordered]
    assert keys == sorted(keys)


def test_match_profiles_by_token(spark, sf001):
    def tok(v):
        return hashlib.sha256(f"5|0|individual_profile|email_address|{v}".encode()).hexdigest()

    profiles = collections.Counter(tok(r.email_address) for r in spark.read.parquet(f"{sf001}/profiles.parquet").collect()
                                   if r.email_address is not None)
    good, _, _ = parse_exports(export_rows(sf001))
    exports = collections.Counter(tok(r[9]) for r in good if r[9] is not None)
    want = {t: (profiles[t], exports[t]) for t in profiles if t in exports}
    got = {r.email_token: (r.profile_rows, r.export_records) for r in export_jobs.match_profiles_by_token(spark, sf001).collect()}
    assert got == want


def test_migrate_csv_file_matches_parser(spark, sf001):
    def tok(c, v):
        return hashlib.sha256(f"7|0|profile_export|{c}|{v}".encode()).hexdigest()

    good, _, _ = parse_exports(export_rows(sf001))
    names = ["id", "city", "first_name", "last_name", "gender", "birthday", "score", "email_address", "phone", "national_id", "notes"]
    want = collections.Counter()
    for r in good:
        d = {c: ("" if v is None else v) for c, v in zip(names, r[2:])}
        plain = [d[c] for c in names if c not in ("email_address", "first_name")]
        want[(r[0], r[1], *plain, tok("email_address", d["email_address"]), tok("first_name", d["first_name"]))] += 1
    got = collections.Counter(tuple(r) for r in export_jobs.migrate_csv_file(spark, sf001).collect())
    assert got == want


def test_messages_match_sql(spark, sf001):
    from tests.compare import assert_same

    for job in ["encode_records", "build_requests", "build_requests_customer"]:
        assert_same(getattr(profile_jobs, job)(spark, sf001), sf001, getattr(profile_jobs, job.upper() + "_SQL"))


def test_batches_of_large_and_negative_ids(spark):
    from maskferry.plans.profile_jobs import _batch_of

    df = spark.createDataFrame([(9007199254749999,), (-1,), (20000,)], "id long")
    assert [r[0] for r in df.select(_batch_of("id", 10000)).collect()] == [900719925474, -1, 2]
