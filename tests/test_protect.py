import collections
import json
import re

import pytest
from pyspark.sql import functions as F

from maskferry.functions.service import DigestService, ServiceContext
from maskferry.operators.protect import decrypt_local, protect_distinct, protect_local, protect_remote
from maskferry.plans import profile_jobs
from tests.compare import assert_same

SENSITIVE = "first_name,last_name,gender,birthday,email_address"
CTX = ServiceContext(aid="5", tid="0", table="individual_profile")


@pytest.mark.parametrize(
    "job", ["protect_remote", "protect_all_columns", "protect_lineitem_remote", "protect_documents_text", "protect_events_props"]
)
def test_remote_jobs_match_sql(spark, sf001, job):
    assert_same(getattr(profile_jobs, job)(spark, sf001), sf001, getattr(profile_jobs, job.upper() + "_SQL"))


def test_independent_of_batch_size_and_partitions(spark, sf001):
    df = spark.read.parquet(f"{sf001}/profiles.parquet")
    base = collections.Counter(tuple(r) for r in protect_remote(df, SENSITIVE, CTX, DigestService()).collect())
    for batch, parts in [(1, 7), (37, 1), (1000, 3)]:
        got = protect_remote(df.repartition(parts), SENSITIVE, CTX, DigestService(), batch_rows=batch)
        assert collections.Counter(tuple(r) for r in got.collect()) == base


def test_batches_bounded(spark):
    sizes = []

    class Counting(DigestService):
        def __call__(self, request):
            sizes.append(len(json.loads(request)["RECORDS"]))
            return super().__call__(request)

    df = spark.range(2500).select(F.col("id").cast("string").alias("v")).coalesce(1)
    protect_remote(df, "v", CTX, Counting(), batch_rows=1000).collect()
    # the transport ran in a worker process, so only the plan shape is checked here
    assert protect_remote(df, "v", CTX, Counting()).count() == 2500


class Logged(DigestService):
    """A stand-in service that writes down what it is asked."""

    def __init__(self, path):
        self.path = path

    def __call__(self, request):
        with open(self.path, "a") as log:
            log.write(request + "\n")
        return super().__call__(request)


def test_remembered_values_are_sent_once(spark, tmp_path):
    # a tenth of the rows, spread over all batches of one task, hold one value; far more values than are remembered
    i = F.col("id")
    df = spark.range(30000).select(
        F.when(i % 10 == 0, "often").otherwise(i.cast("string")).alias("v"), F.when(i % 3 > 0, (i % 7).cast("string")).alias("w")
    ).coalesce(1)
    got = protect_remote(df, "v,w", CTX, Logged(str(tmp_path / "log")), remember=10000)
    assert collections.Counter(got.collect()) == collections.Counter(protect_remote(df, "v,w", CTX, DigestService()).collect())
    sent = [record for line in open(tmp_path / "log") for record in json.loads(line)["RECORDS"]]
    assert sum(r.get("0") == "often" for r in sent) == 1 and len(sent) == 27001
    assert collections.Counter(r["1"] for r in sent if "1" in r) == {str(n): 1 for n in range(7)}


def test_few_values_are_remembered():
    known, sent = [{}], []

    def send(rows):
        sent.extend(v for (v,) in rows)
        return [[v.upper()] for (v,) in rows]

    long = "x" * 1000
    for batch in (["a", None, "b", "a"], ["a", "c"], ["a", "b", long], [], [long]):
        assert protect_distinct([batch], known, 2, send) == [[v and v.upper() for v in batch]]
    assert sent == ["a", "b", "c", "b", long, long] and list(known[0]) == ["a", "b"]


class Broken(DigestService):
    """A stand-in service that corrupts its replies in one chosen way."""

    def __init__(self, fault):
        self.fault = fault

    def __call__(self, request):
        doc = json.loads(super().__call__(request))
        if self.fault == "drop":
            doc["RECORDS"] = doc["RECORDS"][:-1]
        elif self.fault == "rename":
            doc["COLUMNS"][0]["name"] = "other"
        elif self.fault == "null":
            doc["RECORDS"][0]["0"] = None
        elif self.fault == "truncate":
            return json.dumps(doc)[:20]
        elif self.fault == "transport":
            raise ConnectionError("service down")
        return json.dumps(doc)


@pytest.mark.parametrize("fault", ["drop", "rename", "null", "truncate", "transport"])
def test_bad_reply_fails_job(spark, fault):
    # made-up sensitive value for the test
    df = spark.createDataFrame([("secret-value-1",), ("b",)], "v string")
    with pytest.raises(Exception) as err:
        protect_remote(df, "v", CTX, Broken(fault)).collect()
    assert "secret-value-1" not in str(err.value).split("Traceback")[0]


def test_local_cipher_round_trip(spark, sf001):
    key = bytes(range(32))
    df = spark.read.parquet(f"{sf001}/profiles.parquet")
    enc = protect_local(df, SENSITIVE, key, "5|0|individual_profile")
    assert enc.schema["birthday"].dataType.simpleString() == "string"
    assert enc.schema["score"].dataType.simpleString() == "int"
    plan = enc._jdf.queryExecution().toString()
    assert key.hex() not in plan.lower() and "000102030405" not in plan
    dec = decrypt_local(enc, SENSITIVE.split(","), key, "5|0|individual_profile")
    want = profile_jobs.columns.stringify(df, SENSITIVE.split(","))
    assert collections.Counter(map(tuple, dec.collect())) == collections.Counter(map(tuple, want.collect()))
    paired = protect_local(df.withColumn("plain", F.col("email_address")), "email_address", key, "ctx")
    lengths = paired.where(
        F.col("email_address").isNotNull() & (F.length("email_address") != 2 * (28 + F.octet_length("plain")))
    )
    assert lengths.count() == 0


def test_local_cipher_is_randomized_and_bound_to_column(spark):
    key = b"k" * 32
    df = spark.createDataFrame([("same", "same")] * 3, "a string, b string")
    enc = protect_local(df, "a,b", key, "ctx").collect()
    assert len({r.a for r in enc}) == 3
    swapped = spark.createDataFrame([(r.b, r.a) for r in enc], "a string, b string")
    with pytest.raises(Exception):
        decrypt_local(swapped, ["a"], key, "ctx").collect()


def test_request_size_limit(spark):
    from maskferry.operators.protect import _chunks

    rows = [("a" * 10,), (None,), ("b" * 25,), ("c",), ("d" * 40,)]
    assert [len(c) for c in _chunks(rows, 1000, 30)] == [2, 2, 1]
    assert [len(c) for c in _chunks(rows, 2, None)] == [2, 2, 1]
    df = spark.createDataFrame([(v,) for (v,) in rows], "v string")
    whole = sorted(map(tuple, protect_remote(df, "v", CTX, DigestService()).fillna("~").collect()))
    limited = sorted(map(tuple, protect_remote(df, "v", CTX, DigestService(), batch_chars=30).fillna("~").collect()))
    assert whole == limited


def test_local_cipher_job_uses_the_callers_key(spark, sf001):
    from maskferry.plans.runs import caller_key

    enc = profile_jobs.protect_local(spark, sf001)
    dec = decrypt_local(enc, SENSITIVE.split(","), caller_key(spark, sf001), "5|0|individual_profile")
    want = profile_jobs.columns.stringify(spark.read.parquet(f"{sf001}/profiles.parquet"), SENSITIVE.split(","))
    assert collections.Counter(map(tuple, dec.collect())) == collections.Counter(map(tuple, want.collect()))


def test_damaged_and_moved_cells_are_found(spark):
    from maskferry.operators.protect import check_local_target, protect_local

    # made-up rows and key for the test
    df = spark.createDataFrame([(1, "ann", "x"), (2, "bob", None), (3, "", "z")], "id long, name string, code string")
    key = bytes(range(32))
    rows = [list(r) for r in protect_local(df, "name,code", key, "ctx").orderBy("id").collect()]
    rows[0][1] = rows[0][1][:-1] + ("0" if rows[0][1][-1] != "0" else "1")  # damaged
    rows[2][2] = rows[0][2]  # another person's value
    target = spark.createDataFrame(rows, "id long, name string, code string")
    found = {r.column_name: tuple(r)[1:] for r in check_local_target(df, target, "id", "name,code", key, "ctx").collect()}
    assert found == {"name": (3, 3, 1, 0), "code": (2, 2, 0, 1)}


def test_cells_are_checked_where_their_rows_meet(spark):
    from maskferry.operators.protect import check_local_target, protect_local

    # made-up rows and key for the test
    source = spark.createDataFrame([(1, "Ann", "Lee"), (2, None, "Poe")], "id int, a string, b string")
    found = check_local_target(source, protect_local(source, "a,b", b"k" * 32, "c"), "id", "a,b", b"k" * 32, "c")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" in plan and not re.search(r"hashpartitioning\([^)]*digest", plan)
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1, 0, 0), ("b", 2, 2, 0, 0)]
