"""Written targets: comparing them with their source, new cipher keys, versions over time."""

import datetime

import pytest

from maskferry.operators.align import row_differences
from maskferry.operators.protect import decrypt_local, protect_local
from maskferry.plans import export_jobs
from maskferry.plans.increments import with_valid_to
from maskferry.plans.pipelines import Target, publish, rotate_target
from maskferry.plans.retention import remove_expired
from tests.compare import assert_same


@pytest.mark.parametrize(
    "jobs, name",
    [ (export_jobs, "export_records_per_profile")],
)
def test_jobs_match_sql(spark, sf001, jobs, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(jobs, name.upper() + "_SQL"))


def test_row_differences_count_repeats_and_nulls(spark):
    schema = "id string, a string, b string"
    source = spark.createDataFrame([("1", "x", None), ("1", "x", None), ("2", "", "y"), ("3", None, "z"), (None, "n", "n")], schema)
    target = spark.createDataFrame([("1", "x", None), ("2", None, "y"), ("3", None, "z"), (None, "n", "n"), ("4", "new", "")], schema)
    found = {r.id: (r.missing, r.surplus) for r in row_differences(source, target, "id").collect()}
    assert found == {"1": (1, 0), "2": (1, 1), "4": (0, 1)}
    assert row_differences(source, source, "id").count() == 0


def test_new_key_replaces_the_old_one(spark, tmp_path):
    # made-up keys and values for the test
    old, new, other = b"o" * 32, b"n" * 32, b"x" * 32
    rows = [("1", "ann"), ("2", ""), ("3", None)]
    written = protect_local(spark.createDataFrame(rows, "id string, name string"), "name", old, "ctx")
    target = Target(str(tmp_path / "lake"), "rotate_db", "people")
    rotated = rotate_target(written, "name", old, new, "ctx", target)
    assert sorted(map(tuple, decrypt_local(rotated, ["name"], new, "ctx").collect())) == rows
    with pytest.raises(Exception, match="AES"):
        decrypt_local(rotated, ["name"], old, "ctx").collect()
    failed = Target(str(tmp_path / "lake"), "rotate_db", "failed")
    with pytest.raises(Exception):
        rotate_target(written, "name", other, new, "ctx", failed)
    assert not spark.catalog.tableExists("rotate_db.failed")
    text = rotated._jdf.queryExecution().toString() + written._jdf.queryExecution().toString()
    assert old.hex() not in text.lower() and "oooooooo" not in text


def test_expired_persons_leave_the_target(spark, tmp_path):
    # made-up people for the test: 1 changed lately, 2 did not, 3 has no time in one row; the last ones have no id
    rows = [("1", "2024-01-01 00:00:00", "a"), ("1", "2025-07-01 00:00:00", "b\n"), ("1", "2024-01-01 00:00:00", "a"), ("2", "2025-06-30 23:59:59.9", "c"),
            ("2", "2024-01-01 00:00:00", ""), ("3", None, None), ("3", "2024-01-01 00:00:00", "d"), (None, "2024-01-01 00:00:00", "e")]
    people = spark.createDataFrame(rows, "id string, at string, note string")
    target = Target(str(tmp_path / "it's a lake"), "retention_db", "people")
    publish(people, "note", lambda df, columns: df, target)
    for _ in range(2):
        found = remove_expired(spark, target.name, "id", "at", "2025-07-01 00:00:00")
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(r) for r in rows if r[0] in ("1", "3"))
    with pytest.raises(Exception):
        remove_expired(spark, target.name, "id", "missing", "2025-07-01 00:00:00")
    assert spark.table(target.name).count() == 5


def test_versions_end_when_a_later_one_begins(spark):
    day = lambda d: datetime.datetime(2025, 1, d)
    rows = [(1, None, "a"), (1, day(2), "b"), (1, day(2), "c"), (1, day(2), "c"), (1, day(5), "d"), (2, None, "e"), (2, None, "e")]
    found = with_valid_to(spark.createDataFrame(rows, "id long, at timestamp_ntz, v string"), "id", "at")
    assert found.columns == ["id", "at", "v", "valid_to"]
    assert {r.v: r.valid_to for r in found.collect()} == {"a": day(2), "b": day(5), "c": day(5), "d": None, "e": None}
    assert found.count() == 5
