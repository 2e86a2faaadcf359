import collections

import pytest

from maskferry.functions.names import ColumnListError
from maskferry.functions.service import DigestService, ServiceContext, digest_token
from maskferry.plans.pipelines import Target, migrate_csv, remote
from maskferry.sources.csv_files import scan_csv, scan_csv_columns

# made-up profile export for the test
PROFILE_CSV = (
    "\ufeffid, City ,first_name,last_name,gender,birthday,score,email_address\n"
    "1,Oslo,Zoë,Young,F,1990-01-31,7,zoe@example.com\n"
    '2,"Paris, TX",Ada,"Smith, Jr.",,1985-12-01,,ada@example.com\n'
    '3,,Ada,"O""Neil",X,,3,\n'
    '4,Oslo,,"Lee\nSecond line",M,2000-02-29,7,lee@example.com\n'
)


@pytest.fixture()
def csv_dir(tmp_path):
    path = tmp_path / "exports"
    path.mkdir()
    (path / "part1.csv").write_text(PROFILE_CSV, encoding="utf-8")
    return str(path)


def test_scan_csv_keeps_text(spark, csv_dir):
    rows = {r[0]: r for r in scan_csv(spark, csv_dir).collect()}
    assert len(rows) == 4
    assert rows["2"][1] == "Paris, TX" and rows["2"][3] == "Smith, Jr." and rows["2"][4] is None
    assert rows["3"][3] == 'O"Neil' and rows["4"][3] == "Lee\nSecond line"
    assert all(isinstance(v, (str, type(None))) for r in rows.values() for v in r)


def test_scan_csv_columns_ignores_case_and_padding(spark, csv_dir):
    df = scan_csv_columns(spark, csv_dir, "EMAIL_ADDRESS, city,")
    assert df.columns == ["email_address", "City"]
    assert sorted((r.City or "") for r in df.collect()) == ["", "Oslo", "Oslo", "Paris, TX"]
    with pytest.raises(ColumnListError):
        scan_csv_columns(spark, csv_dir, "frist_name")


def test_text_route_migration(spark, csv_dir, tmp_path):
    ctx = ServiceContext("7", "0", "profile_export")
    target = Target(str(tmp_path / "lake"), "text_db", "exports_enc")
    out = migrate_csv(spark, csv_dir, "email_address,first_name", remote(ctx, DigestService()), target)
    rows = {r[0]: r for r in out.collect()}
    assert out.columns[-2:] == ["email_address", "first_name"]
    assert rows["3"].email_address == digest_token("7", "0", "profile_export", "email_address", "")
    assert rows["4"].first_name == digest_token("7", "0", "profile_export", "first_name", "")
    assert rows["2"].gender == "" and rows["1"].first_name == digest_token("7", "0", "profile_export", "first_name", "Zoë")
    assert collections.Counter(len(r) for r in rows.values()) == {8: 4}


def test_files_with_other_column_orders_leak_nothing(spark, tmp_path):
    # made-up exports for the test: the same columns in two orders, one of them missing in a third file
    path = tmp_path / "mixed"
    path.mkdir()
    (path / "a.csv").write_text("id,city,email_address\n1,Oslo,first@example.com\n")
    (path / "b.csv").write_text('"ID",Email_Address,city\n2,second@example.com,Paris\n')
    service = remote(ServiceContext("5", "0", "t"), DigestService())
    out = migrate_csv(spark, str(path), "email_address", service, Target(str(tmp_path / "lake"), "d", "mixed"))
    assert sorted((r.id, r.city) for r in out.collect()) == [("1", "Oslo"), ("2", "Paris")]
    assert "@" not in "".join(str(tuple(r)) for r in out.collect())
    assert sorted(map(tuple, scan_csv_columns(spark, str(path), "email_address").collect())) == [("first@example.com",), ("second@example.com",)]
    (path / "c.csv").write_text("id,city\n3,Rome\n")
    with pytest.raises(ColumnListError):
        migrate_csv(spark, str(path), "email_address", service, Target(str(tmp_path / "lake2"), "d", "mixed"))
    assert not (tmp_path / "lake2").exists()


def test_large_files_are_read_by_many_tasks(spark, tmp_path):
    # made-up exports for the test: one with a record per line, one with quoted line breaks, one with carriage returns
    path = tmp_path / "large exports"
    path.mkdir()
    rows = [(str(i), f"note {i}, with comma", "" if i % 3 else None) for i in range(4000)]
    for name, note in (("plain", "{}"), ("broken", "{}\nsecond line\n"), ("returns", "{}\rsame line")):
        with open(path / f"{name}.csv", "w", newline="") as out:
            out.write("id,note,flag\r\n")
            out.writelines(f'{name}{i},"{note.format(text)}",{"" if flag is None else chr(34) * 2}\r\n' for i, text, flag in rows)
            out.write("\r\n")
    want = {(name + i, note.format(text), flag) for name, note in (("plain", "{}"), ("broken", "{}\nsecond line\n"), ("returns", "{}\rsame line")) for i, text, flag in rows}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        got = scan_csv(spark, str(path)).collect()
        assert len(got) == 12000 and set(map(tuple, got)) == want
        assert scan_csv(spark, str(path / "plain.csv")).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_quote_that_never_closes_fails(spark, tmp_path):
    (tmp_path / "open.csv").write_text('id,note\n1,fine\n2,"never closed\n3,lost\n')  # made-up damage for the test
    with pytest.raises(Exception, match="never closes in .*open.csv, line 3"):
        scan_csv(spark, str(tmp_path / "open.csv")).collect()


def test_other_separators(spark, tmp_path):
    (tmp_path / "semi.csv").write_text('id;note\n1;"a;b\nc"\n2;d,e\n')
    assert sorted(map(tuple, scan_csv(spark, str(tmp_path / "semi.csv"), sep=";").collect())) == [("1", "a;b\nc"), ("2", "d,e")]
