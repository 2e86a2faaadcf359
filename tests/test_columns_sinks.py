import datetime

import pytest
from pyspark.sql import functions as F

from maskferry.functions.names import ColumnListError
from maskferry.operators import columns
from maskferry.plans import profile_jobs
from maskferry.sinks.text_table import FILE_ROWS, append_csv, read_csv_folder, register_external_table, target_status
from tests.compare import assert_same

AWKWARD = [None, "", "\\N", "a,b", "l1\nl2", " p ", 'q"q', "b\\s", "x\r\ny", '""', "Zoë", "\r", "\t", "#c", "\u0000"]


@pytest.mark.parametrize(
    "job",
    ["select_sensitive", "select_plain", "fill_blank", "stringify_profiles", "dedupe_profiles"],
)
def test_jobs_match_sql(spark, sf001, job):
    assert_same(getattr(profile_jobs, job)(spark, sf001), sf001, getattr(profile_jobs, job.upper() + "_SQL"))


def test_profile_fixture_names(spark):
    df = spark.createDataFrame(
        [(1, "Oslo", "Zoë", "Young", "F", datetime.date(1990, 1, 31), 7, "zoe@example.com")],
        "id bigint, city string, first_name string, last_name string, gender string, birthday date, score int, email_address string",
    )
    assert columns.select_sensitive(df, "email_address,first_name").columns == ["email_address", "first_name"]
    assert columns.select_plain(df, "First_Name, LAST_NAME").columns == ["id", "city", "gender", "birthday", "score", "email_address"]
    with pytest.raises(ColumnListError):
        columns.select_plain(df, "frist_name")
    with pytest.raises(ColumnListError):
        columns.select_sensitive(df, "")
    filled = columns.fill_blank(df.limit(0)).schema
    assert [(f.name, f.dataType) for f in filled] == [(f.name, f.dataType) for f in df.schema]


def test_text_forms(spark):
    df = spark.sql(
        "SELECT CAST(7 AS BIGINT) AS i, DATE'0999-03-04' AS d, TIMESTAMP_NTZ'2025-01-02 03:04:05.120000' AS t1, "
        "TIMESTAMP_NTZ'2025-01-02 03:04:05' AS t2, 1.0E7D AS e1, 1.0E-4D AS e2, 1234.56D AS f, 7.0D AS g"
    )
    row = columns.stringify(df).first()
    assert tuple(row) == ("7", "0999-03-04", "2025-01-02 03:04:05.12", "2025-01-02 03:04:05", "1.0E7", "1.0E-4", "1234.56", "7.0")


def test_awkward_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(str(i), v, "z") for i, v in enumerate(AWKWARD)], "k string, v string, w string").repartition(3)
    path = str(tmp_path / "out")
    append_csv(df, path)
    append_csv(df, path)
    back = sorted(tuple(r) for r in read_csv_folder(spark, path, ["k", "v", "w"]).collect())
    assert back == sorted([(str(i), v, "z") for i, v in enumerate(AWKWARD)] * 2)


def test_registered_table_reads_like_writer(spark, tmp_path):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(AWKWARD)], "k string, v string")
    path = str(tmp_path / "odd 'dir'")
    append_csv(df, path)
    register_external_table(spark, "sink_test.odd_table", path, ["k", "v"])
    back = sorted((r.k, r.v) for r in spark.table("sink_test.odd_table").collect())
    assert back == sorted((str(i), v) for i, v in enumerate(AWKWARD))


def test_append_refuses_typed_columns(spark, tmp_path):
    with pytest.raises(TypeError):
        append_csv(spark.range(3), str(tmp_path / "x"))


def test_target_status():
    existing = {"columns": ["id", "Name"], "provider": "CSV", "location": "file:/lake/db/t/"}
    assert target_status(None, ["id"], "/lake/db/t") == "new"
    assert target_status(existing, ["id", "name"], "/lake/db/t") == "ok"
    assert target_status(existing, ["name", "id"], "/lake/db/t") == "columns_differ"
    assert target_status(dict(existing, provider="parquet"), ["id", "name"], "/lake/db/t") == "format_differs"
    assert target_status(existing, ["id", "name"], "/lake/db/u") == "location_differs"


def test_repoint_only_own_catalog_entries(spark, sf001, sf0001):
    from maskferry.sources.tables import register_parquet_table

    register_parquet_table(spark, "reg_test.p", f"{sf001}/customer.parquet")
    register_parquet_table(spark, "reg_test.p", f"{sf0001}/customer.parquet", repoint=True)
    assert spark.table("reg_test.p").count() == spark.read.parquet(f"{sf0001}/customer.parquet").count()
    with pytest.raises(ValueError):
        register_parquet_table(spark, "reg_test.p", f"{sf001}/customer.parquet")
    spark.sql(f"CREATE TABLE reg_test.foreign USING parquet LOCATION '{sf001}/supplier.parquet'")
    with pytest.raises(ValueError):
        register_parquet_table(spark, "reg_test.foreign", f"{sf0001}/supplier.parquet", repoint=True)


def test_double_text_is_shortest(spark):
    import random

    random.seed(7)
    values = [1.2691259140151557e18, 6.735165412994543e18, 3.710120104075438e16, 1e23, 0.1 + 0.2, -2.5e-7]
    values += [random.uniform(-1e18, 1e18) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in columns.stringify(df).collect()]
    for v, text in zip(values, got):
        mantissa = text.split("E")[0].lstrip("-").replace(".", "").strip("0")
        assert float(text) == v
        assert len(mantissa) <= len(repr(abs(v)).split("e")[0].replace(".", "").strip("0"))


def test_null_rows_of_one_column_survive(spark, tmp_path):
    from maskferry.sinks.text_table import append_csv, read_csv_folder

    df = spark.createDataFrame([("a",), (None,), ("",), (None,)], "v string")
    append_csv(df, str(tmp_path / "one"))
    back = [r.v for r in read_csv_folder(spark, str(tmp_path / "one"), ["v"]).collect()]
    assert sorted(back, key=str) == sorted(["a", None, "", None], key=str)


def test_locations_are_compared_whole():
    from maskferry.sinks.text_table import same_location

    assert same_location("file:/data/p.parquet/", "/data/p.parquet") and same_location("file:///a", "/a")
    assert not same_location("file:/z/data/p.parquet", "/data/p.parquet")


def test_large_tables_are_written_as_files_of_bounded_size(spark, tmp_path):
    path, rows = str(tmp_path / "large"), 2 * FILE_ROWS + 1
    append_csv(spark.range(0, rows, 1, 1).select(F.col("id").cast("string"), F.lit("two\nlines").alias("note")), path)
    back = read_csv_folder(spark, path, ["id", "note"])
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sorted(sizes) == [1, FILE_ROWS, FILE_ROWS]
    assert back.where("note = 'two\nlines'").select("id").distinct().count() == rows
