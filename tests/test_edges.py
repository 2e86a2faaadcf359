"""Empty inputs and all-NULL rows through every stage."""

from maskferry.functions.service import DigestService, ServiceContext
from maskferry.operators.align import number_rows, zip_by_rank
from maskferry.operators.profiling import column_quality_profile, newest_per_key, top_frequent_values
from maskferry.operators.protect import protect_local, protect_remote
from maskferry.plans.pipelines import Target, publish, remote

CTX = ServiceContext(aid="5", tid="0", table="t")
SCHEMA = "id bigint, name string, born date"


def test_empty_and_null_rows_publish(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    target = Target(str(tmp_path / "lake"), "edge_db", "empty")
    assert publish(empty, "name", remote(CTX, DigestService()), target).count() == 0
    nulls = spark.createDataFrame([(None, None, None), (1, None, None)], SCHEMA)
    target2 = Target(str(tmp_path / "lake"), "edge_db", "nulls")
    back = sorted(tuple(r) for r in publish(nulls, "name,born", remote(CTX, DigestService()), target2).fillna("~").collect())
    assert back == [("1", "~", "~"), ("~", "~", "~")]


def test_protection_of_empty_and_null(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert protect_remote(empty, "name", CTX, DigestService()).count() == 0
    assert protect_local(empty, "name", b"k" * 32, "ctx").count() == 0
    nulls = spark.createDataFrame([(None, None, None)], SCHEMA)
    assert protect_remote(nulls, "name,born", CTX, DigestService()).first() == (None, None, None)
    assert protect_local(nulls, "name,born", b"k" * 32, "ctx").first() == (None, None, None)


def test_numbering_and_zip_of_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert number_rows(empty, ["id"]).count() == 0
    assert zip_by_rank(empty, empty.withColumnRenamed("id", "k").withColumnRenamed("name", "n").withColumnRenamed("born", "b"),
                       "id", "k").count() == 0


def test_profiles_of_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = {tuple(r) for r in column_quality_profile(empty).collect()}
    assert found == {("id", 0, 0, None, 0, None), ("name", 0, 0, 0, 0, None), ("born", 0, 0, None, 0, None)}
    assert top_frequent_values(empty, "name").count() == 0
    assert newest_per_key(empty, "id", ["born"]).count() == 0
