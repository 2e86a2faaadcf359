import collections

from pyspark.sql import functions as F

from maskferry.operators import profiling
from maskferry.plans import profile_jobs
from tests.compare import assert_same, duck


def test_quality_profile_matches_sql(spark, sf001):
    assert_same(profile_jobs.column_quality_profile(spark, sf001), sf001, profile_jobs.COLUMN_QUALITY_PROFILE_SQL)


def test_top_values_match_sql(spark, sf001):
    assert_same(profile_jobs.top_frequent_sensitive_values(spark, sf001), sf001, profile_jobs.TOP_FREQUENT_SENSITIVE_VALUES_SQL)


def test_top_values_limit_before_shuffle(spark, sf001):
    plan = profile_jobs.top_frequent_sensitive_values(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.column_name: r.approx_distinct for r in profile_jobs.approx_distinct_sensitive_values(spark, sf001).collect()}
    con = duck(sf001)
    for c, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM profiles").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact


def test_latest_matches_sql(spark, sf001):
    assert_same(profile_jobs.latest_profile_per_id(spark, sf001), sf001, profile_jobs.LATEST_PROFILE_PER_ID_SQL)


def test_latest_version_per_id(spark, sf001):
    got = {r.id: r for r in profile_jobs.latest_profile_per_id(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/profiles.parquet").collect()
    best = {}
    for r in rows:
        key = (r.updated_at is not None, r.updated_at or 0, r.extracted_at)
        if r.id not in best or key > best[r.id][0]:
            best[r.id] = (key, r)
    assert set(got) == set(best)
    for i, (key, r) in best.items():
        assert (got[i].updated_at, got[i].extracted_at) == (r.updated_at, r.extracted_at)


def test_newest_per_key_null_is_oldest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (2, None, "c")], "k int, t int, v string")
    assert sorted(tuple(r) for r in profiling.newest_per_key(df, "k", ["t"]).collect()) == [(1, 5, "b"), (2, None, "c")]


def test_hot_value_counts(spark):
    df = spark.createDataFrame([("hot",)] * 400 + [("x",), ("y",), (None,)], "v string").repartition(7)
    got = {r.value: r.rows for r in profiling.top_frequent_values(df, "v", 2).collect()}
    assert got == {"hot": 400, "x": 1}


def test_persons_singled_out(spark):
    # made-up people for the test: Oslo holds 1 and 2, only 3 has no city, 1 moved to Rome
    rows = [(1, "Oslo", "F"), (1, "Oslo", "F"), (2, "Oslo", "M"), (3, None, "M"), (1, "Rome", "F")]
    found = profiling.singled_out(spark.createDataFrame(rows, "id int, city string, gender string"), "id", ["city", "gender"])
    assert {tuple(r) for r in found.collect()} == {("city", 3, 1, 2), ("gender", 2, 1, 1), ("city,gender", 4, 1, 3)}


def test_values_are_counted_by_few_bytes(spark):
    # made-up texts for the test: short, just long enough for a digest, long
    texts = ["", "a", "é" * 7, "x" * 15, "x" * 16, "x" * 17, "y" * 5000, None]
    found = spark.createDataFrame([(t,) for t in texts * 2], "t string").select(profiling.short_bytes(F.col("t")).alias("b")).distinct().collect()
    assert len(found) == len(texts) and max(len(r.b or b"") for r in found) == 16
    plan = profiling.column_quality_profile(spark.createDataFrame([("a", 1)], "t string, n int"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [at#" in plan and "Aggregate [column_name#" not in plan


def test_persons_are_not_shuffled_for_every_set(spark):
    rows = spark.createDataFrame([(1, "a", "b", "c")], "id int, x string, y string, z string")
    assert "Expand" not in profiling.singled_out(rows, "id", ["x", "y", "z"])._jdf.queryExecution().optimizedPlan().toString()
