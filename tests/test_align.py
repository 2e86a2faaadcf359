import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from maskferry.operators.align import number_rows, preview, zip_by_rank
from maskferry.plans import profile_jobs
from tests.compare import assert_same


def test_number_orders_matches_sql(spark, sf001):
    assert_same(profile_jobs.number_orders(spark, sf001), sf001, profile_jobs.NUMBER_ORDERS_SQL)


def test_zip_matches_sql(spark, sf001):
    assert_same(profile_jobs.zip_by_rank(spark, sf001), sf001, profile_jobs.ZIP_BY_RANK_SQL)


@pytest.mark.parametrize("parts", [1, 4, 17])
def test_equals_global_window(spark, sf001, parts):
    orders = spark.read.parquet(f"{sf001}/orders.parquet").repartition(parts)
    want = orders.withColumn("rn", F.row_number().over(Window.orderBy("o_orderdate", "o_orderkey")))
    got = number_rows(orders, ["o_orderdate", "o_orderkey"], num_partitions=parts)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_skewed_ties_and_repeats(spark):
    # a third of the rows share one key and many are exact repeats
    rows = [(1, "x")] * 300 + [(None, "y")] * 50 + [(i, "z") for i in range(2, 652)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(5)
    got = number_rows(df, ["k"], "rn", num_partitions=6).collect()
    assert sorted(r.rn for r in got) == list(range(1, len(rows) + 1))
    by_key = collections.defaultdict(list)
    for r in got:
        by_key[r.k].append(r.rn)
    assert sorted(by_key[None]) == list(range(1, 51))
    assert sorted(by_key[1]) == list(range(51, 351))


def test_zip_pads_shorter_side_null_first(spark):
    left = spark.createDataFrame([(2,), (None,), (1,)], "k int")
    right = spark.createDataFrame([("b",), ("a",)], "v string")
    got = sorted(zip_by_rank(left, right, "k", "v").collect(), key=lambda r: (r.k is not None, r.k or 0))
    assert [tuple(r) for r in got] == [(None, "a"), (1, "b"), (2, None)]


def test_zip_with_empty_side_and_many_partitions(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int").repartition(9)
    right = spark.createDataFrame([], "v string")
    assert sorted(tuple(r) for r in zip_by_rank(left, right, "k", "v").collect()) == [(1, None), (2, None)]


def test_preview_is_top_n(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("k"))
    got = preview(df, 20, F.col("k").cast("bigint"))
    assert [r.k for r in got.collect()] == [str(i) for i in range(20)]
    assert "TakeOrderedAndProject" in got._jdf.queryExecution().executedPlan().toString()
