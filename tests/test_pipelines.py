import collections
import os

import pytest

from maskferry.functions.names import ColumnListError
from maskferry.functions.service import DigestService, ServiceContext
from maskferry.plans.pipelines import Target, migrate_catalog, publish, remote
from maskferry.sinks.text_table import TargetMismatch, register_external_table
from maskferry.sources.tables import register_parquet_table
from tests.compare import rows_of_spark
from tests.test_protect import Broken

CTX = ServiceContext(aid="5", tid="0", table="individual_profile")


def test_migration_plan_is_one_scan_without_shuffle(spark, sf001):
    from maskferry.plans.pipelines import protected_output

    df = spark.read.parquet(f"{sf001}/profiles.parquet")
    out = protected_output(df, ["first_name", "email_address"], remote(CTX, DigestService()))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan parquet"), plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 1, 0)


def test_unknown_name_fails_before_writing(spark, sf001, tmp_path):
    target = Target(str(tmp_path / "lake"), "pipe_db", "unknown")
    df = spark.read.parquet(f"{sf001}/customer.parquet")
    with pytest.raises(ColumnListError):
        publish(df, "c_name,c_nmae", remote(CTX, DigestService()), target)
    assert not os.path.exists(target.path)


def test_bad_reply_writes_nothing(spark, sf001, tmp_path):
    target = Target(str(tmp_path / "lake"), "pipe_db", "bad_reply")
    df = spark.read.parquet(f"{sf001}/customer.parquet")
    with pytest.raises(Exception):
        publish(df, "c_name", remote(CTX, Broken("drop")), target, register=False)
    written = [f for _, _, fs in os.walk(target.path) for f in fs if f.startswith("part-")] if os.path.exists(target.path) else []
    assert written == []


def test_mismatched_target_fails_before_writing(spark, sf001, tmp_path):
    register_parquet_table(spark, "pipe_src.customer", f"{sf001}/customer.parquet")
    target = Target(str(tmp_path / "lake"), "pipe_db", "mismatch")
    register_external_table(spark, target.name, str(tmp_path / "elsewhere"), ["c_custkey"])
    with pytest.raises(TargetMismatch) as err:
        migrate_catalog(spark, "pipe_src.customer", "c_name", remote(CTX, DigestService()), target)
    assert err.value.status == "columns_differ"
    assert not os.path.exists(target.path)


def test_rerun_appends_without_recreating(spark, sf001, tmp_path):
    register_parquet_table(spark, "pipe_src.customer", f"{sf001}/customer.parquet")
    target = Target(str(tmp_path / "lake"), "pipe_db", "rerun")
    protect = remote(CTX, DigestService())
    first = rows_of_spark(migrate_catalog(spark, "pipe_src.customer", "c_name", protect, target))
    second = rows_of_spark(migrate_catalog(spark, "pipe_src.customer", "c_name", protect, target))
    assert second == first + first
