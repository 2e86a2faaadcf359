import collections
import datetime

from pyspark.sql import functions as F

from maskferry.functions.service import DigestService, ServiceContext
from maskferry.plans.increments import last_mark, merge_into_current, migrate_increment
from maskferry.plans.pipelines import Target, protected_output, remote

CTX = ServiceContext(aid="5", tid="0", table="individual_profile")
SENSITIVE = "first_name,last_name,gender,birthday,email_address"


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_high_water_mark(spark, sf001, tmp_path):
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet")
    protect = remote(CTX, DigestService())
    mark = datetime.datetime(2026, 1, 1)
    target = Target(str(tmp_path / "lake"), "inc_db", "profiles_enc")
    assert last_mark(spark, target) is None
    first, next_mark = migrate_increment(profiles, "extracted_at", mark, SENSITIVE, protect, target)
    newer = profiles.where(F.col("extracted_at") > F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    assert _bag(first) == _bag(protected_output(newer, SENSITIVE.split(","), protect))
    assert next_mark == newer.agg(F.max("extracted_at")).first()[0]
    assert last_mark(spark, target) == next_mark
    plan = profiles.where(F.col("extracted_at") > F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(extracted_at" in plan
    again, _ = migrate_increment(profiles, "extracted_at", mark, SENSITIVE, protect, target)
    assert _bag(again) == _bag(first) + _bag(first)


def test_merge_keeps_newest_and_is_idempotent(spark, tmp_path):
    schema = "id bigint, name string, updated_at timestamp_ntz, extracted_at timestamp_ntz"
    t = datetime.datetime.fromisoformat
    first = spark.createDataFrame(
        [(1, "a", None, t("2025-01-01")), (2, "b", t("2025-02-01"), t("2025-02-02")), (2, "b-old", t("2025-01-01"), t("2025-03-01"))],
        schema,
    )
    second = spark.createDataFrame(
        [(1, "a2", t("2025-01-05"), t("2026-01-02")), (2, "b-stale", t("2025-01-15"), t("2026-01-02")), (3, "c", None, t("2026-01-03"))],
        schema,
    )
    target = Target(str(tmp_path / "lake"), "merge_db", "current")
    protect = remote(ServiceContext("5", "0", "t"), DigestService())
    for load in (first, second, second):
        current = merge_into_current(spark, load, "id", ["updated_at", "extracted_at"], "name", protect, target)
    rows = {r.id: r for r in current.collect()}
    assert sorted(rows) == ["1", "2", "3"]
    from maskferry.functions.service import digest_token

    assert rows["1"].name == digest_token("5", "0", "t", "name", "a2")
    assert rows["2"].name == digest_token("5", "0", "t", "name", "b")
    assert rows["3"].updated_at is None


def test_merge_does_not_shuffle_stored_rows(spark, sf001, tmp_path):
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet")
    target = Target(str(tmp_path / "lake"), "merge_plan_db", "current")
    protect = remote(CTX, DigestService())
    for load in (profiles.limit(100), profiles.limit(50)):
        current = merge_into_current(spark, load, "id", ["updated_at", "extracted_at"], "email_address", protect, target, buckets=8)
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()


def test_small_merges_write_little_until_they_are_compacted(spark, sf001, tmp_path):
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet").dropDuplicates(["id"])
    target = Target(str(tmp_path / "lake"), "merge_size_db", "current")
    protect = remote(CTX, DigestService())

    def merge(load):
        merge_into_current(spark, load, "id", ["updated_at", "extracted_at"], "email_address", protect, target, buckets=4, compact=3)
        return {p: p.stat().st_size for p in (tmp_path / "lake").rglob("*.parquet")}

    before = merge(profiles)
    changed = profiles.orderBy("id").limit(10).withColumn("updated_at", F.expr("timestamp_ntz'2027-01-01'")).withColumn("city", F.lit("moved"))
    after = merge(changed)
    assert sum(size for p, size in after.items() if p not in before) < sum(before.values()) / 20
    for _ in range(3):
        merge(changed)
    assert len({p.parent for p in merge(changed)}) == 2  # written anew once, and the first folder
    stored = spark.table("merge_size_db.current")
    assert stored.count() == profiles.count() and stored.where("city = 'moved'").count() == 10
    assert spark.table("merge_size_db.current_versions").count() < profiles.count() + 40
