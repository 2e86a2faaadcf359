import collections
import os

import pytest
from pyspark.sql import functions as F

from maskferry.functions.service import DigestService, ServiceContext
from maskferry.plans.pipelines import Target, protected_output, remote
from maskferry.streaming.migrations import stream_migrate

CTX = ServiceContext(aid="5", tid="0", table="individual_profile")
SENSITIVE = "first_name,last_name,gender,birthday,email_address"


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_profiles_stream_in_waves_with_restarts(spark, sf001, tmp_path):
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet")
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    target = Target(str(tmp_path / "lake"), "stream_db", "profiles_enc")
    protect = remote(CTX, DigestService())
    waves = [F.col("extracted_at") < "2025-07-01", F.col("extracted_at").between("2025-07-01", "2026-01-01"),
             F.col("extracted_at") > "2026-01-01"]
    for i, cond in enumerate(waves):
        profiles.where(cond).coalesce(1).write.parquet(f"{landing}/wave={i}")
        out = stream_migrate(spark, f"{landing}/*", profiles.schema, SENSITIVE, protect, target, checkpoint)
    again = stream_migrate(spark, f"{landing}/*", profiles.schema, SENSITIVE, protect, target, checkpoint)
    want = _bag(protected_output(profiles, SENSITIVE.split(","), protect))
    assert _bag(out) == want and _bag(again) == want
