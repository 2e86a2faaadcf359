"""Settings shared by the ready-made jobs, and per-run targets.

The ready-made jobs publish into a fresh folder per run under the shared
folder (see ``maskferry.session``). Their table names are fixed; if a table
of that name was published earlier by one of these jobs (its location lies
under this session's runs folder), its catalog entry is released so the new
run can register its own. Tables anywhere else are never touched: a job
that finds one fails its target check instead.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from maskferry.functions.service import DigestService, ServiceContext
from maskferry.plans.pipelines import Target
from maskferry.session import fresh_dir, join_path, shared_dir
from maskferry.sinks.text_table import describe_table
from maskferry.sinks.views import quoted, stored_table
from maskferry.sources.tables import read_table

# The profile table's sensitive columns and the service context of its runs.
PROFILE_SENSITIVE = "first_name,last_name,gender,birthday,email_address"
PROFILE_CONTEXT = ServiceContext(aid="5", tid="0", table="individual_profile")
# CSV exports: the text route's sensitive list and context.
EXPORT_SENSITIVE = "email_address,first_name"
EXPORT_CONTEXT = ServiceContext(aid="7", tid="0", table="profile_export")


def stand_in_service() -> DigestService:
    """The in-process digest service the ready-made jobs use in place of a real one."""
    return DigestService()


def _below(path: str, folder: str) -> bool:
    """Whether ``path`` lies in ``folder``; ways to write a local path do not matter."""
    path, folder = (re.sub("^file:/+", "/", p).rstrip("/") + "/" for p in (path, folder))
    return path.startswith(folder)


def release_own_table(spark: SparkSession, table: str) -> None:
    """Drop the catalog entry of ``table`` if one of these jobs registered it earlier."""
    if not spark.catalog.tableExists(quoted(table)):
        return
    existing = None if stored_table(spark, table) else describe_table(spark, table)
    if stored := stored_table(spark, table):  # a view over another table goes with it
        release_own_table(spark, stored)
        if describe_table(spark, stored) is None:
            spark.sql(f"DROP VIEW {quoted(table)}")
    elif _below(existing["location"], join_path(shared_dir(spark), "runs")):
        spark.sql(f"DROP TABLE {quoted(table)}")


def run_target(spark: SparkSession, database: str, table: str, job: str) -> Target:
    """A target under a new run folder, with any earlier run's entry for the name released."""
    release_own_table(spark, f"{database}.{table}")
    return Target(root=fresh_dir(spark, job), database=database, table=table)


def caller_key(spark: SparkSession, folder: str, name: str = "current") -> bytes:
    """The 32-byte AES key of that name in the table ``cipher_keys``; the local-cipher jobs never make up one.

    The key never appears in plans or messages.
    """
    rows = read_table(spark, folder, "cipher_keys").where(F.col("key_name") == name).select("key_hex").take(2)
    key = bytes.fromhex(rows[0].key_hex or "") if len(rows) == 1 else b""
    if len(key) != 32:
        raise ValueError(f"cipher_keys must hold one 32-byte key named {name!r}")
    return key
