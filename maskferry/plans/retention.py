"""Retention: removing persons from a written target once their data is too old."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskferry.operators.columns import quote_name, unused_name
from maskferry.sinks.text_table import append_csv, describe_table
from maskferry.sinks.views import quoted


def without_expired(rows: DataFrame, person: str, changed: str, cutoff: str) -> DataFrame:
    """All rows of the persons with at least one row whose ``changed`` is not before ``cutoff``.

    NULL, and a text that is no time, is not before it. Rows without a
    person's id belong together. Only the older rows are looked up; newer
    ones stay where they are.
    """
    old = F.coalesce(F.col(quote_name(changed)).try_cast("timestamp_ntz") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    kept, key = unused_name(rows, "kept"), F.col(quote_name(person))
    recent = rows.where(~old)
    persons = recent.select(key.alias(kept)).distinct()
    return recent.union(rows.where(old).join(persons, key.eqNullSafe(F.col(kept)), "left_semi"))


def remove_expired(spark: SparkSession, table: str, person: str, changed: str, cutoff: str) -> DataFrame:
    """Remove every person not changed since ``cutoff`` from the text table ``db.table``; return it as read back.

    What stays is written to a new folder beside the old one, and the table
    is pointed there only once that is complete, so a failed job leaves the
    table as it was. The old folder still holds the removed rows: withdraw it
    once this has returned. Later loads append to the table's new location.
    """
    path = f"{describe_table(spark, table)['location'].rstrip('/')}_{uuid.uuid4().hex[:8]}"
    append_csv(without_expired(spark.table(quoted(table)), person, changed, cutoff), path)
    literal = "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"ALTER TABLE {quoted(table)} SET LOCATION {literal}")
    spark.catalog.refreshTable(quoted(table))
    return spark.table(quoted(table))
