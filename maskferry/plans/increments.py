"""Incremental migration by high-water mark, and merging loads into a current-state target.

``migrate_increment`` publishes only rows whose mark column is strictly
after the previous mark; the filter reaches the parquet scan, so row groups
wholly at or before the mark are skipped. The next mark -- the largest
value published -- is observed while the rows are written, so neither the
source nor the target is read for it, and appended to a small marks table
next to the target.

``merge_into_current`` keeps one protected row per key. A merge only adds
the load's newest version of each key to a table of versions, so it writes
as much as the load holds, however large the target is. The target is a view
that picks each key's newest version. The table of versions is bucketed by
the key, so the view reads it bucket by bucket without a shuffle. After
``COMPACT`` merges the versions are written anew, one per key; earlier files
stay in place for readers still using them.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskferry.functions.names import resolve
from maskferry.operators.columns import plain_then_sensitive, stringify
from maskferry.plans.pipelines import Protector, Target, protected_output, publish
from maskferry.session import join_path
from maskferry.sinks.views import create_view_over, quoted, quoted_name, stored_table

# Merges after which the table of versions is written anew.
COMPACT = 16

_MARKS = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("previous_mark", T.TimestampNTZType()),
        T.StructField("next_mark", T.TimestampNTZType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


def ntz_literal(value: datetime.datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def marks_path(target: Target) -> str:
    return join_path(target.root, "_marks", target.database, target.table)


def last_mark(spark: SparkSession, target: Target) -> datetime.datetime | None:
    """The most recent mark recorded for ``target``, or None before the first run."""
    try:
        row = spark.read.parquet(marks_path(target)).agg(F.max_by("next_mark", "recorded_at")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row[0] if row else None


def migrate_increment(
    df: DataFrame,
    mark_column: str,
    mark: datetime.datetime | None,
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
) -> tuple[DataFrame, datetime.datetime | None]:
    """Publish rows with ``mark_column > mark`` (all rows if ``mark`` is None); record the next mark.

    Returns the target as read back (this run's rows, after those of earlier
    runs into the same target) and the next mark: the largest value of this
    run, or the previous mark if nothing was published.
    """
    spark = df.sparkSession
    selected = df if mark is None else df.where(F.col(mark_column) > ntz_literal(mark))
    seen = Observation()
    latest = F.max(F.col(mark_column).cast("timestamp_ntz")).cast("string").alias("latest")
    published = publish(selected.observe(seen, latest), sensitive, protect, target)
    got = seen.get.get("latest")
    next_mark = datetime.datetime.fromisoformat(got) if got is not None else mark
    record = spark.createDataFrame(
        [(target.name, mark, next_mark, datetime.datetime.now(datetime.UTC).replace(tzinfo=None))], _MARKS
    )
    record.write.mode("append").parquet(marks_path(target))
    return published, next_mark


def with_valid_to(df: DataFrame, key: str, since: str) -> DataFrame:
    """The distinct rows of ``df`` with ``valid_to``: the next later ``since`` among the rows of the same ``key``.

    NULL comes before any time. Rows are spread by (key, since), so a key with
    very many versions is no hot spot; only its distinct times are sorted together.
    """
    version = F.struct(F.col(key), F.col(since))  # unlike columns, structs holding NULL are equal to each other
    rows = df.withColumn("version", version).repartition("version").distinct()
    times = df.select(key, since).distinct()
    following = F.lead(since).over(Window.partitionBy(key).orderBy(F.col(since).asc_nulls_first()))
    return rows.join(times.select(version.alias("version"), following.alias("valid_to")), "version").drop("version")


def merge_into_current(
    spark: SparkSession,
    load: DataFrame,
    key: str,
    newest_by: Sequence[str],
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
    buckets: int | None = None,
    compact: int = COMPACT,
) -> DataFrame:
    """Merge ``load`` into the current-state view ``target`` (one row per ``key``); return it.

    A loaded version replaces the stored one only if it is newer by
    ``newest_by`` (NULL oldest); among equally new versions the greater row
    wins, so the result does not depend on order, and merging a load twice
    changes nothing. The target holds protected text columns, plain columns
    in source order, then the sensitive ones.

    ``buckets`` is the number of files that a merge writes at most, fixed by
    the first one.
    """
    names = resolve(sensitive, load.columns)
    order = plain_then_sensitive(load, names)
    versions = f"{target.name}_versions"

    def newest(relation: str) -> str:
        """SQL for the newest row of each key."""
        first = [f"cast({quoted_name(c)} AS timestamp_ntz) AS {quoted_name('by_' + c)}" for c in newest_by]
        rest = [quoted_name(c) for c in [*newest_by, *(c for c in order if c != key and c not in newest_by)]]
        columns = ", ".join(quoted_name(c) if c == key else f"newest.{quoted_name(c)}" for c in order)
        return f"SELECT {columns} FROM (SELECT {quoted_name(key)}, max(struct({', '.join(first + rest)})) AS newest FROM {relation} GROUP BY {quoted_name(key)})"

    # Only the newest version of each key is sent to be protected.
    new = protected_output(spark.sql(newest("{load}"), load=stringify(load)), names, protect)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name(target.database)}")
    first = stored_table(spark, target.name) is None
    count = buckets or partitions if first else _bucket_count(spark, versions)
    if count != partitions:  # rows must lie in as many partitions as there are buckets, so that each bucket gets one file
        new = new.repartition(count, key)
    if first:
        _write_buckets(new, key, versions, _new_folder(target), count)
        create_view_over(spark, target.name, versions, newest(quoted(versions)))
        return spark.table(quoted(target.name))
    new.write.insertInto(versions)
    spark.catalog.refreshTable(versions)
    if len(spark.table(quoted(versions)).inputFiles()) > compact * count:
        _compact(spark, target, key, versions, count)
    return spark.table(quoted(target.name))


def _new_folder(target: Target) -> str:
    return join_path(target.path, f"v-{uuid.uuid4().hex[:12]}")


def _bucket_count(spark: SparkSession, table: str) -> int:
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").collect()}
    return int(info["Num Buckets"])


def _write_buckets(df: DataFrame, key: str, table: str, path: str, buckets: int) -> None:
    df.write.bucketBy(buckets, key).sortBy(key).format("parquet").option("path", path).saveAsTable(table)


def _compact(spark: SparkSession, target: Target, key: str, versions: str, buckets: int) -> None:
    """Write the newest versions alone to a new folder and point the table of versions at it."""
    path, staging = _new_folder(target), f"{versions}_{uuid.uuid4().hex[:8]}"
    _write_buckets(spark.table(quoted(target.name)), key, staging, path, buckets)
    spark.sql(f"DROP TABLE {quoted(staging)}")
    literal = "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"ALTER TABLE {quoted(versions)} SET LOCATION {literal}")
    spark.catalog.refreshTable(versions)
