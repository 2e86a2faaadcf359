"""End-to-end migrations: source -> protect in place -> append text -> register table.

Routes: ``migrate_catalog`` (catalog table), ``migrate_jdbc`` (database table
read in parallel ranges) and ``migrate_csv`` (headered CSV files, the text
route). CSV exports held as a table of raw lines go through
``maskferry.plans.exports``.

Each migration is one scan of the source and one write action, with no
shuffle: names are resolved against the schema and the existing target is
checked *before* anything is read or written; the protected values replace
the sensitive columns inside the same rows; the write commits only if every
task (and every service reply) succeeded. The result is read back from the
written output, never by running the source plan (and the service) again.

Output columns: the plain columns in source order, then the sensitive ones
in list order, all strings. Files go to ``root/database/table``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from maskferry.functions.names import resolve
from maskferry.functions.service import ServiceContext
from maskferry.operators.columns import fill_blank, plain_then_sensitive, stringify
from maskferry.operators.protect import MAX_BATCH_ROWS, protect_local, protect_remote, rotate_local
from maskferry.session import join_path
from maskferry.sinks.text_table import (
    TargetMismatch,
    append_csv,
    describe_table,
    read_csv_folder,
    register_external_table,
    target_status,
)
from maskferry.sources.catalog import scan_catalog_table
from maskferry.sources.csv_files import scan_csv
from maskferry.sources.jdbc import RangeSplit, scan_jdbc

Protector = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Target:
    """Where a migration writes: files under ``root/database/table``, table ``database.table``."""

    root: str
    database: str
    table: str

    @property
    def path(self) -> str:
        return join_path(self.root, self.database, self.table)

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"


def remote(
    context: ServiceContext,
    transport: Callable[[str], str],
    batch_rows: int = MAX_BATCH_ROWS,
    batch_chars: int | None = None,
    remember: int = 0,
) -> Protector:
    """Protect by the service behind ``transport`` (see ``operators.protect.protect_remote``)."""

    def run(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return protect_remote(df, columns, context, transport, batch_rows, batch_chars, remember)

    return run


def local(key: bytes, context: str) -> Protector:
    """Protect by AES-GCM inside Spark (see ``operators.protect.protect_local``)."""

    def run(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return protect_local(df, columns, key, context)

    return run


def counting(protect: Protector, rows: Observation) -> Protector:
    """``protect``, with the rows of its table counted while they are written: ``rows.get["rows"]``."""

    def run(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return protect(df, columns).observe(rows, F.count(F.lit(1)).alias("rows"))

    return run


def check_target(spark: SparkSession, target: Target, columns: Sequence[str]) -> str:
    """Status of the existing target table; raises ``TargetMismatch`` unless 'new' or 'ok'."""
    status = target_status(describe_table(spark, target.name), columns, target.path)
    if status not in ("new", "ok"):
        raise TargetMismatch(status, f"existing table {target.name}: {status}; nothing written")
    return status


def protected_output(df: DataFrame, sensitive: Sequence[str], protect: Protector) -> DataFrame:
    """``df`` with ``sensitive`` protected in place, reordered plain-then-sensitive, all strings."""
    order = plain_then_sensitive(df, sensitive)
    return stringify(protect(df, sensitive).select(*[f"`{c}`" for c in order]))


def publish(
    df: DataFrame,
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
    register: bool = True,
) -> DataFrame:
    """Protect ``df``, append it to the target folder and (optionally) register the table.

    Returns the target as read back: through the catalog when registered,
    else from the folder.
    """
    spark = df.sparkSession
    names = resolve(sensitive, df.columns)
    order = plain_then_sensitive(df, names)
    status = check_target(spark, target, order) if register else "new"
    append_csv(protected_output(df, names, protect), target.path)
    if register:
        if status == "new":
            register_external_table(spark, target.name, target.path, order)
        else:
            spark.catalog.refreshTable(target.name)
        return spark.table(target.name)
    return read_csv_folder(spark, target.path, order)


def rotate_target(written: DataFrame, sensitive: str | Sequence[str], old_key: bytes, new_key: bytes, context: str, target: Target) -> DataFrame:
    """Write a locally encrypted table again under ``new_key`` to the new table ``target``; return that as read back.

    The old table stays whole: withdraw it, and its key, once this has returned.
    """
    spark, names = written.sparkSession, resolve(sensitive, written.columns)
    if check_target(spark, target, written.columns) != "new":
        raise TargetMismatch("exists", f"{target.name} exists; nothing written")
    append_csv(rotate_local(written, names, old_key, new_key, context), target.path)
    register_external_table(spark, target.name, target.path, written.columns)
    return spark.table(target.name)


def migrate_catalog(
    spark: SparkSession,
    table: str,
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
    register: bool = True,
) -> DataFrame:
    """Catalog table -> protect -> append -> external table."""
    return publish(scan_catalog_table(spark, table), sensitive, protect, target, register)


def migrate_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
    partition: RangeSplit | None = None,
    register: bool = True,
) -> DataFrame:
    """JDBC table (read in parallel ranges) -> protect -> append -> external table."""
    return publish(scan_jdbc(spark, url, table, properties, partition), sensitive, protect, target, register)


def migrate_csv(
    spark: SparkSession,
    path: str,
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
    register: bool = False,
    **options: str,
) -> DataFrame:
    """Headered CSV files -> NULLs made '' -> protect -> append (no table unless asked).

    The text route: every column is text as written in the files, and NULLs
    become '' before protection, so empty cells are protected too.
    """
    df = scan_csv(spark, path, sensitive, **options)
    return publish(fill_blank(df), sensitive, protect, target, register)
