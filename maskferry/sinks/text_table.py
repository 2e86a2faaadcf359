"""Headerless delimited text that survives any value, and tables declared over it.

Dialect, shared by the writer and every table declared over its output:

* comma separated, RFC 4180 quoting with ``"`` doubled inside quotes;
* a NULL is an unquoted empty field, the empty string is a quoted ``""``;
* no trimming, and quoted fields may hold commas, quotes, CR and LF.

Spark's CSV reader maps a quoted ``""`` and an unquoted empty field to the
same text; to tell them apart the reader is given a null marker that only
the unquoted empty field produces. So NULL, ``''``, ``\\N``, padding and line
breaks all come back as they went in. (The one value that cannot round-trip
is the marker itself, a control-character string no real text holds.)

Records end with a line feed, set explicitly: left to detection, a reader
may take a carriage return inside the first value for the record separator.
Corrupt input fails the read instead of being dropped. Because records may
span lines, readers use ``multiLine``, which reads each file whole in one
task. Writers therefore start a new file after ``FILE_ROWS`` records, so what
a task reads does not grow with the table. Files are compressed with gzip,
which halves even random tokens and which Spark and Hive read as they are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\u0000\u0001null\u0001\u0000"

FILE_ROWS = 100_000

CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": str(FILE_ROWS),
}

CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


class TargetMismatch(RuntimeError):
    """The existing target table differs from what the job would create."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` (all-string columns) to the folder ``path`` as headerless delimited text."""
    bad = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.StringType)]
    if bad:
        raise TypeError(f"append_csv writes string columns only; stringify first: {bad}")
    if len(df.columns) == 1:  # a lone NULL would be an empty line, which readers skip
        df = df.select(F.coalesce(F.col(_ident(df.columns[0])), F.lit(NULL_MARKER)).alias(df.columns[0]))
    df.write.mode("append").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_folder(spark: SparkSession, path: str, columns: Sequence[str], parts: bool = False) -> DataFrame:
    """Read a folder written by ``append_csv`` back, all columns strings; with ``parts`` also the folders in it."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, recursiveFileLookup=parts).csv(path)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def register_external_table(
    spark: SparkSession, table: str, path: str, columns: Sequence[str], format: str = "csv"
) -> None:
    """Declare ``db.table`` over ``path`` with all-string ``columns`` in the writer's dialect.

    Names and the path are quoted, so odd characters cannot break the DDL.
    Creates the database if needed. Fails if the table already exists.
    """
    if format != "csv":
        raise ValueError("only the csv dialect is declared here; see maskferry.sinks.hive_text")
    database, name = _split_table(table)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    cols = ", ".join(f"{_ident(c)} STRING" for c in columns)
    opts = ", ".join(f"{_ident(k)} {_literal(v)}" for k, v in CSV_READ_OPTIONS.items())
    full = f"{_ident(database)}.{_ident(name)}" if database else _ident(name)
    spark.sql(f"CREATE TABLE {full} ({cols}) USING csv OPTIONS ({opts}) LOCATION {_literal(path)}")


def _split_table(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    if len(parts) == 2:
        return parts[0], parts[1]
    raise ValueError(f"expected db.table, got {table!r}")


def describe_table(spark: SparkSession, table: str) -> dict | None:
    """Columns, provider and location of an existing catalog table, or None."""
    database, name = _split_table(table)
    full = f"{_ident(database)}.{_ident(name)}" if database else _ident(name)
    if not spark.catalog.tableExists(full):
        return None
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
    columns = spark.table(full).columns
    return {
        "columns": columns,
        "provider": (info.get("Provider") or "").strip(),
        "location": (info.get("Location") or "").strip(),
    }


def same_location(a: str, b: str) -> bool:
    """Whether two paths name one place: a trailing slash and the ways to write a local path do not matter."""

    def whole(path: str) -> str:
        return re.sub(r"^file:/+", "/", path).rstrip("/")

    return whole(a) == whole(b)


def target_status(existing: dict | None, columns: Sequence[str], location: str, format: str = "csv") -> str:
    """'new', 'columns_differ', 'format_differs', 'location_differs' or 'ok'."""
    if existing is None:
        return "new"
    if [c.lower() for c in existing["columns"]] != [c.lower() for c in columns]:
        return "columns_differ"
    if existing["provider"].lower() != format.lower():
        return "format_differs"
    if not same_location(existing["location"], location):
        return "location_differs"
    return "ok"
