"""Reading CSV files with a header row, every column as text.

Spark's CSV parser splits the fields (RFC 4180 quoting), so no value shifts
into the next column. Columns are never type-inferred: a text route keeps
every value exactly as written. An unquoted empty field reads as NULL and a
quoted ``""`` as the empty string.

Files of any size are read by many tasks. A first pass over the lines finds
each file's header and whether any record of it spans lines. If none does,
Spark's reader may split the file at any line. The records of other files
are put together from their lines first, also by many tasks
(``csv_lines.assemble_records``), and then parsed; that costs a shuffle of
those files and one more narrow pass.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskferry.functions.names import resolve
from maskferry.operators.columns import quote_name
from maskferry.sinks.text_table import NULL_MARKER
from maskferry.sources.csv_lines import assemble_records, ends_inside, strip_cr

CSV_FILE_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line of the files under ``path`` (or several paths): file_name (its full path), line_no from 1, line (without its line feed).

    Large files are read in several splits. A line's number is its place in
    its split plus the lines of the splits before, counted in a first, narrow
    pass; the text itself is not shuffled.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), place.alias("place"), F.col("value").alias("line")
    )
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    splits = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(splits, ["file_name", "split"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def csv_layouts(spark: SparkSession, path: str, sep: str = ",") -> list[tuple[tuple[str, ...], bool, list[str]]]:
    """The files under ``path`` by their layout: column names, whether records span lines, and the files' paths.

    Names are as written, without padding and byte-order mark. One pass over
    the lines, combined per file before anything is shuffled.
    """
    at = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    # A carriage return within a line would end the line for a reader that splits files.
    spans = (F.col("value").contains('"') & F.col("value").rlike(ends_inside(sep))) | F.col("value").rlike(r"\r(?!\z)")
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), "value", at.alias("at"), spans.alias("spans"))
    files = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"), F.max("spans").alias("spans"))
    layouts = files.groupBy("header", "spans").agg(F.array_sort(F.collect_list("file")).alias("files"))
    found = []
    for row in sorted(layouts.collect(), key=lambda r: r.files):
        names = next(csv.reader([row.header.lstrip("\ufeff").removesuffix("\r")], delimiter=sep), [])
        found.append((tuple(n.strip() for n in names), row.spans, [unquote(f) for f in row.files]))
    return found


def _spanning_records(spark: SparkSession, files: list[str], schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """The rows of ``files`` whose records may span lines. A quote that never closes fails the job."""
    records = assemble_records(read_lines(spark, files), unclosed_text=False, sep=options.get("sep", ","))
    blank = (F.col("n_lines") == 1) & F.coalesce(F.trim(strip_cr(F.col("raw"))) == "", F.lit(False))
    unclosed = F.raise_error(F.concat(F.lit("a quote never closes in "), "file_name", F.lit(", line "), F.col("first_line").cast("string")))
    text = F.when(F.col("unclosed"), unclosed).otherwise(strip_cr(F.col("raw")))
    ddl = ", ".join(f"{quote_name(n)} STRING" for n in schema.names)
    parsed = F.from_csv(text, ddl, {k: v for k, v in options.items() if k not in ("header", "multiLine", "encoding")})
    return records.where((F.col("first_line") > 1) & ~blank).select(parsed.alias("row")).select("row.*")


def scan_csv(spark: SparkSession, path: str, required: Sequence[str] | str = (), **options: str) -> DataFrame:
    """Headered CSV files under ``path``, all columns strings, each file read by its own header.

    Files may name their columns in any order and case; names are those of
    the first file that has the column, and a column that a file lacks is
    NULL there. If a file lacks one of the ``required`` columns, nothing is
    read. ``options`` override the defaults above (for example ``sep``); with
    other quotes, line ends or encodings each file is read by one task.
    """
    settings = {**CSV_FILE_OPTIONS, **options}
    usual = options.keys() <= {"sep", "nullValue", "emptyValue", "mode"}
    names: dict[str, str] = {}
    frames = []
    for header, spans, files in csv_layouts(spark, path, options.get("sep", ",")):
        if len({n.lower() for n in header}) < len(header):
            raise ValueError(f"a column is named twice in the header of {files[0]}")
        if required:
            resolve(required, header)
        own = [names.setdefault(n.lower(), n) for n in header]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in own])
        if usual and spans:
            frames.append(_spanning_records(spark, files, schema, settings))
        else:
            frames.append(spark.read.schema(schema).options(**{**settings, **({"multiLine": "false"} if usual else {})}).csv(files))
    if not frames:
        return spark.read.options(**settings).csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_csv_columns(spark: SparkSession, path: str, columns: str | Sequence[str], **options: str) -> DataFrame:
    """Only the listed columns, found in each file's header ignoring case and padding, in list order.

    Headers are read first; a name that a file lacks raises before any row is
    read. The projection reaches the reader.
    """
    df = scan_csv(spark, path, columns, **options)
    return df.select(*[F.col("`" + n.replace("`", "``") + "`") for n in resolve(columns, df.columns)])
