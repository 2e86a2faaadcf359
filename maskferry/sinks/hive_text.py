"""Delimited text tables that Hive-style readers can query (LazySimpleSerDe escaping).

Format: fields separated by ``,``, one record per line; a backslash escapes
the separator, itself, and CR and LF (written as ``\\r`` and ``\\n``, so a
record never spans lines); NULL is ``\\N`` and a value that *is* ``\\N``
is written ``\\\\N``. Every value comes back as it went in.

With a Hive-enabled session the table is declared with Hive DDL
(``ROW FORMAT DELIMITED ... ESCAPED BY``) and filled with ``insertInto``.
Without one, the same bytes are written by Spark's text writer from
built-in string functions to a table of lines, and the table itself is a
view that takes the lines apart, again by built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskferry.sinks.views import create_view_over, quoted, quoted_name, stored_table

NULL_TEXT = "\\N"


def hive_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def escape_value(c: Column) -> Column:
    """One field in the escaped text form (NULL as ``\\N``)."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit(","), F.lit("\\,"))
    out = F.replace(out, F.lit("\r"), F.lit("\\r"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.coalesce(out, F.lit(NULL_TEXT))


def encode_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row in the escaped delimited form."""
    return df.select(F.concat_ws(",", *[escape_value(F.col(f"`{c}`")) for c in df.columns]).alias("value"))


# A field: neither separator nor backslash, or a backslash and what it escapes.
_FIELDS = r"regexp_extract_all(concat(value, ','), r'(?s)((?:[^,\\]++|\\.)*+),', 1)"
# Between doubled backslashes every other one begins an escape.
_TEXT = (
    r"array_join(transform(split(field, r'\\\\'), part -> "
    r"replace(replace(replace(part, r'\,', ','), r'\n', chr(10)), r'\r', chr(13))), r'\')"
)


def decoding_select(columns: Sequence[str], lines: str) -> str:
    """SQL that reads escaped ``value`` lines from the relation ``lines`` as string ``columns``."""
    width = len(columns)
    checked = f"if(size(fields) = {width}, fields, raise_error(concat('text table line has ', size(fields), ' fields, expected {width}')))"
    texts = rf"transform({checked}, field -> if(field = r'\N', NULL, {_TEXT}))"
    named = ", ".join(f"texts[{k}] AS {quoted_name(c)}" for k, c in enumerate(columns))
    return f"SELECT {named} FROM (SELECT {texts} AS texts FROM (SELECT {_FIELDS} AS fields FROM {lines}))"


def read_hive_text(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode a DataFrame of escaped ``value`` lines into string ``columns``."""
    return lines.sparkSession.sql(decoding_select(columns, "{lines}"), lines=lines)


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_hive_text_table(spark: SparkSession, table: str, path: str, columns: Sequence[str]) -> None:
    """Declare the all-string escaped text table ``db.table`` at ``path`` (before any insert)."""
    database, name = table.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)}")
    full = f"{quoted_name(database)}.{quoted_name(name)}"
    cols = ", ".join(f"{quoted_name(c)} STRING" for c in columns)
    if hive_enabled(spark):
        spark.sql(
            f"CREATE TABLE {full} ({cols}) ROW FORMAT DELIMITED FIELDS TERMINATED BY ',' ESCAPED BY '\\\\' "
            f"LINES TERMINATED BY '\\n' NULL DEFINED AS '\\\\N' STORED AS TEXTFILE LOCATION {_lit(path)} "
            "TBLPROPERTIES ('serialization.escape.crlf'='true')"
        )
    else:
        lines = f"{table}_lines"
        spark.sql(f"CREATE TABLE {quoted(lines)} (value STRING) USING text LOCATION {_lit(path)}")
        create_view_over(spark, table, lines, decoding_select(columns, quoted(lines)))


def insert_hive_text(df: DataFrame, table: str) -> None:
    """Append ``df`` (string columns in the table's order) to a table made by ``create_hive_text_table``."""
    spark = df.sparkSession
    if hive_enabled(spark):
        df.write.insertInto(table)
    else:
        encode_lines(df).write.insertInto(stored_table(spark, table))
