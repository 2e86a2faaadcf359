"""Looking at a source before migrating it: repeats, versions, column quality, value frequencies.

All of these are aggregations with map-side partial aggregation, so a value
or key held by a third of all rows is pre-combined in every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskferry.functions.text import text_of
from maskferry.operators.columns import quote_name, resolve_columns


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equals NULL, strings compared exactly)."""
    return df.dropDuplicates()


def newest_per_key(df: DataFrame, key: str, newest_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``newest_by`` (NULL is the oldest).

    A single aggregation: ``max`` over a struct of the ordering columns
    followed by the rest of the row, combined map-side, so a key with very
    many versions costs no more than one with two.
    """
    rest = [c for c in df.columns if c != key and c not in newest_by]
    packed = F.struct(*[F.col(quote_name(c)) for c in list(newest_by) + rest]).alias("v")
    best = df.groupBy(quote_name(key)).agg(F.max(packed).alias("v"))
    return best.select(*[F.col(quote_name(key)) if c == key else F.col("v").getField(c).alias(c) for c in df.columns])


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) pairs: every cell of ``columns`` as text, one row per cell."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), text_of(F.col(quote_name(c)), types[c]).alias("value"))
            for c in columns
        ]
    )
    return df.select(F.inline(cells))


def short_bytes(text: Column) -> Column:
    """Different bytes for different texts, 16 at most: a text of 16 bytes or more is replaced by a digest."""
    raw = text.cast("binary")
    return F.when(F.octet_length(raw) < 16, raw).otherwise(F.substring(F.unhex(F.sha2(raw, 256)), 1, 16))


def column_quality_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty strings, exact distinct non-NULL values, longest text.

    ``empty`` and ``max_length`` are NULL for non-string columns; lengths count
    Unicode code points. One scan: cells are counted per (column, value) with
    map-side combining, then summarised per column. Columns go by number and
    texts by at most 16 bytes (see ``short_bytes``), so that the many different
    values a task counts take little memory, and long texts are not shuffled.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = [text_of(F.col(quote_name(c)), types[c]) for c in df.columns]
    cells = F.array(*[F.struct(F.lit(i).alias("at"), short_bytes(t).alias("value"), F.length(t).alias("length")) for i, t in enumerate(texts)])
    counted = df.select(F.inline(cells)).groupBy("at", "value", "length").agg(F.count(F.lit(1)).alias("n"))
    summary = counted.groupBy("at").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("length") == 0, F.col("n")).otherwise(0)).alias("empty"),
        F.count("value").alias("distinct_values"),
        F.max("length").alias("max_length"),
    )
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    is_string = F.col("column_name").isin(strings) if strings else F.lit(False)
    # A table without rows still has columns.
    every = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "at int, column_name string")
    counts = ["rows", "nulls", "empty", "distinct_values"]
    summary = every.join(summary, "at", "left").fillna(0, counts)
    return summary.select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.when(is_string, F.col("empty")).cast("bigint").alias("empty"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.when(is_string, F.col("max_length")).cast("int").alias("max_length"),
    )


def approx_distinct_values(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per column, a HyperLogLog++ estimate of its distinct non-NULL values (one pass, no shuffle of values)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(
        *[F.approx_count_distinct(text_of(F.col(quote_name(c)), types[c]), rsd).alias(c) for c in df.columns]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(quote_name(c)).cast("double").alias("approx_distinct")) for c in df.columns]
    )
    return row.select(F.inline(pairs))


def top_frequent_values(df: DataFrame, columns: str | Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each listed column (ties by value, code-point order).

    Counts are combined map-side; the top-k per column is a window with a
    group limit, which Spark applies within each task before the shuffle.
    """
    names = resolve_columns(df, columns)
    counted = (
        _long_values(df, names)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", F.col("rows").cast("bigint"))
    )


def _code(df: DataFrame, column: str) -> Column:
    """A column's values for comparing: texts of 16 bytes or more become a digest of 16 bytes, shorter ones stay."""
    value = F.col(quote_name(column))
    return short_bytes(value) if isinstance(df.schema[column].dataType, T.StringType) else value


def singled_out(df: DataFrame, person: str, columns: Sequence[str]) -> DataFrame:
    """How far each combination of ``columns`` tells persons apart: columns, groups, smallest, singled_out.

    One row per non-empty set of the columns. A group is all rows with equal
    values in the set (NULL equals NULL); ``smallest`` is the fewest persons
    in a group, ``singled_out`` the persons with a group to themselves. A
    person's repeated rows count once per group, and rows without a person's
    id count as one person. An empty table gives no rows.

    Each person's rows are brought together first, so persons are then
    counted per group without being shuffled for every set.
    """
    who, keys = F.col(quote_name(person)), [f"_{i}" for i in range(len(columns))]
    codes = F.struct(*[_code(df, c).alias(k) for c, k in zip(columns, keys)])
    persons = df.groupBy(F.struct(who).alias("_who")).agg(F.collect_set(codes).alias("_codes"))
    sets = [chosen for n in range(1, len(keys) + 1) for chosen in combinations(range(len(keys)), n)]

    def groups_of(number: int, chosen: tuple[int, ...]) -> Column:
        """A person's groups in one set of columns, each once; columns outside of the set are NULL."""

        def group(code: Column) -> Column:
            kept = [code[k] if i in chosen else F.when(F.lit(False), code[k]) for i, k in enumerate(keys)]
            return F.struct(F.lit(number).alias("_set"), *[c.alias(k) for c, k in zip(kept, keys)])

        return F.array_distinct(F.transform("_codes", group))

    every = F.concat(*[groups_of(number, chosen) for number, chosen in enumerate(sets)])
    groups = persons.select("_who", F.inline(every)).groupBy("_set", *keys).agg(F.count("*").alias("_persons"), F.min("_who").alias("_first"))
    alone = F.when(F.col("_persons") == 1, F.col("_first"))
    found = groups.groupBy("_set").agg(F.count("*").alias("groups"), F.min("_persons").alias("smallest"), F.count_distinct(alone).alias("singled_out"))
    names = F.array(*[F.lit(",".join(columns[i] for i in chosen)) for chosen in sets])
    return found.select(names[F.col("_set")].alias("columns"), "groups", "smallest", "singled_out")
