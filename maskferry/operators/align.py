"""Global row numbering, pairing two tables by rank, and previews.

``number_rows`` numbers all rows 1..n in a global order without pulling the
table into one partition (what ``row_number()`` over an unpartitioned window
does). The rows are range-partitioned on the sort keys plus a unique
tie-breaker -- so even a key shared by a third of all rows is spread over
many partitions -- and sorted within partitions. Each row then gets its
position inside its partition; the per-partition row counts (one small row
per partition) are summed into offsets, broadcast and added.

Both the count and the numbering must see the very same partitions, so the
range-partitioned, sorted rows are pinned with a reliable ``checkpoint()``
in the session's shared checkpoint folder. That also cuts the lineage: a
lost executor re-reads the pinned rows instead of re-sampling the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskferry.operators.columns import quote_name, unused_name
from maskferry.session import shared_dir

_LOCAL_BITS = 33


def _cols(order_by: Sequence[Column | str] | Column | str) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(quote_name(c)) if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str] | Column | str,
    name: str = "rn",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus a bigint column ``name``: 1-based position in ascending ``order_by``.

    NULLs sort first (Spark's ascending default; pass ``col.asc_nulls_last()``
    to change it). Rows equal on every key take consecutive numbers in an
    unspecified order. The result does not depend on how ``df`` is partitioned.
    """
    keys = _cols(order_by)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = unused_name(df, "tie")
    pos = unused_name(df, "pos")
    part = unused_name(df, "part")
    offset = unused_name(df, "offset")
    shared_dir(df.sparkSession)
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n, *keys, F.col(tie))
        .sortWithinPartitions(*keys, F.col(tie))
        .withColumn(pos, F.monotonically_increasing_id())
        .withColumn(part, F.shiftright(F.col(pos), _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        part,
        (F.sum("n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias(offset),
    ).fillna(0, subset=[offset])
    local = F.col(pos).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = ranged.join(F.broadcast(offsets), part, "inner").withColumn(
        name, (F.col(offset) + local + F.lit(1)).cast("bigint")
    )
    return numbered.select(*[F.col(quote_name(c)) for c in df.columns], F.col(name))


def zip_by_rank(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column | str] | Column | str,
    right_order: Sequence[Column | str] | Column | str,
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``; the shorter side is NULL-padded.

    One output row per rank up to the larger row count; the rank is not output.
    """
    rank = unused_name(left.columns + right.columns, "rank")
    lrank = number_rows(left, left_order, rank)
    rrank = number_rows(right, right_order, rank)
    return lrank.join(rrank, rank, "full_outer").select(
        *[lrank[quote_name(c)] for c in left.columns], *[rrank[quote_name(c)] for c in right.columns]
    )


def row_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys whose rows are not the same in both tables: how many are ``missing`` from the target, how many ``surplus``.

    Whole rows are compared, repeats counted and NULL equal to NULL. They meet
    as digests, combined before the shuffle, so long texts stay in place.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(quote_name(c)) for c in source.columns])), 256).alias("digest")

    def counted(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.col(quote_name(key)).alias(key), digest, F.lit(sign).alias("n"))

    rows = counted(source, 1).union(counted(target, -1)).groupBy(key, "digest").agg(F.sum("n").alias("n")).where("n <> 0")
    return rows.groupBy(key).agg(F.sum(F.greatest("n", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("surplus"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | Column | str | None = None) -> DataFrame:
    """The first ``n`` rows (by ``order_by`` if given: a top-n, not a full sort)."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*_cols(order_by)).limit(n)
