"""Small helpers shared by the corpus operators: reliable checkpoints, bounded samples, sums over tasks, keeping chosen rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.session import shared_dir


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there from now on.

    Used where several steps read the same computed rows. The files outlive
    any executor, so a lost machine costs a re-read and not a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` (all, if it has no more), chosen by a hash of ``key``.

    For fitting models only. The choice depends on the key alone, so it is
    the same on every run and after a retry.
    """
    rows = df.count()
    if rows <= max_rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(share < max_rows / rows)


def remainder_of_id(key: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: the fixed split into training and held-out rows."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(divisor))


def row_mark(key: Column, digest: Column) -> Column:
    """An id together with a digest of the text. Marks with null ids equal each other if their digests do."""
    return F.struct(key.alias("id"), digest.alias("digest"))


def keep_marked(docs: DataFrame, kept: DataFrame, mark: Column) -> DataFrame:
    """The rows of ``docs`` whose ``mark`` (see ``row_mark``) stands in ``kept``, a table of one column; one row for each mark.

    Null ids are kept like others, and of two texts under one id each is
    judged by itself. Both steps work on the same distribution by mark, so
    texts move once.
    """
    name = "_".join([*docs.columns, "mark"])  # longer than any column's name
    return docs.withColumn(name, mark).join(kept.toDF(name), name, "left_semi").dropDuplicates([name]).drop(name)


def slices(texts: Iterable[str | None], chars: int = 1 << 21) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists of about ``chars`` characters, so that work on a batch takes bounded memory."""
    some, size = [], 0
    for t in texts:
        some.append(t)
        size += len(t or "") + 1
        if size >= chars:
            yield some
            some, size = [], 0
    if some:
        yield some


def sum_over_tasks(df: DataFrame, size: int, array: Callable[[Iterator[pd.DataFrame]], np.ndarray], fan_in: int = 16) -> np.ndarray:
    """The sum of the arrays of ``size`` doubles that ``array`` makes of each task's rows.

    Added in a tree: no task gets more than ``fan_in`` of them, and the driver one.
    """

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"run": [TaskContext.get().partitionId()], "total": [array(batches).astype(np.float64).tobytes()]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in pdf.sort_values("run")["total"])
        return pd.DataFrame({"run": [pdf["run"].min() // fan_in], "total": [total.tobytes()]})

    tasks = (df.select(F.spark_partition_id().alias("run")).agg(F.max("run")).first()[0] or 0) + 1
    found = df.mapInPandas(own, "run int, total binary")
    while tasks > 1:
        tasks = -(-tasks // fan_in)
        found = found.groupBy(F.floor(F.col("run") / fan_in)).applyInPandas(add, "run int, total binary")
    return sum((np.frombuffer(r.total) for r in sorted(found.collect())), np.zeros(size))
