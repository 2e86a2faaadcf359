"""Service messages as tables: positional records and batched requests.

These build, as DataFrames, exactly the JSON the service client sends, for
storing, replaying or auditing messages. (``protect_remote`` builds the same
JSON inside its tasks without a shuffle; ``build_requests`` groups rows into
batches and so costs one shuffle on the batch key.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskferry.functions.service import ServiceContext
from maskferry.functions.text import text_of
from maskferry.operators.columns import quote_name, resolve_columns


def record_struct(df: DataFrame, names: Sequence[str]) -> Column:
    """A struct of the columns' text forms with fields named '0', '1', ... (list order)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[text_of(F.col(quote_name(n)), types[n]).alias(str(i)) for i, n in enumerate(names)])


def encode_records(df: DataFrame, columns: str | Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``record``: the row's positional JSON record (NULL values left out)."""
    names = resolve_columns(df, columns)
    return df.select(*[F.col(quote_name(c)) for c in keep], F.to_json(record_struct(df, names)).alias("record"))


def build_requests(
    df: DataFrame,
    columns: str | Sequence[str],
    context: ServiceContext,
    batch: Column,
    order_by: Sequence[Column],
) -> DataFrame:
    """One request per ``batch`` value: ``batch``, ``n_records`` and the request JSON.

    Records are ordered by ``order_by`` and then by the record's own values
    (NULL first, code-point order), so the message is the same however the
    rows were partitioned.
    """
    names = resolve_columns(df, columns)
    rec = record_struct(df, names)
    keyed = df.select(
        batch.alias("batch"),
        F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order_by)], rec.alias("r")).alias("item"),
    )
    descriptors = F.array(
        *[F.struct(F.lit(n).alias("name"), F.lit(context.table).alias("tablename")) for n in names]
    )
    grouped = keyed.groupBy("batch").agg(
        F.count(F.lit(1)).cast("int").alias("n_records"),
        F.array_sort(F.collect_list("item")).alias("items"),
    )
    request = F.to_json(
        F.struct(
            F.transform("items", lambda x: x.getField("r")).alias("RECORDS"),
            descriptors.alias("COLUMNS"),
            F.lit(context.aid).alias("aid"),
            F.lit(context.tid).alias("tid"),
        )
    )
    return grouped.select("batch", "n_records", request.alias("request"))
