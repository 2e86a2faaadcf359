"""Replacing sensitive columns in place: by a protection service, or by AES inside Spark.

Both keep every row with its own values: there is no split of the table into
plain and sensitive halves and no re-join, so nothing can be paired with the
wrong row, and the plan stays one scan with no shuffle.

``protect_remote`` calls the service from the executors through an iterator
pandas UDF: each Arrow batch is cut into requests of at most ``batch_rows``
records, values go out as text, and every reply is checked (record count,
column names, keys) before its values are used. A bad reply or a transport
failure fails the task and so the job; since the write commits only on
success, no plaintext and no partial output is left behind. Spark retries
tasks, so the service sees each batch at least once. The call is marked
nondeterministic so the optimizer evaluates it exactly once per row; filter
rows *before* protecting them so the filter reaches the source scan.

``protect_local`` encrypts inside the JVM with ``aes_encrypt`` (AES-256-GCM,
random 12-byte nonce, ``context|column`` as additional data). The key is
handed over as a scalar subquery over a one-row relation, so it never shows
up as a literal in plan text, logs or errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskferry.functions.service import ServiceContext, call_service
from maskferry.functions.text import text_of
from maskferry.operators.columns import quote_name, resolve_columns, unused_name

MAX_BATCH_ROWS = 1000
LONG_VALUE = 256


def _chunks(rows: list, batch_rows: int, batch_chars: int | None) -> Iterator[list]:
    """Consecutive runs of ``rows`` with at most ``batch_rows`` rows and about ``batch_chars`` characters."""
    if batch_chars is None:
        for start in range(0, len(rows), batch_rows):
            yield rows[start : start + batch_rows]
        return
    chunk: list = []
    size = 0
    for row in rows:
        width = sum(len(v) for v in row if v is not None)
        if chunk and (len(chunk) >= batch_rows or size + width > batch_chars):
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += width
    if chunk:
        yield chunk


def protect_distinct(
    columns: Sequence[list], known: Sequence[dict[str, str]], room: int, send: Callable[[list], list]
) -> list[list[str | None]]:
    """The protected values of ``columns``; only values missing from ``known`` are sent, each once.

    ``known`` holds one dictionary per column and keeps its ``room`` values
    used last. New values of all columns share records, so a request is as
    full as one of whole rows. Texts over ``LONG_VALUE`` characters are
    forgotten after their batch: they seldom repeat and would fill the memory.
    """
    used = [[v for v in dict.fromkeys(column) if v is not None] for column in columns]
    new = [[v for v in values if v not in seen] for values, seen in zip(used, known)]
    tokens = list(zip(*send(list(zip_longest(*new))))) or [()] * len(columns)
    out = []
    for column, values, missing, found, seen in zip(columns, used, new, tokens, known):
        now = dict(zip(missing, found))
        now = {v: now[v] if v in now else seen.pop(v) for v in values}
        out.append([None if v is None else now[v] for v in column])
        seen.update((v, token) for v, token in now.items() if len(v) <= LONG_VALUE)
        for v in list(islice(seen, max(0, len(seen) - room))):
            del seen[v]
    return out


def _service_udf(
    names: Sequence[str],
    context: ServiceContext,
    transport: Callable[[str], str],
    batch_rows: int,
    batch_chars: int | None = None,
    remember: int = 0,
):
    keys = [str(i) for i in range(len(names))]
    schema = T.StructType([T.StructField(k, T.StringType(), True) for k in keys])
    names = list(names)

    def send(rows: list) -> list[list[str | None]]:
        result: list[list[str | None]] = []
        for chunk in _chunks(rows, batch_rows, batch_chars):
            result.extend(call_service(transport, names, context, chunk))
        return result

    def protect_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: list[dict[str, str]] = [{} for _ in keys]
        for pdf in batches:
            columns = [pdf[k].tolist() for k in keys]
            if remember:
                result = protect_distinct(columns, known, remember, send)
            else:
                result = list(zip(*send(list(zip(*columns))))) or [()] * len(keys)
            yield pd.DataFrame({k: pd.Series(values, dtype=object) for k, values in zip(keys, result)}, columns=keys)

    # Nondeterministic on purpose: a filter on a protected column (including
    # the not-null filters Spark infers for join keys) must not be pushed
    # below the call, which would evaluate it -- and call the service -- twice.
    return F.pandas_udf(protect_batches, schema).asNondeterministic()


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt round-robin to ``partitions`` tasks; as it is, without a shuffle, if none are given.

    For a source read as very few splits (one small file, one JDBC range),
    where service calls or encryption would leave most executors idle. It
    moves unprotected values through shuffle files, so it is off by default.
    """
    return df if partitions is None or df.isStreaming else df.repartition(partitions)


def protect_remote(
    df: DataFrame,
    columns: str | Sequence[str],
    context: ServiceContext,
    transport: Callable[[str], str],
    batch_rows: int = MAX_BATCH_ROWS,
    batch_chars: int | None = None,
    remember: int = 0,
) -> DataFrame:
    """Replace the listed columns of ``df`` in place with the service's tokens (strings).

    NULL values are not sent and stay NULL; ``''`` is sent. Other columns keep
    their values and types, and the column order is unchanged. A request
    carries at most ``batch_rows`` records and, if ``batch_chars`` is set,
    about that many characters of values (a single larger record still goes
    alone), for services that limit request size.

    ``remember`` is for services that give equal values of a column equal
    tokens: each task then keeps up to that many values per column with their
    tokens and sends a value again only after it was forgotten. Leave it at 0
    for services with random tokens, where equal tokens would show equal values.
    """
    if not 1 <= batch_rows <= MAX_BATCH_ROWS:
        raise ValueError(f"batch_rows must be between 1 and {MAX_BATCH_ROWS}")
    names = resolve_columns(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    packed = F.struct(*[text_of(F.col(quote_name(n)), types[n]).alias(str(i)) for i, n in enumerate(names)])
    tmp = unused_name(df, "protected")
    udf = _service_udf(names, context, transport, batch_rows, batch_chars, remember)
    out = df.withColumn(tmp, udf(packed))
    position = {n: i for i, n in enumerate(names)}
    return out.select(
        *[
            F.col(tmp).getField(str(position[c])).alias(c) if c in position else F.col(quote_name(c))
            for c in df.columns
        ]
    )


def key_column(spark: SparkSession, key: bytes) -> Column:
    """The AES key as a scalar subquery, so plans show no key literal."""
    if len(key) != 32:
        raise ValueError("the AES key must have 32 bytes")
    holder = spark.createDataFrame([(bytearray(key),)], T.StructType([T.StructField("k", T.BinaryType(), False)]))
    return holder.scalar()


def protect_local(
    df: DataFrame,
    columns: str | Sequence[str],
    key: bytes,
    context: str,
) -> DataFrame:
    """Encrypt the listed columns in place with AES-GCM; each becomes hex text.

    A non-NULL value ``v`` becomes hex(nonce || ciphertext || tag) of the UTF-8
    text of ``v``, with ``context|column`` as additional authenticated data, so
    it is ``2 * (28 + bytes)`` characters long and decrypts only under the same
    key, context and column. NULL stays NULL. The nonce is random, so equal
    values give different cells.
    """
    names = resolve_columns(df, columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    k = key_column(df.sparkSession, key)
    chosen = set(names)

    def enc(name: str) -> Column:
        plain = text_of(F.col(quote_name(name)), types[name]).cast("binary")
        aad = F.lit(f"{context}|{name}").cast("binary")
        return F.lower(F.hex(F.aes_encrypt(plain, k, F.lit("GCM"), F.lit("DEFAULT"), F.lit("").cast("binary"), aad)))

    return df.select(*[enc(c).alias(c) if c in chosen else F.col(quote_name(c)) for c in df.columns])


def decrypt_local(df: DataFrame, columns: Sequence[str], key: bytes, context: str) -> DataFrame:
    """Inverse of ``protect_local`` for the listed columns (text results)."""
    k = key_column(df.sparkSession, key)
    chosen = set(columns)

    def dec(name: str) -> Column:
        aad = F.lit(f"{context}|{name}").cast("binary")
        return F.aes_decrypt(F.unhex(F.col(quote_name(name))), k, F.lit("GCM"), F.lit("DEFAULT"), aad).cast("string")

    return df.select(*[dec(c).alias(c) if c in chosen else F.col(quote_name(c)) for c in df.columns])


def rotate_local(df: DataFrame, columns: Sequence[str], old_key: bytes, new_key: bytes, context: str) -> DataFrame:
    """The listed cells, written by ``protect_local`` under ``old_key``, encrypted under ``new_key`` instead.

    Plain values exist only inside the expression that encrypts them again. A
    cell that does not decrypt fails the job.
    """
    old, new, chosen = key_column(df.sparkSession, old_key), key_column(df.sparkSession, new_key), set(columns)

    def again(name: str) -> Column:
        aad = F.lit(f"{context}|{name}").cast("binary")
        plain = F.aes_decrypt(F.to_binary(F.col(quote_name(name)), F.lit("hex")), old, F.lit("GCM"), F.lit("DEFAULT"), aad)
        return F.lower(F.hex(F.aes_encrypt(plain, new, F.lit("GCM"), F.lit("DEFAULT"), F.lit("").cast("binary"), aad)))

    return df.select(*[again(c).alias(c) if c in chosen else F.col(quote_name(c)) for c in df.columns])


def check_local_target(
    source: DataFrame, target: DataFrame, key_column_name: str, columns: str | Sequence[str], key: bytes, context: str
) -> DataFrame:
    """Per protected column: whether a written target still gives back its source's values.

    ``source_cells`` and ``target_cells`` count non-NULL cells, ``unreadable``
    target cells that do not decrypt under ``key`` (another key, damage, a
    cell moved from another column), and ``wrong`` those that decrypt to a
    text which no source row with the same id has in that column.
    """
    names = resolve_columns(source, columns)
    types = {f.name: f.dataType for f in source.schema.fields}
    k = key_column(source.sparkSession, key)

    def opened(name: str) -> Column:
        aad = F.lit(f"{context}|{name}").cast("binary")
        cell = F.call_function("try_to_binary", F.col(quote_name(name)), F.lit("hex"))
        return F.call_function("try_aes_decrypt", cell, k, F.lit("GCM"), F.lit("DEFAULT"), aad)

    def digests(df: DataFrame, value, in_source: bool) -> DataFrame:
        # Values meet by digest, so no plain text is shuffled; it only has to tell apart the values of one id.
        cells = [(F.col(quote_name(n)).isNotNull(), F.substring(F.unhex(F.sha2(value(n), 256)), 1, 8)) for n in names]
        flat = [c for i, (there, digest) in enumerate(cells) for c in (there.alias(f"there{i}"), digest.alias(f"digest{i}"))]
        return df.select(F.col(quote_name(key_column_name)).cast("string").alias("id"), F.lit(in_source).alias("in_source"), *flat)

    # Whole rows are shuffled, once; all cells of an id are then in one task, which takes them apart.
    rows = digests(source, lambda n: text_of(F.col(quote_name(n)), types[n]).cast("binary"), True).union(digests(target, opened, False)).repartition("id")
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"there{i}").alias("there"), F.col(f"digest{i}").alias("digest")) for i, n in enumerate(names)])
    both = rows.select("id", "in_source", F.inline(cells)).where("there").groupBy("id", "column_name", "digest").agg(
        F.count_if("in_source").alias("s"), F.count_if(~F.col("in_source")).alias("t")
    )
    unreadable, wrong = F.col("digest").isNull(), F.col("digest").isNotNull() & (F.col("s") == 0)
    found = both.groupBy("column_name").agg(
        F.sum("s").alias("source_cells"), F.sum("t").alias("target_cells"),
        F.sum(F.when(unreadable, F.col("t")).otherwise(0)).alias("unreadable"), F.sum(F.when(wrong, F.col("t")).otherwise(0)).alias("wrong"),
    )
    every = source.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return every.join(found, "column_name", "left").fillna(0)
