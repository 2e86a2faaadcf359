"""Migrations as restartable Structured Streaming queries.

Progress lives in a checkpoint folder, and every micro-batch lands exactly
once: through the commit log of Spark's file sink (``stream_migrate``; its
target is read through that log, so it must not also receive plain batch
appends), or by giving a finished batch its place in one step (see
``sinks.batches``). A query stopped or killed at any point restarts from its
checkpoint and re-runs at most the unfinished batch.

Each run here uses ``availableNow``: it processes what has arrived, in
arrival order, and stops -- the shape of a scheduled incremental job. The
same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskferry.functions.names import resolve
from maskferry.operators import service_log
from maskferry.operators.columns import plain_then_sensitive
from maskferry.plans.exports import export_output_columns, parse_exports, protect_exports
from maskferry.plans.pipelines import check_target, protected_output, Protector, Target
from maskferry.session import join_path
from maskferry.sinks.batches import append_once, folder_exists, run_batches
from maskferry.sinks.text_table import (
    CSV_WRITE_OPTIONS,
    append_csv,
    describe_table,
    read_csv_folder,
    register_external_table,
)
from maskferry.sources.csv_files import read_lines
from maskferry.sources.csv_lines import EXPORT_COLUMNS


# Files that a batch takes at most, where their paths pass through the driver.
FILES = 1000


def _pace(files_per_batch: int | None) -> dict[str, int]:
    """Reader options for at most so many files per micro-batch; all that are there, if None."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_migrate(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
    checkpoint: str,
    files_per_batch: int | None = None,
    register: bool = True,
) -> DataFrame:
    """Protect and append parquet extracts arriving under ``source`` (a folder or glob).

    Files are taken oldest first, at most ``files_per_batch`` per micro-batch
    if that is given. An existing target table that differs from what the
    stream would create raises before anything is written. The
    external table is registered once, on the first run. Returns the target
    as read back.
    """
    names = resolve(sensitive, schema.fieldNames())
    order = plain_then_sensitive(spark.createDataFrame([], schema), names)
    if register:
        check_target(spark, target, order)
    stream = spark.readStream.schema(schema).options(**_pace(files_per_batch)).parquet(source)
    out = protected_output(stream, names, protect)
    query = (
        out.writeStream.format("csv")
        .options(**CSV_WRITE_OPTIONS)
        .option("checkpointLocation", join_path(checkpoint, "migrate"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target.path)
    )
    _run(query)
    if register:
        if describe_table(spark, target.name) is None:
            register_external_table(spark, target.name, target.path, order)
        else:
            spark.catalog.refreshTable(target.name)
        return spark.table(target.name)
    return read_csv_folder(spark, target.path, order)


def stream_ingest_exports(
    spark: SparkSession,
    landing: str,
    sensitive: str | Sequence[str],
    protect: Protector,
    target: Target,
    checkpoint: str,
    files_per_batch: int | None = FILES,
) -> DataFrame:
    """Protect and append each new CSV export file under ``landing`` exactly once.

    The stream only finds new files, at most ``files_per_batch`` at a time.
    Their lines are then parsed like any other exports (see
    ``sources.csv_lines``), a huge file by many tasks, and each batch gets
    its place in ``target.path`` as a whole; the places of bad records go to
    ``<target.path>_quarantine``. ``file_name`` is the file's path below
    ``landing``. Returns the target folder as read back.
    """
    names = resolve(sensitive, EXPORT_COLUMNS)
    root = re.sub("^[a-z]+:/*", "", landing.rstrip("/")) + "/"
    # Only the paths are selected, so the files' content is not read here.
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .options(**_pace(files_per_batch))
        .load(landing)
        .select("path")
    )

    def ingest(batch: DataFrame, name: str) -> None:
        if not (paths := [r.path for r in batch.collect()]):
            return
        below = F.substring_index(F.col("file_name"), root.lstrip("/"), -1)
        good, bad = parse_exports(read_lines(spark, paths).withColumn("file_name", below))
        append_once(spark, target.path + "_quarantine", name, lambda path: append_csv(bad, path))
        append_once(spark, target.path, name, lambda path: append_csv(protect_exports(good, names, protect), path))

    run_batches(files, join_path(checkpoint, "files"), ingest)
    back = read_csv_folder(spark, target.path, export_output_columns(names), parts=True)
    return back.withColumn("record_line", F.col("record_line").cast("bigint"))


def stream_validate_responses(
    spark: SparkSession,
    requests: DataFrame,
    responses: str,
    schema: T.StructType,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = FILES,
) -> DataFrame:
    """Validate replies arriving as parquet files under ``responses``, each response_id once.

    A reply whose verdict is already written is dropped, however late the
    repeat comes: each batch is compared with the ids in ``output``, so the
    stream keeps no state that could grow. ``requests`` is a static lookup.
    Verdicts go to parquet under ``output``, each batch as a whole.
    """
    stream = spark.readStream.schema(schema).options(**_pace(files_per_batch)).parquet(responses)
    verdicts = T.StructType([T.StructField(c, T.LongType()) for c in ("response_id", "request_id")] + [T.StructField("verdict", T.StringType())])

    def written() -> DataFrame:
        return spark.read.schema(verdicts).option("recursiveFileLookup", "true").parquet(output)

    def validate(batch: DataFrame, name: str) -> None:
        found = service_log.validate_responses(requests, batch)
        if folder_exists(spark, output):
            found = found.join(written().select("response_id"), "response_id", "left_anti")
        append_once(spark, output, name, lambda path: found.write.parquet(path))

    run_batches(stream, join_path(checkpoint, "replies"), validate)
    return written()
