"""Appending each batch of a stream to a folder exactly once, whatever stops halfway.

A batch is written under a name that readers skip and then given its place
by renaming one folder, which is a single step on HDFS and on local disks.
A batch run again after a stop finds its place taken and writes nothing.
What an attempt that never got its place left behind is not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from maskferry.session import join_path


def _place(spark: SparkSession, path: str) -> tuple:
    """A path as Hadoop has it, and its file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    place, files = _place(spark, path)
    return files.exists(place)


def append_once(spark: SparkSession, path: str, batch: str, write: Callable[[str], None]) -> bool:
    """Let ``write`` fill a new folder and make it the part ``batch`` of ``path``; False if that part is there already."""
    (place, files), attempt = _place(spark, join_path(path, batch)), join_path(path, f"_attempt-{uuid.uuid4().hex[:12]}")
    if files.exists(place):
        return False
    write(attempt)
    if not files.rename(_place(spark, attempt)[0], place):
        raise OSError(f"{attempt} could not be given its place {place}")
    return True


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, str], None]) -> None:
    """Hand over all that has arrived, batch by batch, each with a name that stays the same when it is run again."""
    series = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]  # batches of another checkpoint are others
    failed: list[Exception] = []

    def one(batch: DataFrame, number: int) -> None:
        try:
            handle(batch, f"batch-{series}-{number:09d}")
        except Exception as error:
            failed.append(error)
            raise

    query = stream.writeStream.foreachBatch(one).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception:
        if failed:
            raise failed[0]
        raise
