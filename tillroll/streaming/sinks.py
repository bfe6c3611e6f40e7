"""Keyed upsert sink for streaming aggregates.

A stateful streaming aggregate in update mode emits, per micro-batch, the full
current value of every key that changed. Writing those rows over the stored
rows of the same keys is idempotent: a micro-batch that is replayed after a
failure writes the same values again. The stored table is partitioned, and
each micro-batch rewrites only the partitions it touches (dynamic partition
overwrite), so the cost of a batch follows the batch, not the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stored_rows(spark, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has written to `path`; no rows if none arrived yet."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _complete_folder(spark, parent: str, prefix: str) -> str | None:
    """A folder in `parent` whose name starts with `prefix` and whose writing job finished."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{parent}/{prefix}*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def _delete_own(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _merged_partitions(updates: DataFrame, path: str, keys: Sequence[str], partition_column: str, schema: T.StructType) -> DataFrame | None:
    """The partitions of `path` that hold updated keys, with the updates in place of the stored rows; None without updates.

    Keys compare NULL-safely. Only these partitions are read.
    """
    spark = updates.sparkSession
    touched = [r[0] for r in updates.select(partition_column).distinct().collect()]
    if not touched:
        return None
    if not _exists(spark, path):
        return updates
    stored = spark.read.schema(schema).parquet(path).filter(F.col(partition_column).isin(touched))
    match = reduce(and_, [stored[k].eqNullSafe(updates[k]) for k in keys])
    return stored.join(updates, match, "left_anti").unionByName(updates)


def upsert_writer(
    path: str, keys: Sequence[str], partition_column: str, schema: T.StructType, checkpoint: str
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that replaces the stored rows of each batch's keys by the batch's rows.

    The merged partitions are first written completely to a folder beside the
    stream's `checkpoint`, named after the batch, and then replace the stored
    ones. A stop during the replacement may leave partitions missing; the
    stream then repeats the batch, which finds the complete merged partitions
    and puts all of them in place again.

    Rows are gathered by partition before they are written, so that a table of
    many days gets a file or a few for each day, not one from every task.
    """
    staged = f"{checkpoint.rstrip('/')}_merged"

    def replace_stored(spark, merged: str) -> None:
        rows = spark.read.schema(schema).parquet(merged)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_column).parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stopped = _complete_folder(spark, staged, f"{batch_id}-")
        if stopped:
            replace_stored(spark, stopped)
            return
        updates = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).persist()
        try:
            merged = _merged_partitions(updates, path, keys, partition_column, schema)
            if merged is not None:
                folder = f"{staged}/{batch_id}-{uuid.uuid4().hex[:12]}"
                gathered = merged.repartition(partition_column)
                gathered.write.partitionBy(partition_column).parquet(folder)
                replace_stored(spark, folder)
                _delete_own(spark, folder)
        finally:
            updates.unpersist()

    return write
