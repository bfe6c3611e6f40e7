"""Publishing: Parquet folders, catalog tables and views, row counts.

Replacing a published folder or table is never done in place. New contents
are written completely to a new folder first; only then does the published
name switch to it (a folder rename, or a catalog location change). A job
that stops part-way leaves the previous contents published, and a rerun
writes another new folder. Earlier versions are left where they are; this
library never deletes data it did not create in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to an unpartitioned (or `partition_by`) Parquet folder, replacing its contents, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_parquet_files(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet files of a published folder; other files there (markers, logs) are ignored."""
    restore_folder(spark, folder)
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path, jvm


def restore_folder(spark: SparkSession, path: str) -> None:
    """Finish a replacement of the folder at `path` that stopped after the old contents were set aside.

    Jobs call this before they read a published folder. The new contents were
    complete by then, so they take the published name.
    """
    fs, target, jvm = _fs_and_path(spark, path.rstrip("/"))
    if fs.exists(target) or not fs.exists(target.getParent()):
        return
    beside = {f.getPath().getName(): f for f in fs.listStatus(target.getParent())}
    aside = f"{target.getName()}.replaced-"
    runs = sorted((f.getModificationTime(), name.removeprefix(aside)) for name, f in beside.items() if name.startswith(aside))
    for _, run in reversed(runs):
        staged = beside.get(f"{target.getName()}.staging-{run}")
        if staged is not None:
            if not fs.rename(staged.getPath(), target):
                raise RuntimeError(f"could not restore {path}")
            return


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Replace the folder at `path` with what `write` puts into the folder it is given.

    That is a sibling staging folder. When it is complete, the old folder is
    renamed aside (kept as `<path>.replaced-<run>`) and the staging folder
    renamed to `path`. Readers never see a partial write. After a stop between
    the two renames `restore_folder` completes the switch.
    """
    restore_folder(spark, path)
    run = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{run}"
    write(staging)
    fs, target, jvm = _fs_and_path(spark, path.rstrip("/"))
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    if fs.exists(target):
        aside = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{run}")
        if not fs.rename(target, aside):
            raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(staged, target):
        raise RuntimeError(f"could not publish {staging} as {path}")


def publish_folder(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet folder at `path` with `df` (see `replace_folder`), and read it back."""
    replace_folder(df.sparkSession, path, df.write.mode("errorifexists").parquet)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, name: str, location_root: str) -> DataFrame:
    """Replace the catalog table `name` with `df`, switching its location in one catalog step.

    The rows are written to a new folder under `location_root`; an existing
    table is then pointed at it (ALTER TABLE ... SET LOCATION), a new one is
    created there. The table never holds a partial load. If the columns have
    changed, the new table is complete under another name before the old one goes.
    """
    spark = df.sparkSession
    folder = f"{location_root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    if spark.catalog.tableExists(name):
        existing = spark.table(name).schema
        if existing == spark.read.parquet(folder).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        new = f"{name}_{uuid.uuid4().hex[:12]}"
        spark.catalog.createTable(new, path=folder, source="parquet")
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        return spark.table(name)
    spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace the catalog view `name` as a SQL query, in place of any earlier relation of that name.

    Other sessions of the catalog see the view, and each read plans the query
    anew, so it follows its source.
    """
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def row_counts(tables: Mapping[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """(name, row_count) for each table, repeats and NULL rows included."""
    rows = None
    for name, table in tables.items():
        row = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        rows = row if rows is None else rows.unionByName(row)
    return rows
