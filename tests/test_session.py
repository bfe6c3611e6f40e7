"""Settings that fit a given session to the size of unpacked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.session import SIZE_SETTINGS, prepare


def plain_session(spark):
    """A session that states nothing about sizes."""
    session = spark.newSession()
    for key in SIZE_SETTINGS:
        session.conf.unset(key)
    return session


def test_well_packed_lines_are_not_sent_through_the_driver(spark, tmp_path):
    # 4 MB as a file, but far more as rows.
    spark.range(1_000_000).withColumn("Country", F.lit("United Kingdom" * 4)).write.parquet(f"{tmp_path}/lines")
    session = plain_session(spark)
    prepare(session)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines = session.read.parquet(f"{tmp_path}/lines")
    plan = session._jvm.PythonSQLUtils.explainString(lines.alias("a").join(lines.alias("b"), "id")._jdf.queryExecution(), "simple")
    assert "Broadcast" not in plan


def test_one_task_takes_a_part_of_many_files(spark, tmp_path):
    spark.range(0, 1_000_000, 1, 16).write.parquet(f"{tmp_path}/lines")
    session = plain_session(spark)
    # Few cores, for which Spark would join the files into few parts.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    prepare(session)
    assert session.read.parquet(f"{tmp_path}/lines").rdd.getNumPartitions() >= 4


def test_stated_sizes_stay(spark):
    session = plain_session(spark)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    prepare(session)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
