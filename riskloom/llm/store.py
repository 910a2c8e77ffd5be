"""Intermediate tables: written once to shared storage, read by every later branch of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import checkpoint_root

_written: list[str] = []


def scratch(spark: SparkSession) -> str:
    """A new path below the session's ``spark.checkpoint.dir``, which all executors share; :func:`release` deletes it."""
    _written.append(f"{checkpoint_root(spark)}/riskloom-{uuid.uuid4().hex}")
    return _written[-1]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a scratch path and read back.

    The written table cuts the lineage and survives lost executors.  It stays
    until :func:`release`, since results may still read from it.
    """
    path = scratch(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Delete what this process wrote to its scratch paths; call it when their results are saved."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while _written:
        path = hadoop(_written.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
