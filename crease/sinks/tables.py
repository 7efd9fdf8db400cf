"""Stored tables as plain Parquet folders.

File-system access goes through the Hadoop FileSystem of the session, so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path``, which ``df`` must not read, by ``df``
    and return it as stored.  ``partition_by`` lays it out in folders per
    value, so readers filtering on those columns skip the other folders."""
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.parquet(path)
