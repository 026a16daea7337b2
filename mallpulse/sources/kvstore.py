"""Reading Parquet folders and keyed rows, and handing rows to an outside store."""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_paths(spark: SparkSession, paths: Iterable[str], schema: str) -> DataFrame:
    """The rows of some Parquet folders; no folders, no rows."""
    paths = list(paths)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_by_key(versions: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The newest version's values for every key; without ``values``, the keys."""
    if not values:
        return versions.select(*keys).distinct()
    newest = F.max_by(F.struct(*values), F.col("version")).alias("_v")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def push_partitions(rows: DataFrame, write_batch: Callable[[Iterable[Row]], None]) -> None:
    """Send rows to an external store from the executors, one call per partition.

    ``write_batch`` receives an iterator of rows; it should upsert absolute
    values so a retried task does no harm.
    """
    rows.foreachPartition(write_batch)
