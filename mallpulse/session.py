"""Session construction and the shared working folder.

Jobs that cut lineage or keep streaming progress write below the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from
# runtime sizes (broadcasting only what turns out small), splits skewed
# shuffle partitions and coalesces tiny ones.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "mallpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in :data:`SCALE_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide working folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder,
    registered as its checkpoint directory.  Any other session must name one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="mallpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, below :func:`shared_root`."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_code() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Executors then need pandas and pyarrow but not this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def materialize(df, name: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where several branches of a plan start from the same costly
    intermediate (a de-duplicated log, a pre-aggregated cohort): they then
    read the written files instead of each recomputing it, and a lost
    executor costs a re-read, not a recomputation from the raw input.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
