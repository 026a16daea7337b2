"""Result tables: the relational targets of the reports.

Rows of one run are first staged as a file set below the shared folder,
which fixes them (and cuts their lineage), then appended to the target by
column position in one write: a catalog table by default, or a JDBC table
when a URL is given.  The staged rows are returned, so callers see exactly
what was appended.  Store errors propagate and fail the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import jdbc
from .kvstore import path_exists
from .tables import append_by_position

RESULTS_DATABASE = "mallpulse_results"


def ensure_database(spark: SparkSession, database: str = RESULTS_DATABASE) -> str:
    """Create the results database on first use; returns its folder.

    It lies in the session's warehouse, apart from intermediates, so that it
    outlives the application.
    """
    location = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return location


def ensure_known(spark: SparkSession, database: str, table: str) -> str:
    """The folder of a result table.  One that an earlier application left there is registered anew."""
    path = f"{ensure_database(spark, database)}/{table}"
    if not spark.catalog.tableExists(f"{database}.{table}") and path_exists(spark, path):
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a file set and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, f"staged-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_result(df: DataFrame, table: str, jdbc_url: str | None = None,
                  jdbc_properties: dict | None = None,
                  database: str = RESULTS_DATABASE, task_id: str | None = None) -> DataFrame:
    """Append one run's rows to ``table`` as one commit; returns the rows.

    A catalog table receives them in one write job, whose files appear
    together when the job commits.  If it already holds rows of ``task_id``, an
    earlier try of the run has stored them: they are returned and nothing is added,
    so a run that failed between two tables can be repeated.  A JDBC table receives
    rows through one partition, which the JDBC writer commits as one transaction;
    report results are top-n lists, so that partition stays small.  There, a unique
    key has to keep a repeated run out.
    """
    spark = df.sparkSession
    if jdbc_url:
        staged = stage(df, table)
        jdbc.append_rows(staged, jdbc_url, table, jdbc_properties, single_transaction=True)
        return staged
    path = ensure_known(spark, database, table)
    if task_id is not None and spark.catalog.tableExists(f"{database}.{table}"):
        stored = spark.table(f"{database}.{table}").where(F.col("task_id") == task_id)
        if not stored.isEmpty():
            return stage(stored, table)
    staged = stage(df, table)
    append_by_position(staged, f"{database}.{table}", path)
    return staged
