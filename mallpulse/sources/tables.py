"""Shop tables: reading by name, binding to the declared schema, saving to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    """Where a table's Parquet data lives below a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder, bound by name to its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = schemas.TABLES.get(name)
    return conform(df, schema) if schema is not None else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project and cast the columns of ``schema``, matched by name.

    Columns the schema does not name are dropped; a missing one is an error.
    """
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def replace_table(df: DataFrame, table: str, path: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Drop ``table`` if it exists, save ``df`` under that name and return the new table.

    ``path`` makes it an external table at that location.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.format("parquet").mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return spark.table(table)


def append_by_position(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append to a catalog table by column position, creating it on first use.

    One Spark write job; its files become visible together at job commit.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.write.insertInto(table)
    else:
        writer = df.write.format("parquet").mode("append")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
