"""Relational result tables reached over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
                single_transaction: bool = True, create: bool = False) -> None:
    """Append ``df`` to ``table`` by column position.

    The frame's columns are renamed to the table's in order, so the insert binds
    by position.  The table has to exist, unless ``create`` asks for a new one.  With ``single_transaction`` the
    rows go through one partition, which Spark's JDBC writer commits as one
    transaction: all rows are stored or none.  Errors propagate.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    out = df
    if not create:
        target_cols = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=props).columns
        if len(target_cols) != len(df.columns):
            raise ValueError(f"{table} has {len(target_cols)} columns, rows have {len(df.columns)}")
        out = df.toDF(*target_cols)
    if single_transaction:
        out = out.coalesce(1)
        props.setdefault("isolationLevel", "READ_COMMITTED")
    out.write.jdbc(url, table, mode="append", properties=props)


def read_rows(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a JDBC table back."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
