"""Top-n, global and per group.

Per-group limits use ``row_number``/``rank`` filtered by ``<= n``, which
Spark plans as a WindowGroupLimit: each task keeps only its top rows per
group before the shuffle, so a group with many rows costs no memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, partition_by: list[str] | None = None,
          rank_col: str | None = None, keep_ties: bool = False) -> DataFrame:
    """Keep the first ``n`` rows by ``order``, over all rows or per group.

    With ``keep_ties`` rows tied with the n-th stay (``rank``: 1, 1, 3); else
    exactly the first n by the full order (``row_number``).  ``rank_col``
    names an output column holding the position.
    """
    if not partition_by and not keep_ties:
        out = df.orderBy(*order).limit(n)
        if rank_col:
            # At most n rows: numbering them needs no shuffle of the input.
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return out
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    pos = (F.rank() if keep_ties else F.row_number()).over(w)
    name = rank_col or "_pos"
    out = df.withColumn(name, pos).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)
