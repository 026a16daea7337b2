"""Integer helpers that stay exact for negative values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def floor_div_long(col: Column, n: int) -> Column:
    """floor(col / n) for any BIGINT and a positive n, typed BIGINT."""
    return F.call_function("div", col, F.lit(n)) - (col % F.lit(n) < 0).cast("long")


def utc_day_of_millis(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds as ``yyyy-MM-dd`` text.

    Computed from whole days since the epoch, so the session time zone plays
    no part.  Values beyond the date range give NULL instead of failing.
    """
    days = floor_div_long(ms, MS_PER_DAY).try_cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")


def micro_batch_of(ts: Column, width_ms: int) -> Column:
    """The micro-batch number floor(epoch ms / width) of a TIMESTAMP column.

    Sub-millisecond digits are dropped first (``unix_millis`` floors).
    """
    return floor_div_long(F.unix_millis(ts), width_ms)
