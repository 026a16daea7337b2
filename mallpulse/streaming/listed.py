"""Filtering the click stream against a ban list maintained elsewhere.

A stream-static join reads the list once, when the query starts, so bans
added later would go unseen.  Here the list is read again inside every
micro-batch before the anti join.  Each batch's surviving clicks are one
edition of the output, so a batch that is done again adds nothing.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.blacklist import exclude_listed
from ..sources import adlog
from ..sources.editions import Edition, read_appended

KEPT_SCHEMA = ("topic_partition int, log_offset bigint, ts bigint, area string, city string, "
               "user_id string, ad_id string, version bigint")


def start_drop_listed(records: DataFrame, read_list: Callable[[SparkSession], DataFrame],
                      out_root: str, checkpoint: str, trigger: dict | None = None):
    """Start the filter; ``read_list(spark)`` returns the current ban list."""
    trigger = trigger or {"availableNow": True}
    clicks = adlog.parse_clicks(adlog.distinct_stream_records(records))

    def filter_batch(batch: DataFrame, batch_id: int) -> None:
        edition = Edition(batch.sparkSession, out_root, 2 * batch_id)
        if not edition.done:
            kept = exclude_listed(batch, read_list(batch.sparkSession)).withColumn("version", F.lit(batch_id).cast("long"))
            edition.append("kept", kept.select(*StructType.fromDDL(KEPT_SCHEMA).names))
            edition.commit()

    return (clicks.writeStream.foreachBatch(filter_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_kept(spark: SparkSession, out_root: str) -> DataFrame:
    """The kept clicks with the number of their micro-batch, ``version``."""
    return read_appended(spark, out_root, "kept", KEPT_SCHEMA)
