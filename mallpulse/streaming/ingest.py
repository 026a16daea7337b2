"""Continuous ingest of the ad-click topic into a day-partitioned click table.

Redelivered records are dropped by position in the state store, valid
clicks go to the click table through the exactly-once file sink, and bad
records to a quarantine table.  Both queries resume from their checkpoints
without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import adlog

CLICK_TABLE_SCHEMA = ("topic_partition int, log_offset bigint, ingest_time timestamp, ts bigint, "
                      "area string, city string, user_id string, ad_id string, day string")


def start_ingest(records: DataFrame, clicks_path: str, quarantine_path: str, checkpoint_root: str,
                 trigger: dict | None = None, dedup_horizon: str | None = None):
    """Start the click and quarantine queries; returns both handles."""
    trigger = trigger or {"availableNow": True}
    if dedup_horizon:
        distinct = (records.withWatermark("ingest_time", dedup_horizon)
                    .dropDuplicatesWithinWatermark(adlog.RECORD_KEY))
    else:
        distinct = adlog.distinct_stream_records(records)
    clicks = (adlog.parse_clicks(distinct).writeStream.format("parquet").partitionBy("day")
              .option("path", clicks_path)
              .option("checkpointLocation", f"{checkpoint_root}/clicks")
              .trigger(**trigger).start())
    bad = (adlog.distinct_stream_records(adlog.rejects(records)).writeStream.format("parquet")
           .option("path", quarantine_path)
           .option("checkpointLocation", f"{checkpoint_root}/quarantine")
           .trigger(**trigger).start())
    return clicks, bad


def read_click_table(spark: SparkSession, clicks_path: str) -> DataFrame:
    """The click table; ``day`` partitions keep their text type."""
    return spark.read.schema(CLICK_TABLE_SCHEMA).parquet(clicks_path)
