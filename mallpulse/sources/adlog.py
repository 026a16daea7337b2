"""The ad-click topic: records, parsed clicks, rejects and the line encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.adlog import encode_line, is_valid_line, line_fields, parsed_columns
from .tables import table_path

RECORD_KEY = ["topic_partition", "log_offset"]


def read_records_stream(spark: SparkSession, source: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as a stream from Parquet files below ``source``.

    ``source`` is a folder or a glob.  Each file is one delivery from the
    topic; a broker source yields the same four columns.
    """
    reader = spark.readStream.schema(schemas.ADS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_stream_source(data_dir: str, name: str = "ads_log") -> str:
    """A glob that streams exactly one table file of a data folder."""
    path = table_path(data_dir, name)
    head, _, tail = path.rpartition(".")
    return f"{head}[.]{tail}"


def read_kafka_records(spark: SparkSession, brokers: str, topic: str = "ads_log",
                       starting_offsets: str = "latest",
                       max_offsets_per_trigger: int | None = 5_000_000) -> DataFrame:
    """Topic records from Kafka as (value, topic_partition, log_offset, ingest_time).

    ``max_offsets_per_trigger`` bounds a micro-batch, and with it the rows a
    stateful operator sees for one key at a time.  Needs the Kafka
    connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ingest_time"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic_partition, log_offset) of a bounded set of records.

    Redeliveries are exact copies of the whole record, so de-duplicating on
    all four columns keeps one row per position.  Grouping on the columns
    themselves plans as a hash aggregate combined map-side, where keeping
    the first row per key would need a sort of the whole log.
    """
    return records.select("value", "topic_partition", "log_offset", "ingest_time").distinct()


def distinct_stream_records(records: DataFrame) -> DataFrame:
    """One row per (topic_partition, log_offset) of a stream, across micro-batches.

    The first delivery is kept; the keys seen are held in the state store.
    """
    return records.dropDuplicates(RECORD_KEY)


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``_fields``, the record's line split into fields."""
    return records.withColumn("_fields", line_fields(F.col("value")))


def parse_clicks(records: DataFrame) -> DataFrame:
    """Typed clicks of the valid records, in the :data:`schemas.AD_CLICK` layout."""
    f = F.col("_fields")
    return (with_fields(records)
            .where(is_valid_line(f))
            .select("topic_partition", "log_offset", "ingest_time", *parsed_columns(f)))


def rejects(records: DataFrame) -> DataFrame:
    """Records that do not parse, with their raw value."""
    return (with_fields(records)
            .where(~is_valid_line(F.col("_fields")))
            .select("topic_partition", "log_offset", "value"))


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks back as topic lines, one ``line`` per click."""
    return clicks.select(encode_line(F.col("ts"), F.col("area"), F.col("city"),
                                     F.col("user_id"), F.col("ad_id")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Publish lines as a new text folder, one line per click; an existing path is an error."""
    lines.select("line").write.mode("errorifexists").text(path)


def publish_kafka(lines: DataFrame, brokers: str, topic: str = "ads_log") -> None:
    """Publish lines as unkeyed Kafka messages (needs the Kafka connector)."""
    (lines.select(F.col("line").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("topic", topic)
     .save())
