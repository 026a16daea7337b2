"""Running daily totals with an opt-in event-time watermark.

The watermark of rule batch b is the largest click time among valid clicks
of batches before b, minus a delay.  An admitted click whose UTC day has
ended at or before its batch's watermark no longer updates the totals: the
day is closed and its totals are final.  Bans still count such clicks.

The watermark is a property of rule batches, which a micro-batch may hold
many of, so it is computed here from per-batch maxima rather than taken
from the engine's per-micro-batch watermark.  The clock (the newest rule
batch and the largest click time so far) is part of the edition's state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import MS_PER_DAY, floor_div_long
from ..operators.adclicks import TOTAL_KEY, click_totals
from ..sources.editions import Edition, day_of, read_store
from .realtime import TOTALS, days_before, add_counts

WATERMARKED = replace(TOTALS, name="watermarked_totals")


def batch_watermarks(per_batch_max: DataFrame, delay_ms: int) -> DataFrame:
    """(batch, watermark) from (batch, max_ts): the running max of earlier batches minus delay.

    One row per rule batch, so the ordered window holds a few rows per
    second of event time, not per click.
    """
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch_max.select("batch", F.try_subtract(F.max("max_ts").over(w), F.lit(delay_ms)).alias("watermark"))


def keep_open_days(admitted: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Admitted clicks whose day is still open at their batch's watermark.

    A day is over once the watermark has reached a later one.  Days are compared
    by number, so no time is too far off.
    """
    joined = admitted.join(watermarks, "batch", "left")
    return joined.where(F.col("watermark").isNull() | 
                        (floor_div_long(F.col("ts"), MS_PER_DAY) >= floor_div_long(F.col("watermark"), MS_PER_DAY)))


def watermarked_totals(gated: DataFrame, delay_ms: int = 2 * 3600 * 1000) -> DataFrame:
    """Batch form over a bounded set of gated clicks (all valid, flagged ``admitted``)."""
    per_batch = gated.groupBy("batch").agg(F.max("ts").alias("max_ts"))
    kept = keep_open_days(gated.where(F.col("admitted")), batch_watermarks(per_batch, delay_ms))
    return kept.groupBy(*TOTAL_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def publish_watermarked(delay_ms: int = 2 * 3600 * 1000) -> Callable[[DataFrame, Edition], None]:
    """A publisher for the stream job that keeps watermarked totals and archives closed days."""
    def publish(clicks: DataFrame, edition: Edition) -> None:
        # Earlier micro-batches enter as the newest of their rule batches, with the
        # largest click time so far.  Batches are decided in order, so it comes first.
        prior = edition.spark.createDataFrame([edition.state["clock"]] if "clock" in edition.state else [], "batch bigint, max_ts bigint")
        per_batch = prior.unionByName(clicks.groupBy("batch").agg(F.max("ts").alias("max_ts")))
        edition.state["clock"] = list(per_batch.agg(F.max("batch"), F.max("max_ts")).first())
        kept = keep_open_days(clicks.where("admitted"), batch_watermarks(per_batch, delay_ms))
        slots = edition.touched(kept, WATERMARKED)["watermarked_totals"]
        edition.reopen(map(day_of, slots))
        add_counts(click_totals(kept), WATERMARKED, edition, slots)
        edition.archive([WATERMARKED], days_before(edition.state["clock"][1] - delay_ms))
    return publish


def final_watermarked_totals(spark: SparkSession, root: str) -> DataFrame:
    """The newest published watermarked total of every key."""
    return read_store(spark, root, WATERMARKED)
