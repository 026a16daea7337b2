"""Clicks per ad and minute, with those of the hour up to it, for live charts.

A late click changes its own minute and the hour after it, however old it is.  So a
micro-batch reads the ads that it touches, for the days in reach of its clicks, and
publishes the minutes that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import floor_div_long, utc_day_of_millis
from ..sources.editions import Edition, Store, day_of, read_store

MS_PER_MINUTE = 60_000
HOUR = 60

MINUTES = Store("ad_minutes", "day string, ad_id string, minute bigint, click_count bigint, last_hour_clicks bigint", ("day", "ad_id", "minute"), "ad_id")


def minute_day(minute: Column) -> Column:
    return utc_day_of_millis(F.try_multiply(minute, F.lit(MS_PER_MINUTE)))


def with_last_hour(minutes: DataFrame) -> DataFrame:
    """``last_hour_clicks`` for (ad_id, minute, click_count, added), and only minutes whose hour has something ``added``.

    A window holds an ad's minutes, at most 1,440 a day.
    """
    hour = Window.partitionBy("ad_id").orderBy("minute").rangeBetween(1 - HOUR, 0)
    return minutes.withColumn("last_hour_clicks", F.sum("click_count").over(hour)).withColumn("news", F.sum("added").over(hour)).where("news > 0")


def publish_trend(clicks: DataFrame, edition: Edition) -> None:
    """A publisher for the stream job."""
    added = clicks.where("admitted").groupBy("ad_id", floor_div_long(F.col("ts"), MS_PER_MINUTE).alias("minute")).agg(F.count("*").alias("added"))
    reach = [F.collect_set(MINUTES.slot(edition.shares, minute_day(F.col("minute") + shift))) for shift in (1 - HOUR, 0, HOUR - 1)]
    slots = set().union(*added.select(*reach).first())
    edition.reopen(map(day_of, slots))
    known = edition.read(MINUTES, slots).select("ad_id", "minute", "click_count", F.lit(0).cast("long").alias("added"))
    minutes = (known.unionByName(added.select("ad_id", "minute", F.col("added").alias("click_count"), "added"))
               .groupBy("ad_id", "minute").agg(F.sum("click_count").alias("click_count"), F.sum("added").alias("added")))
    edition.change(MINUTES, with_last_hour(minutes).withColumn("day", minute_day(F.col("minute"))))


def final_trend(spark: SparkSession, root: str) -> DataFrame:
    """(ad_id, minute, click_count, last_hour_clicks) as last published."""
    return read_store(spark, root, MINUTES).drop("day")
