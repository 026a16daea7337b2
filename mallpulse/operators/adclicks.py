"""Ad-click aggregates: running totals, area sums, top ads and their JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.render import ads_json
from .ranking import top_n

TOTAL_KEY = ["day", "area", "city", "ad_id"]


def user_ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """(day, user_id, ad_id, click_count)."""
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def click_totals(admitted: DataFrame) -> DataFrame:
    """(day, area, city, ad_id, click_count)."""
    return admitted.groupBy(*TOTAL_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def total_changes(admitted: DataFrame) -> DataFrame:
    """Per batch, every total the batch touched, with its cumulative value.

    The window over a key holds one row per batch that touched it, however
    many clicks the key has.
    """
    per_batch = admitted.groupBy("batch", *TOTAL_KEY).agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy(*TOTAL_KEY).orderBy("batch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.select("batch", *TOTAL_KEY, F.sum("n").over(w).cast("long").alias("click_count"))


def area_ad_clicks(totals: DataFrame) -> DataFrame:
    """(day, area, ad_id, click_count): totals summed over cities."""
    return totals.groupBy("day", "area", "ad_id").agg(F.sum("click_count").cast("long").alias("click_count"))


def area_top_ads(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """The n most clicked ads per (day, area), ties by ad_id as text, ranked 1..n."""
    ranked = top_n(area_counts, [F.col("click_count").desc(), F.col("ad_id").asc()], n,
                   partition_by=["day", "area"], rank_col="rank")
    return ranked.select("day", "area", F.col("rank").cast("int").alias("rank"), "ad_id", "click_count")


def top_ads_json(ranked: DataFrame) -> DataFrame:
    """(day, area, top_ads): the ranked ads as ``[{"ad":n},...]`` in rank order.

    A list holds at most n entries per (day, area).
    """
    grouped = ranked.groupBy("day", "area").agg(
        F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count"))).alias("_r"))
    return grouped.select("day", "area", ads_json(F.col("_r")).alias("top_ads"))


def top_ads_by_day(json_rows: DataFrame) -> DataFrame:
    """(day, areas): one map per day from area to its top-ads JSON.

    A day's map has one entry per area, a fixed and small set.
    """
    return json_rows.groupBy("day").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("area", "top_ads")))).alias("areas"))


def approx_unique_users(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(day, area, ad_id, users): HLL sketch estimates of distinct user_id strings.

    DataSketches HLL keeps exact hash coupons while a group is small and
    switches to 2**lg_config_k registers beyond (about 0.8% standard error
    at 14), so small groups are not off by a collision the way a dense
    register array can be.  Sketches merge map-side: no group's users are
    gathered in one place.
    """
    return clicks.groupBy("day", "area", "ad_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("long").alias("users"))
