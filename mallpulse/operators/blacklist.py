"""The click-threshold blacklist, replayed over micro-batches in batch form.

Rule: micro-batches run in ascending order.  In each, clicks of users banned
earlier are dropped and the rest are admitted and added to counters per
(day, user_id, ad_id); after the batch every user with a counter at or over
the threshold is banned for good, for every ad and day.

Closed form: none of a user's clicks is dropped before that user's ban, so
the counters up to the ban are plain running sums of all the user's clicks.
A user's ``ban_batch`` is the first batch at whose end some running sum
reaches the threshold, and a click is admitted iff its batch is not later
than its user's ban_batch.  The running sums are taken over per-batch
counts, so the window holds one row per batch and key, however hot the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import micro_batch_of

DEFAULT_THRESHOLD = 100
DEFAULT_BATCH_MS = 5000
COUNTER_KEY = ["day", "user_id", "ad_id"]


def with_batch(clicks: DataFrame, batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """Add ``batch`` = floor(ingest_time epoch ms / batch_ms)."""
    return clicks.withColumn("batch", micro_batch_of(F.col("ingest_time"), batch_ms))


def exclude_listed(clicks: DataFrame, listed: DataFrame | None) -> DataFrame:
    """Drop clicks of users on an existing ban list (exact text match)."""
    if listed is None:
        return clicks
    return clicks.join(listed.select("user_id").distinct(), "user_id", "left_anti")


def per_batch_counts(clicks: DataFrame) -> DataFrame:
    """(day, user_id, ad_id, batch, n); combined map-side."""
    return clicks.groupBy(*COUNTER_KEY, "batch").agg(F.count(F.lit(1)).alias("n"))


def running_counters(clicks: DataFrame) -> DataFrame:
    """Per-batch counts with ``running``, the counter at the end of each batch."""
    w = (Window.partitionBy(*COUNTER_KEY).orderBy("batch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch_counts(clicks).withColumn("running", F.sum("n").over(w))


def ban_batches(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                listed: DataFrame | None = None) -> DataFrame:
    """(user_id, ban_batch) for users the threshold bans.

    ``clicks`` carry ``batch``.  Users on ``listed`` are banned from the
    start, so their clicks neither count nor earn a new ban.
    """
    counted = running_counters(exclude_listed(clicks, listed))
    return (counted.where(F.col("running") >= threshold)
            .groupBy("user_id").agg(F.min("batch").alias("ban_batch")))


def split_by_ban(clicks: DataFrame, bans: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Clicks with ``ban_batch`` (NULL if never banned) and ``admitted``.

    The ban table has one row per banned user; adaptive execution broadcasts
    it when small and otherwise splits hot users' shuffle partitions.
    """
    out = clicks
    if listed is not None:
        out = exclude_listed(out, listed)
    out = out.join(bans, "user_id", "left")
    admitted = F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))
    return out.withColumn("admitted", admitted)


def admitted_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                    listed: DataFrame | None = None) -> DataFrame:
    """Clicks that pass the blacklist; ``clicks`` carry ``batch``."""
    bans = ban_batches(clicks, threshold, listed)
    return split_by_ban(clicks, bans, listed).where(F.col("admitted")).drop("admitted")


def dropped_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Valid clicks withheld because their user was banned in an earlier batch."""
    bans = ban_batches(clicks, threshold)
    return clicks.join(bans, "user_id", "inner").where(F.col("batch") > F.col("ban_batch"))


def user_ad_counters(admitted: DataFrame) -> DataFrame:
    """(day, user_id, ad_id, click_count) over admitted clicks."""
    return admitted.groupBy(*COUNTER_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def merge_blacklist(stored: DataFrame, offenders: DataFrame) -> DataFrame:
    """The union of two ban lists as distinct user_id strings; nothing is removed."""
    return stored.select("user_id").unionByName(offenders.select("user_id")).distinct()
