"""Category reports: action kinds, per-category counts, top categories and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.actions import (CLICK, ORDER, PAY, action_kind, id_items,
                                 is_category_click, kind_category_items)
from .cohort import CohortBounds, filter_ages, filter_dates, user_multiplicity
from .ranking import top_n


def classify(actions: DataFrame) -> DataFrame:
    """Add ``kind``: click, order, pay or ignored, first match wins."""
    return actions.withColumn("kind", action_kind(
        F.col("click_category_id"), F.col("order_category_ids"), F.col("pay_category_ids")))


def explode_list_items(actions: DataFrame) -> DataFrame:
    """One row per item of the order and pay category lists, whatever the kind."""
    lists = F.array(
        F.struct(F.lit(ORDER).alias("list"), id_items(F.col("order_category_ids")).alias("items")),
        F.struct(F.lit(PAY).alias("list"), id_items(F.col("pay_category_ids")).alias("items")),
    )
    return (actions.select("session_id", F.inline(lists))
            .select("session_id", "list", F.explode("items").alias("category_id")))


def category_items(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per (action, category it counts under) with the action's kind."""
    kinded = classify(actions)
    items = kind_category_items(F.col("kind"), F.col("click_category_id"),
                                F.col("order_category_ids"), F.col("pay_category_ids"))
    return kinded.select(*keep, "kind", F.explode(items).alias("category_id"))


def count_columns(kind_col: str = "kind", weight=None) -> list:
    """Aggregates counting click, order and pay rows, optionally weighted."""
    w = F.lit(1) if weight is None else weight
    return [
        F.sum(F.when(F.col(kind_col) == CLICK, w).otherwise(0)).cast("long").alias("click_count"),
        F.sum(F.when(F.col(kind_col) == ORDER, w).otherwise(0)).cast("long").alias("order_count"),
        F.sum(F.when(F.col(kind_col) == PAY, w).otherwise(0)).cast("long").alias("pay_count"),
    ]


def category_action_counts(actions: DataFrame) -> DataFrame:
    """(category_id, kind, action_count) in long form."""
    return (category_items(actions).groupBy("category_id", "kind")
            .agg(F.count(F.lit(1)).alias("action_count")))


def category_counts(actions: DataFrame, *group: str) -> DataFrame:
    """(group..., category_id, click_count, order_count, pay_count), zeros filled."""
    return category_items(actions, *group).groupBy(*group, "category_id").agg(*count_columns())


def rank_order() -> list:
    """Orders descending, then clicks descending, then category id ascending as text."""
    return [F.col("order_count").desc(), F.col("click_count").desc(), F.col("category_id").asc()]


def cohort_category_counts(actions: DataFrame, users: DataFrame, bounds: CohortBounds) -> DataFrame:
    """Per-category counts over the cohort, without materialising the cohort.

    Counts are taken per (user_id, category, kind) before the join, so the
    join moves one row per user and category instead of one per action, and
    a hot user collapses map-side.  Multiplying by the number of matching
    user rows reproduces the inner join's duplicates.
    """
    acts = filter_dates(actions, bounds.start_date, bounds.end_date).where(F.col("user_id").isNotNull())
    per_user = category_items(acts, "user_id").groupBy("user_id", "category_id").agg(*count_columns())
    mult = user_multiplicity(users, bounds)
    joined = per_user.join(mult, "user_id")
    return joined.groupBy("category_id").agg(*[
        F.sum(F.col(c) * F.col("mult")).cast("long").alias(c)
        for c in ("click_count", "order_count", "pay_count")])


def top_categories(actions: DataFrame, users: DataFrame, bounds: CohortBounds, n: int = 10) -> DataFrame:
    """The cohort's top n categories by orders, then clicks, then id as text."""
    counts = cohort_category_counts(actions, users, bounds)
    return top_n(counts, rank_order(), n).select("category_id", "click_count", "order_count", "pay_count")


def cohort_clicks_in(actions: DataFrame, categories: DataFrame, bounds: CohortBounds) -> DataFrame:
    """Click actions in the date range whose category id, as text, is in ``categories``.

    ``categories`` holds at most n rows (a top-n result), so broadcasting it
    is bounded by n.
    """
    acts = filter_dates(actions, bounds.start_date, bounds.end_date)
    clicks = (acts.where(is_category_click(F.col("click_category_id")) & F.col("user_id").isNotNull())
              .withColumn("category_id", F.col("click_category_id").cast("string")))
    return clicks.join(F.broadcast(categories.select("category_id")), "category_id", "left_semi")


def top_category_sessions(actions: DataFrame, users: DataFrame, top: DataFrame,
                          bounds: CohortBounds, n: int = 10) -> DataFrame:
    """Per top category, the n cohort sessions with most clicks, ties by session_id.

    Only clicks in the categories of ``top`` are grouped; they are counted per
    session before the users are joined, so a hot user collapses map-side.
    """
    counts = (cohort_clicks_in(actions, top, bounds).groupBy("user_id", "session_id", "category_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    per_session = (counts.join(user_multiplicity(users, bounds), "user_id")
                   .groupBy("category_id", "session_id")
                   .agg(F.sum(F.col("click_count") * F.col("mult")).cast("long").alias("click_count")))
    ranked = top_n(per_session, [F.col("click_count").desc(), F.col("session_id").asc()], n,
                   partition_by=["category_id"])
    return ranked.select("category_id", "session_id", "click_count")


def actions_in_top_categories(actions: DataFrame, users: DataFrame, top: DataFrame,
                              bounds: CohortBounds) -> DataFrame:
    """Cohort click rows (with user duplicates) whose category is a top category."""
    clicks = cohort_clicks_in(actions, top, bounds)
    ages = filter_ages(users, bounds.min_age, bounds.max_age).select("user_id")
    return clicks.join(ages, "user_id").select("session_id", "click_category_id", "user_id", "date")


def session_clicks(actions: DataFrame) -> DataFrame:
    """(category_id BIGINT, session_id, click_count) over all click rows."""
    return (actions.where(is_category_click(F.col("click_category_id")))
            .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_categories_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per date, the top n categories by orders, then clicks, then id, with rank."""
    counts = category_counts(actions, "date")
    ranked = top_n(counts, rank_order(), n, partition_by=["date"], rank_col="rank")
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "category_id",
                         "click_count", "order_count", "pay_count")


def category_sessions_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per date and top category of that date, the n sessions with most clicks in it that day."""
    clicks = (actions.where(is_category_click(F.col("click_category_id")))
              .groupBy("date", F.col("click_category_id").cast("string").alias("category_id"), "session_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    wanted = clicks.join(top_categories_per_day(actions, n).select("date", "category_id"), ["date", "category_id"], "left_semi")
    return top_n(wanted, [F.col("click_count").desc(), F.col("session_id").asc()], n, partition_by=["date", "category_id"])
