"""Checks of the visit log against the shop's users, products and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

REPEATED = "repeated"


def _mark_known(actions: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Add ``known_<key>``: whether the table has the action's id.

    Only distinct ids are compared with the table.  Those it lacks are written
    down, so that Spark knows how many they are: few reach the actions where
    these lie, and the log needn't be sorted by an id that many rows share.
    """
    ids = actions.select(key).where(F.col(key).isNotNull()).distinct()
    missing = materialize(ids.join(table.select(F.col(table_key).alias(key)), key, "left_anti"), f"missing-{key}")
    marked = actions.join(missing.withColumn("missing", F.lit(True)), key, "left")
    return marked.withColumn(f"known_{key}", F.col(key).isNotNull() & F.col("missing").isNull()).drop("missing")


def faulty_actions(actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """The actions that have faults, unchanged, with the names of these in ``faults``.

    Equal rows are numbered, and all but the first are ``repeated``.  Nearly all
    rows differ, so they are sorted, which takes less memory than a table of
    groups.  Session ids come first, as they tell most rows apart.
    """
    others = [name for name in actions.columns if name != "session_id"]
    copy = F.row_number().over(Window.partitionBy("session_id", *others).orderBy("session_id"))
    rows = actions.withColumn("copy", copy)
    rows = _mark_known(rows, "user_id", users, "user_id")
    rows = _mark_known(rows, "city_id", cities, "city_id")
    rows = _mark_known(rows, "click_product_id", products, "product_id")
    found = {
        "unknown_user": ~F.col("known_user_id"),
        "unknown_city": ~F.col("known_city_id"),
        "unknown_product": (F.col("click_product_id") > 0) & ~F.col("known_click_product_id"),
        "wrong_day": ~F.col("date").eqNullSafe(F.substring("action_time", 1, 10)),
        REPEATED: F.col("copy") > 1,
    }
    faults = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in found.items()]))
    return rows.withColumn("faults", faults).where(F.size("faults") > 0).select(*actions.columns, "faults")


def daily_faults(faulty: DataFrame, actions: DataFrame) -> DataFrame:
    """(date, fault, row_count, day_rows, share) for every date and fault that occurs."""
    counts = faulty.select("date", F.explode("faults").alias("fault")).groupBy("date", "fault").agg(F.count(F.lit(1)).alias("row_count"))
    days = actions.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("day_rows"))
    return (counts.join(days, F.col("date").eqNullSafe(F.col("day")))
            .select("date", "fault", "row_count", "day_rows", (F.col("row_count") / F.col("day_rows")).alias("share")))
