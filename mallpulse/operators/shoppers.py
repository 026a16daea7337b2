"""How shoppers behave over time: return visits, joint orders, searches and ad attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.actions import ORDER, CLICK, action_kind
from ..functions.numeric import floor_div_long

DAY_MS = 86_400_000


def _kind():
    return action_kind(F.col("click_category_id"), F.col("order_category_ids"), F.lit(None).cast("string"))


def user_retention(actions: DataFrame) -> DataFrame:
    """(first_date, days_later, new_users, active_users, retention) over rows with a user and a real date.

    Actions shrink to one row per user and date first, so a busy user weighs no
    more than the calendar has days.
    """
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    visits = actions.where(F.col("user_id").isNotNull()).select("user_id", day.alias("day")).where("day is not null").distinct()
    seen = visits.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    counts = seen.groupBy("first", F.date_diff("day", "first").alias("days_later")).agg(F.count(F.lit(1)).alias("active_users"))
    new = counts.where("days_later = 0").select("first", F.col("active_users").alias("new_users"))
    return counts.join(new, "first").select(F.col("first").cast("string").alias("first_date"), "days_later", "new_users", "active_users",
                                            (F.col("active_users") / F.col("new_users")).alias("retention"))


def products_ordered_together(actions: DataFrame, products: DataFrame) -> DataFrame:
    """(product_a, product_b, orders_together, lift) for pairs of known products with a common order.

    Pairs are formed within one order's list and summed before the product table
    is joined.
    """
    items = F.array_distinct(F.split("order_product_ids", ","))
    orders = actions.where(_kind() == ORDER).select(F.monotonically_increasing_id().alias("order"), items.alias("items"))
    known = products.select(F.col("product_id").cast("string").alias("item"), "product_id")
    held = orders.select("order", F.explode("items").alias("item")).join(known, "item")
    single = held.groupBy("item", "product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.select("order").distinct().agg(F.count(F.lit(1)).alias("orders"))
    pairs = (orders.select("items", F.explode("items").alias("a")).select("a", F.explode("items").alias("b")).where("a <> b")
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")))

    def side(name: str) -> DataFrame:
        return single.select(F.col("item").alias(name), F.col("product_id").alias(f"product_{name}"), F.col("n").alias(f"n_{name}"))

    lift = F.col("orders_together").cast("double") * F.col("orders") / (F.col("n_a").cast("double") * F.col("n_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where("product_a < product_b").crossJoin(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", lift.alias("lift")))


def search_terms(actions: DataFrame) -> DataFrame:
    """(keyword, searches, sessions, click_sessions, order_sessions) per search term, case and padding aside.

    A click or order counts for a session if it comes later than the session's
    first search for the term; only each session's last click and order matter.
    """
    keyword = F.lower(F.trim("search_keyword"))
    searched = (actions.select(keyword.alias("keyword"), "session_id", "action_time").where("keyword <> ''")
                .groupBy("keyword", "session_id").agg(F.count(F.lit(1)).alias("n"), F.min("action_time").alias("first")))
    last = (actions.withColumn("kind", _kind()).where(F.col("kind").isin(CLICK, ORDER)).groupBy("session_id")
            .agg(*(F.max(F.when(F.col("kind") == kind, F.col("action_time"))).alias(kind) for kind in (CLICK, ORDER))))
    return searched.join(last, "session_id", "left").groupBy("keyword").agg(
        F.sum("n").alias("searches"), F.count(F.lit(1)).alias("sessions"),
        *(F.count_if(F.col(kind) > F.col("first")).alias(f"{kind}_sessions") for kind in (CLICK, ORDER)))


def ad_orders(clicks: DataFrame, actions: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """(ad_id, click_count, order_count, conversion): each order goes to the ad its user clicked last before it.

    Time is cut into spans of ``within_ms``.  A click is looked for in its own
    span and the next, so one user's events spread over as many groups as there
    are spans.
    """
    span = floor_div_long(F.col("ts"), within_ms)
    # Of clicks at the same moment the lowest ad id wins.
    last = clicks.groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id")).select(
        "user_id", "ts", "ad_id", F.lit(0).alias("is_order"), F.explode(F.array(span, span + 1)).alias("span"))
    time = F.unix_millis(F.concat("action_time", F.lit("Z")).try_cast("timestamp"))
    orders = actions.where((_kind() == ORDER) & F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"), time.alias("ts"), F.lit(None).cast("string").alias("ad_id"), F.lit(1).alias("is_order"))
    events = last.unionByName(orders.where("ts is not null").withColumn("span", span))
    before = Window.partitionBy("user_id", "span").orderBy("ts", "is_order").rowsBetween(Window.unboundedPreceding, 0)
    click = F.last(F.when(F.col("is_order") == 0, F.struct("ts", "ad_id")), ignorenulls=True).over(before)
    credited = (events.withColumn("click", click).where("is_order = 1").where(F.col("ts") - F.col("click.ts") <= within_ms)
                .groupBy(F.col("click.ad_id").alias("ad_id")).agg(F.count(F.lit(1)).alias("orders")))
    counts = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    order_count = F.coalesce("orders", F.lit(0).cast("long"))
    return counts.join(credited, "ad_id", "left").select("ad_id", "click_count", order_count.alias("order_count"), (order_count / F.col("click_count")).alias("conversion"))
