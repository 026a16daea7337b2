"""Area reports: product clicks by area and city, city-share remarks, top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.actions import is_product_click
from ..functions.shares import OTHER_LABEL, city_remark, ranked_shares
from ..session import materialize
from .ranking import top_n


def product_clicks(actions: DataFrame) -> DataFrame:
    """Actions with click_product_id > 0; repeats stay."""
    return actions.where(is_product_click(F.col("click_product_id")))


def clicks_with_city(actions: DataFrame, cities: DataFrame, *keep: str) -> DataFrame:
    """Product clicks joined to their city; NULL or unknown cities drop out.

    The city table is a fixed, small dimension, so it is broadcast.  ``keep``
    names columns of the actions to carry along.
    """
    dims = F.broadcast(cities.select("city_id", "city_name", "area"))
    return (product_clicks(actions).select("click_product_id", "city_id", *keep)
            .join(dims, "city_id").select(*keep, "area", "city_name", "click_product_id"))


def city_histogram(located: DataFrame) -> DataFrame:
    """(area, click_product_id, city_name, city_clicks): clicks per city name."""
    return (located.groupBy("area", "click_product_id", "city_name")
            .agg(F.count(F.lit(1)).alias("city_clicks")))


def product_city_lists(histogram: DataFrame) -> DataFrame:
    """Per (area, product): clickcount and the cities ranked by rounded share.

    The per-city counts are taken first, so each list holds one entry per
    city, never one per click.
    """
    grouped = histogram.groupBy("area", "click_product_id").agg(
        F.sum("city_clicks").cast("long").alias("clickcount"),
        F.collect_list(F.struct(F.col("city_name"), F.col("city_clicks").alias("clicks"))).alias("_cities"))
    return grouped.select("area", "click_product_id", "clickcount",
                          ranked_shares(F.col("_cities"), F.col("clickcount")).alias("ranked_cities"))


def area_product_counts(located: DataFrame) -> DataFrame:
    """(area, click_product_id, clickcount)."""
    return located.groupBy("area", "click_product_id").agg(F.count(F.lit(1)).alias("clickcount"))


def rank_in_area(counts: DataFrame, n: int = 3) -> DataFrame:
    """Keep rank <= n by clickcount descending, ties sharing a rank."""
    ranked = top_n(counts, [F.col("clickcount").desc()], n, partition_by=["area"],
                   rank_col="rank", keep_ties=True)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def city_shares(histogram: DataFrame) -> DataFrame:
    """Each city's share_tenths of its (area, product) and its position there."""
    lists = product_city_lists(histogram)
    return (lists.select("area", "click_product_id",
                         F.posexplode("ranked_cities").alias("pos", "c"))
            .select("area", "click_product_id", F.col("c.city_name").alias("city_name"),
                    F.col("c.tenths").cast("long").alias("share_tenths"),
                    (F.col("pos") + 1).cast("int").alias("position")))


def city_remarks(histogram: DataFrame, leaders: int = 2, other_label: str = OTHER_LABEL) -> DataFrame:
    """(area, click_product_id, clickcount, city_remark) for every product."""
    lists = product_city_lists(histogram)
    return lists.select("area", "click_product_id", "clickcount",
                        city_remark(F.col("ranked_cities"), leaders, other_label).alias("city_remark"))


def clicks_of_top_products(located: DataFrame, n: int, by: tuple[str, ...]) -> DataFrame:
    """The clicks of products that rank up to ``n`` in their area, for each value of ``by``.

    A product ranks if it has at least as many clicks as the n-th one.  These
    bars are one row per area and value of ``by``; they come from the number of
    products with equal counts, so products needn't be sorted.  The products
    that reach them are written down, so that Spark knows how many they are: a
    short list goes to the clicks, and a long one, as many ties make it, is
    joined like any large table.
    """
    groups = [*by, "area"]
    keys = [*groups, "click_product_id"]
    counts = located.groupBy(*keys).agg(F.count(F.lit(1)).alias("clickcount"))
    ahead = Window.partitionBy(*groups).orderBy(F.desc("clickcount")).rowsBetween(Window.unboundedPreceding, -1)
    bars = (counts.groupBy(*groups, "clickcount").agg(F.count(F.lit(1)).alias("products"))
            .withColumn("better", F.coalesce(F.sum("products").over(ahead), F.lit(0))).where(F.col("better") < n)
            .groupBy(*[F.col(name).alias(f"top_{name}") for name in groups]).agg(F.min("clickcount").alias("bar")))
    reached = [F.col(name).eqNullSafe(F.col(f"top_{name}")) for name in groups] + [F.col("clickcount") >= F.col("bar")]
    top = counts.join(F.broadcast(bars), reached, "left_semi").select(*[F.col(key).alias(f"top_{key}") for key in keys])
    return located.join(materialize(top, "top-products"), [F.col(key).eqNullSafe(F.col(f"top_{key}")) for key in keys], "left_semi")


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame,
                      n: int = 3, leaders: int = 2, other_label: str = OTHER_LABEL,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Top n products by clicks per area (ties kept) with city-share remarks.

    ``by`` names action columns, such as the date, to report on separately.
    Ranking happens before the product names are joined, so a ranked product
    missing from the product table vanishes and nothing moves up.  Only ranked
    products get a remark.
    """
    located = clicks_with_city(actions, cities, *by)
    if by:
        # Split by date, most products have few clicks in a city: counting them for
        # all would shuffle about as many rows as there are clicks.
        located = clicks_of_top_products(located, n, by)
    per_city = (located.groupBy(*by, "area", "click_product_id", "city_name")
                .agg(F.count(F.lit(1)).alias("clicks")))
    counts = per_city.groupBy(*by, "area", "click_product_id").agg(
        F.sum("clicks").cast("long").alias("clickcount"), F.collect_list(F.struct("city_name", "clicks")).alias("_cities"))
    ranked = top_n(counts, [F.col("clickcount").desc()], n, partition_by=[*by, "area"], keep_ties=True)
    remark = city_remark(ranked_shares(F.col("_cities"), F.col("clickcount")), leaders, other_label)
    names = products.select(F.col("product_id").alias("click_product_id"), "product_name")
    return (ranked.join(names, "click_product_id")
            .select(*by, "area", F.col("click_product_id").alias("product_id"), "product_name",
                    "clickcount", remark.alias("city_remark")))
