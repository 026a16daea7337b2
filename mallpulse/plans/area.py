"""Area reports: product clicks by area and city, remarks and top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cohort, regions
from ..operators.cohort import CohortBounds
from ..sources.tables import read_table
from .offline import END_DATE, MAX_AGE, MIN_AGE, START_DATE


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.clicks_with_city(read_table(spark, data_dir, "user_visit_action"),
                                    read_table(spark, data_dir, "city_info"))


def product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that are product clicks."""
    return regions.product_clicks(read_table(spark, data_dir, "user_visit_action")).select(
        "session_id", "click_product_id", "click_category_id", "city_id")


def product_clicks_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks with their city's name and area."""
    return _located(spark, data_dir)


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks per area and product."""
    return regions.area_product_counts(_located(spark, data_dir))


def area_product_city_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and product, clicks per city name and the product's total."""
    hist = regions.city_histogram(_located(spark, data_dir))
    # A product's window holds one row per city.
    group = Window.partitionBy("area", "click_product_id")
    return hist.select("area", "click_product_id", "city_name", "city_clicks",
                       F.sum("city_clicks").over(group).cast("long").alias("product_clicks"))


def area_product_click_ranks(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Product ids ranked by clicks within each area, ties sharing a rank."""
    return regions.rank_in_area(regions.area_product_counts(_located(spark, data_dir)), n)


def area_product_city_remark(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every area and product, the remark on its leading cities' shares."""
    return regions.city_remarks(regions.city_histogram(_located(spark, data_dir))).select(
        "area", "click_product_id", "city_remark")


def area_product_city_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's rounded share of its area and product, with its position."""
    return regions.city_shares(regions.city_histogram(_located(spark, data_dir)))


def area_top_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top n products by clicks per area, ties kept, with city-share remarks."""
    return regions.area_top_products(read_table(spark, data_dir, "user_visit_action"),
                                     read_table(spark, data_dir, "city_info"),
                                     read_table(spark, data_dir, "product_info"), n)


def area_top_products_in_cohort(spark: SparkSession, data_dir: str, start_date=START_DATE,
                                end_date=END_DATE, min_age=MIN_AGE, max_age=MAX_AGE,
                                n: int = 3) -> DataFrame:
    """The area report over a user and date cohort's actions.

    Product clicks are filtered before the user join, so only click rows
    meet the users.
    """
    bounds = CohortBounds(start_date, end_date, min_age, max_age)
    acts = regions.product_clicks(read_table(spark, data_dir, "user_visit_action"))
    cohort_rows = cohort.cohort_actions(acts, read_table(spark, data_dir, "user_info"), bounds)
    return regions.area_top_products(cohort_rows, read_table(spark, data_dir, "city_info"),
                                     read_table(spark, data_dir, "product_info"), n)


# --- DuckDB statements of the same results -------------------------------

LOCATED_CTE = """
WITH located AS (
  SELECT c.area, c.city_name, a.click_product_id
  FROM {src} a JOIN city_info c ON a.city_id = c.city_id
  WHERE a.click_product_id > 0
), hist AS (
  SELECT area, click_product_id, city_name, count(*) AS city_clicks FROM located GROUP BY ALL
), shares AS (
  SELECT h.*, sum(city_clicks) OVER (PARTITION BY area, click_product_id) AS product_clicks,
         CAST(floor(CAST(city_clicks AS DOUBLE) / CAST(sum(city_clicks) OVER (PARTITION BY area, click_product_id) AS DOUBLE)
                    * 1000.0 + 0.5) AS BIGINT) AS tenths
  FROM hist h
), pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY area, click_product_id
                                    ORDER BY tenths DESC, city_name ASC) AS INTEGER) AS position
  FROM shares
), remark AS (
  SELECT area, click_product_id, max(product_clicks) AS clickcount,
         string_agg(city_name || ':' || CAST(tenths // 10 AS VARCHAR) || '.' || CAST(tenths % 10 AS VARCHAR) || '%',
                    ',' ORDER BY position) FILTER (WHERE position <= 2)
         || CASE WHEN count(*) > 2 THEN ',其他:' || CAST((1000 - sum(tenths) FILTER (WHERE position <= 2)) // 10 AS VARCHAR)
                 || '.' || CAST((1000 - sum(tenths) FILTER (WHERE position <= 2)) % 10 AS VARCHAR) || '%' ELSE '' END
         AS city_remark
  FROM pos GROUP BY area, click_product_id
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY clickcount DESC) AS INTEGER) AS rank FROM remark
)
"""

PRODUCT_CLICKS_SQL = """
SELECT session_id, click_product_id, click_category_id, city_id FROM user_visit_action WHERE click_product_id > 0
"""

PRODUCT_CLICKS_WITH_CITY_SQL = LOCATED_CTE.format(src="user_visit_action") + "SELECT * FROM located"

AREA_PRODUCT_CLICKS_SQL = LOCATED_CTE.format(src="user_visit_action") + """
SELECT area, click_product_id, count(*) AS clickcount FROM located GROUP BY ALL
"""

AREA_PRODUCT_CITY_CLICKS_SQL = LOCATED_CTE.format(src="user_visit_action") + """
SELECT area, click_product_id, city_name, city_clicks, CAST(product_clicks AS BIGINT) AS product_clicks FROM shares
"""

AREA_PRODUCT_CLICK_RANKS_SQL = LOCATED_CTE.format(src="user_visit_action") + """
SELECT area, click_product_id, clickcount, rank FROM ranked WHERE rank <= 3
"""

AREA_PRODUCT_CITY_REMARK_SQL = LOCATED_CTE.format(src="user_visit_action") + """
SELECT area, click_product_id, city_remark FROM remark
"""

AREA_PRODUCT_CITY_SHARES_SQL = LOCATED_CTE.format(src="user_visit_action") + """
SELECT area, click_product_id, city_name, tenths AS share_tenths, position FROM pos
"""

AREA_TOP_PRODUCTS_SQL = LOCATED_CTE.format(src="user_visit_action") + """
SELECT r.area, p.product_id, p.product_name, r.clickcount, r.city_remark
FROM ranked r JOIN product_info p ON r.click_product_id = p.product_id WHERE r.rank <= 3
"""

AREA_TOP_PRODUCTS_IN_COHORT_SQL = LOCATED_CTE.format(src="""(
    SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
    WHERE a.date >= '2026-03-05' AND a.date <= '2026-03-25' AND u.age >= 20 AND u.age <= 50)""") + """
SELECT r.area, p.product_id, p.product_name, r.clickcount, r.city_remark
FROM ranked r JOIN product_info p ON r.click_product_id = p.product_id WHERE r.rank <= 3
"""


# --- SQL surface ---------------------------------------------------------

def register_area_views(spark: SparkSession, data_dir: str, n: int = 3) -> None:
    """Name the area report's intermediate results as temporary views.

    ``area_clicks_with_city``, ``area_product_city_counts``,
    ``area_product_counts`` and ``area_product_ranked``.
    """
    located = _located(spark, data_dir)
    located.createOrReplaceTempView("area_clicks_with_city")
    regions.city_histogram(located).createOrReplaceTempView("area_product_city_counts")
    counts = regions.area_product_counts(located)
    counts.createOrReplaceTempView("area_product_counts")
    regions.rank_in_area(counts, n).createOrReplaceTempView("area_product_ranked")


def city_remark_sql_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remark as a SQL aggregate over the located clicks, per area and product."""
    from ..functions.remark_sql import CITY_REMARK_OF_ROWS, register_city_remark
    register_city_remark(spark)
    register_area_views(spark, data_dir)
    return spark.sql(f"""
        SELECT area, click_product_id, {CITY_REMARK_OF_ROWS} AS city_remark
        FROM area_clicks_with_city
        GROUP BY area, click_product_id""")


CITY_REMARK_SQL_AGGREGATE_SQL = AREA_PRODUCT_CITY_REMARK_SQL
