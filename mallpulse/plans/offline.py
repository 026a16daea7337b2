"""Category reports over visit actions and user cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import categories, cohort, pageflow
from ..operators.cohort import CohortBounds
from ..sources.tables import read_table

START_DATE, END_DATE, MIN_AGE, MAX_AGE = "2026-03-05", "2026-03-25", 20, 50


def _bounds(start_date, end_date, min_age, max_age) -> CohortBounds:
    return CohortBounds(start_date, end_date, min_age, max_age)


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's visit log, bound to its declared schema."""
    return read_table(spark, data_dir, "user_visit_action")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's user profiles, bound to their declared schema."""
    return read_table(spark, data_dir, "user_info")


def actions_in_dates(spark: SparkSession, data_dir: str, start_date: str | None = START_DATE,
                     end_date: str | None = END_DATE) -> DataFrame:
    """Actions whose date text lies within the inclusive bounds."""
    return cohort.filter_dates(actions(spark, data_dir), start_date, end_date)


def users_in_ages(spark: SparkSession, data_dir: str, min_age: int | None = MIN_AGE,
                  max_age: int | None = MAX_AGE) -> DataFrame:
    """User rows whose age lies within the inclusive bounds."""
    return cohort.filter_ages(users(spark, data_dir), min_age, max_age)


def cohort_actions(spark: SparkSession, data_dir: str, start_date=START_DATE, end_date=END_DATE,
                   min_age=MIN_AGE, max_age=MAX_AGE) -> DataFrame:
    """Cohort actions, each with the matched user row's age."""
    return cohort.cohort_actions(actions(spark, data_dir), users(spark, data_dir),
                                 _bounds(start_date, end_date, min_age, max_age))


def classified_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with its kind: click, order, pay or ignored."""
    return categories.classify(actions(spark, data_dir)).select("session_id", "date", "kind")


def exploded_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every order and pay category list."""
    return categories.explode_list_items(actions(spark, data_dir))


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per category and kind."""
    return categories.category_action_counts(actions(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and pay counts per category."""
    return categories.category_counts(actions(spark, data_dir))


def category_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, its counts with orders per click and payments per order.

    A rate is NULL where its denominator is 0.
    """
    counts = categories.category_counts(actions(spark, data_dir))
    return counts.select(
        "category_id", "click_count", "order_count", "pay_count",
        F.when(F.col("click_count") > 0, F.col("order_count") / F.col("click_count")).alias("order_rate"),
        F.when(F.col("order_count") > 0, F.col("pay_count") / F.col("order_count")).alias("pay_rate"))


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per category and session."""
    return categories.session_clicks(actions(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, start_date=START_DATE, end_date=END_DATE,
                   min_age=MIN_AGE, max_age=MAX_AGE, n: int = 10) -> DataFrame:
    """The cohort's top n categories by orders, then clicks."""
    return categories.top_categories(actions(spark, data_dir), users(spark, data_dir),
                                     _bounds(start_date, end_date, min_age, max_age), n)


def top_category_sessions(spark: SparkSession, data_dir: str, start_date=START_DATE, end_date=END_DATE,
                          min_age=MIN_AGE, max_age=MAX_AGE, n: int = 10) -> DataFrame:
    """Per top category of the cohort, its n sessions with most clicks."""
    bounds = _bounds(start_date, end_date, min_age, max_age)
    acts, usrs = actions(spark, data_dir), users(spark, data_dir)
    return categories.top_category_sessions(acts, usrs, categories.top_categories(acts, usrs, bounds, n), bounds, n)


def actions_in_top_categories(spark: SparkSession, data_dir: str, start_date=START_DATE,
                              end_date=END_DATE, min_age=MIN_AGE, max_age=MAX_AGE,
                              n: int = 10) -> DataFrame:
    """Cohort click rows in the cohort's top n categories."""
    bounds = _bounds(start_date, end_date, min_age, max_age)
    acts, usrs = actions(spark, data_dir), users(spark, data_dir)
    top = categories.top_categories(acts, usrs, bounds, n)
    return categories.actions_in_top_categories(acts, usrs, top, bounds)


def top_categories_per_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each day's top n categories over all actions."""
    return categories.top_categories_per_day(actions(spark, data_dir), n)


def page_flow_conversion(spark: SparkSession, data_dir: str, flow=pageflow.DEFAULT_FLOW) -> DataFrame:
    """Jump counts and conversion rates along a page flow."""
    return pageflow.page_flow_conversion(actions(spark, data_dir), flow)


def cohort_by_declared_conditions(spark: SparkSession, data_dir: str,
                                  conditions: str = '{startDate:"2026-03-05", endDate:"2026-03-25", '
                                                    'startAge:"20", endAge:"50", '
                                                    'professionals:"student,engineer", gender:"F"}'
                                  ) -> DataFrame:
    """Cohort actions further filtered by the declared conditions of a document.

    Besides the date and age bounds a document may name professions, cities
    (name or id), genders, search keywords and category ids; each given list
    must match.  Returns the cohort rows with the user's professional and
    gender and the action's city name.
    """
    from ..operators.conditions import (DeclaredConditions, apply_declared,
                                        bounds_from_conditions, parse_conditions)
    doc = parse_conditions(conditions)
    bounds = bounds_from_conditions(doc)
    acts = cohort.filter_dates(actions(spark, data_dir), bounds.start_date, bounds.end_date)
    profile = cohort.filter_ages(users(spark, data_dir), bounds.min_age, bounds.max_age).select(
        "user_id", "age", "professional", "gender")
    cities = F.broadcast(read_table(spark, data_dir, "city_info").select("city_id", "city_name"))
    rows = cohort.with_users(acts, profile).join(cities, "city_id", "left")
    return apply_declared(rows, DeclaredConditions.from_document(doc)).select(
        "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
        "click_category_id", "click_product_id", "order_category_ids", "pay_category_ids",
        "city_id", "city_name", "age", "professional", "gender")


# --- DuckDB statements of the same results -------------------------------

# The bounds used by the statements below: 2026-03-05..2026-03-25, ages 20..50.
COHORT_CTE = """
WITH cohort AS (
  SELECT a.*, u.age FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
  WHERE a.date >= '2026-03-05' AND a.date <= '2026-03-25' AND u.age >= 20 AND u.age <= 50
)
"""

# Kind and category items of a relation of actions named src.
ITEMS_TEMPLATE = """
, kinded AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 'order'
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 'pay'
                 ELSE 'ignored' END AS kind
  FROM {src}
), items AS (
  SELECT *, unnest(CASE kind
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN CASE WHEN regexp_replace(order_category_ids, ',+$', '') <> ''
                             THEN string_split(regexp_replace(order_category_ids, ',+$', ''), ',')
                             ELSE [] END
      WHEN 'pay' THEN CASE WHEN regexp_replace(pay_category_ids, ',+$', '') <> ''
                           THEN string_split(regexp_replace(pay_category_ids, ',+$', ''), ',')
                           ELSE [] END
      ELSE CAST([] AS VARCHAR[]) END) AS category_id
  FROM kinded
), counts AS (
  SELECT category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM items GROUP BY category_id
)
"""

TOP_CATEGORIES_CTE = COHORT_CTE + ITEMS_TEMPLATE.format(src="cohort") + """
, top AS (SELECT * FROM counts ORDER BY order_count DESC, click_count DESC, category_id ASC LIMIT 10)
"""

ACTIONS_IN_DATES_SQL = """
SELECT * FROM user_visit_action WHERE date >= '2026-03-05' AND date <= '2026-03-25'
"""

USERS_IN_AGES_SQL = "SELECT * FROM user_info WHERE age >= 20 AND age <= 50"

COHORT_ACTIONS_SQL = COHORT_CTE + "SELECT * FROM cohort"

CLASSIFIED_ACTIONS_SQL = "WITH x AS (SELECT 1)" + ITEMS_TEMPLATE.format(src="user_visit_action") + """
SELECT session_id, date, kind FROM kinded
"""

EXPLODED_CATEGORY_IDS_SQL = """
WITH l AS (
  SELECT session_id, 'order' AS list, regexp_replace(order_category_ids, ',+$', '') AS ids FROM user_visit_action
  UNION ALL
  SELECT session_id, 'pay', regexp_replace(pay_category_ids, ',+$', '') FROM user_visit_action
)
SELECT session_id, list, unnest(string_split(ids, ',')) AS category_id FROM l WHERE ids <> ''
"""

CATEGORY_ACTION_COUNTS_SQL = "WITH x AS (SELECT 1)" + ITEMS_TEMPLATE.format(src="user_visit_action") + """
SELECT category_id, kind, count(*) AS action_count FROM items GROUP BY ALL
"""

CATEGORY_COUNTS_SQL = "WITH x AS (SELECT 1)" + ITEMS_TEMPLATE.format(src="user_visit_action") + """
SELECT * FROM counts
"""

CATEGORY_SESSION_CLICKS_SQL = """
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM user_visit_action WHERE click_category_id IS NOT NULL AND click_category_id <> -1 GROUP BY ALL
"""

TOP_CATEGORIES_SQL = TOP_CATEGORIES_CTE + "SELECT * FROM top"

TOP_CATEGORY_SESSIONS_SQL = TOP_CATEGORIES_CTE + """
, sc AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
  FROM cohort WHERE click_category_id IS NOT NULL AND click_category_id <> -1
    AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
  GROUP BY ALL
)
SELECT category_id, session_id, click_count FROM sc
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id ASC) <= 10
"""

ACTIONS_IN_TOP_CATEGORIES_SQL = TOP_CATEGORIES_CTE + """
SELECT session_id, click_category_id, user_id, date FROM cohort
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
"""

TOP_CATEGORIES_PER_DAY_SQL = "WITH x AS (SELECT 1)" + ITEMS_TEMPLATE.format(src="user_visit_action") + """
, dc AS (
  SELECT date, category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count,
         count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM items GROUP BY ALL
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY order_count DESC, click_count DESC,
                                     category_id ASC) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM dc QUALIFY rank <= 10
"""

CATEGORY_CONVERSION_RATES_SQL = "WITH x AS (SELECT 1)" + ITEMS_TEMPLATE.format(src="user_visit_action") + """
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count > 0 THEN order_count / click_count END AS order_rate,
       CASE WHEN order_count > 0 THEN pay_count / order_count END AS pay_rate
FROM counts
"""

PAGE_FLOW_CONVERSION_SQL = """
WITH ordered AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
  FROM user_visit_action
), flow AS (
  SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) t(from_page, to_page)
), counted AS (
  SELECT CAST(f.from_page AS BIGINT) AS from_page, CAST(f.to_page AS BIGINT) AS to_page,
         (SELECT count(*) FROM ordered o WHERE o.page_id = f.from_page AND o.next_page = f.to_page) AS jumps,
         (SELECT count(*) FROM user_visit_action v WHERE v.page_id = f.from_page) AS visits
  FROM flow f
)
SELECT from_page, to_page, jumps, visits, CASE WHEN visits > 0 THEN jumps / visits END AS rate FROM counted
"""
