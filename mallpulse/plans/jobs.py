"""Batch jobs: the category report, the area report, loads, saves and publication.

Report jobs append their rows to result tables (see
:mod:`mallpulse.sources.results`) and return the rows appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.render import make_key, split_key
from ..operators import audit, blacklist, categories, regions
from ..operators.conditions import bounds_from_conditions, parse_conditions
from ..session import new_work_dir
from ..sources import adlog
from ..sources.editions import Edition, Folder, Store, next_version, read_store
from ..sources.results import RESULTS_DATABASE, append_result, ensure_database, stage
from ..sources.tables import read_table, replace_table, table_path
from . import ads
from .area import AREA_TOP_PRODUCTS_SQL
from .offline import END_DATE, MAX_AGE, MIN_AGE, START_DATE

DEFAULT_CONDITIONS = ('{startDate:"2026-03-05", endDate:"2026-03-25", startAge:"20", endAge:"50"}')


def _cohort_inputs(spark, data_dir):
    return read_table(spark, data_dir, "user_visit_action"), read_table(spark, data_dir, "user_info")


def _stamp(df: DataFrame, task_id: str) -> DataFrame:
    return df.select(F.lit(task_id).alias("task_id"), *df.columns)


def offline_category_job(spark: SparkSession, data_dir: str, task_id: str | None = None,
                         conditions: str = DEFAULT_CONDITIONS, n: int = 10,
                         jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                         database: str = RESULTS_DATABASE) -> DataFrame:
    """Run the category report for one task and store both result tables.

    The conditions document gives the cohort; one task id stamps the rows of
    both tables.  The stored top categories (at most n rows) then select the
    sessions, so the session step reads a small fixed table.  Run again with the
    same ``task_id``, it only stores what is missing.
    """
    task_id = task_id or str(uuid.uuid4())
    bounds = bounds_from_conditions(parse_conditions(conditions))
    acts, users = _cohort_inputs(spark, data_dir)
    top = append_result(_stamp(categories.top_categories(acts, users, bounds, n), task_id),
                        "category_top10", jdbc_url, jdbc_properties, database, task_id)
    sessions = categories.top_category_sessions(acts, users, top, bounds, n)
    append_result(_stamp(sessions, task_id), "category_top10_session_top10", jdbc_url, jdbc_properties, database, task_id)
    return top


def store_category_top10(spark: SparkSession, data_dir: str, task_id: str | None = None,
                         start_date=START_DATE, end_date=END_DATE, min_age=MIN_AGE, max_age=MAX_AGE,
                         n: int = 10, jdbc_url: str | None = None,
                         jdbc_properties: dict | None = None) -> DataFrame:
    """Append one run's top categories, stamped with its task id."""
    task_id = task_id or str(uuid.uuid4())
    acts, users = _cohort_inputs(spark, data_dir)
    bounds = categories.CohortBounds(start_date, end_date, min_age, max_age)
    rows = _stamp(categories.top_categories(acts, users, bounds, n), task_id)
    return append_result(rows, "category_top10", jdbc_url, jdbc_properties, task_id=task_id)


def store_category_session_top10(spark: SparkSession, data_dir: str, task_id: str | None = None,
                                 start_date=START_DATE, end_date=END_DATE, min_age=MIN_AGE,
                                 max_age=MAX_AGE, n: int = 10, jdbc_url: str | None = None,
                                 jdbc_properties: dict | None = None) -> DataFrame:
    """Append one run's top sessions per top category, stamped with its task id."""
    task_id = task_id or str(uuid.uuid4())
    acts, users = _cohort_inputs(spark, data_dir)
    bounds = categories.CohortBounds(start_date, end_date, min_age, max_age)
    top = categories.top_categories(acts, users, bounds, n)
    rows = _stamp(categories.top_category_sessions(acts, users, top, bounds, n), task_id)
    return append_result(rows, "category_top10_session_top10", jdbc_url, jdbc_properties, task_id=task_id)


def _area_report(spark, data_dir, n):
    return regions.area_top_products(read_table(spark, data_dir, "user_visit_action"),
                                     read_table(spark, data_dir, "city_info"),
                                     read_table(spark, data_dir, "product_info"), n)


def area_top_products_job(spark: SparkSession, data_dir: str, n: int = 3, jdbc_url: str | None = None,
                          jdbc_properties: dict | None = None) -> DataFrame:
    """Run the area report and append its four stored columns; returns rows with product_id."""
    staged = stage(_area_report(spark, data_dir, n), "area_report")
    append_result(staged.select("area", "product_name", "clickcount", "city_remark"),
                  "area_count_info", jdbc_url, jdbc_properties)
    return staged


def store_area_count_info(spark: SparkSession, data_dir: str, n: int = 3, jdbc_url: str | None = None,
                          jdbc_properties: dict | None = None) -> DataFrame:
    """Append the area report's stored columns to the result table."""
    rows = _area_report(spark, data_dir, n).select("area", "product_name", "clickcount", "city_remark")
    return append_result(rows, "area_count_info", jdbc_url, jdbc_properties)


def save_visit_action_table(spark: SparkSession, data_dir: str,
                            database: str = RESULTS_DATABASE) -> DataFrame:
    """Replace the four shop tables in the catalog; returns the visit log read back."""
    version = f"{ensure_database(spark, database)}/shop-{uuid.uuid4().hex}"  # readers of the old tables keep their files
    saved = {name: replace_table(read_table(spark, data_dir, name), f"{database}.{name}", f"{version}/{name}")
             for name in ("user_info", "product_info", "city_info", "user_visit_action")}
    return saved["user_visit_action"]


# --- The visit-log load ----------------------------------------------------

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_well_formed(actions: DataFrame) -> Column:
    """Ids present, a real calendar date and a real time in the declared formats."""
    date_ok = (F.col("date").rlike(DATE_TEXT)
               & F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd")).isNotNull())
    time_ok = (F.col("action_time").rlike(TIME_TEXT)
               & F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())
    return F.coalesce(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & date_ok & time_ok,
                      F.lit(False))


def load_visit_actions(raw: DataFrame, actions_path: str, quarantine_path: str) -> DataFrame:
    """Write well-formed actions partitioned by date (replacing the table) and quarantine the rest.

    Missing click ids become -1.  The rebalance hint lets adaptive execution
    size the write tasks: a busy date is split over several files, quiet
    dates are merged.
    """
    spark = raw.sparkSession
    ok = is_well_formed(raw)
    good = (raw.where(ok)
            .withColumn("click_category_id", F.coalesce("click_category_id", F.lit(-1)).cast("long"))
            .withColumn("click_product_id", F.coalesce("click_product_id", F.lit(-1)).cast("long")))
    good.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(actions_path)
    raw.where(~ok).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(schemas.USER_VISIT_ACTION).parquet(actions_path).select(*schemas.ACTION_COLUMNS)


def visit_action_load_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw visit log into the typed, date-partitioned action table."""
    root = target or new_work_dir(spark, "visit-actions")
    raw = spark.read.schema(schemas.USER_VISIT_ACTION).parquet(table_path(data_dir, "user_visit_action"))
    return load_visit_actions(raw, f"{root}/actions", f"{root}/quarantine")


def visit_log_audit_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Set faulty actions apart, with the names of their faults, and count each day's faults."""
    actions = read_table(spark, data_dir, "user_visit_action")
    path = target or new_work_dir(spark, "faulty-actions")
    dimensions = (read_table(spark, data_dir, name) for name in ("user_info", "product_info", "city_info"))
    audit.faulty_actions(actions, *dimensions).write.parquet(path)
    return audit.daily_faults(spark.read.parquet(path), actions)


def ad_log_publish_job(spark: SparkSession, data_dir: str, target: str | None = None,
                       kafka_brokers: str | None = None, topic: str = "ads_log") -> DataFrame:
    """Encode the topic's valid clicks back into lines and publish them.

    Each click is one message, whatever characters its fields hold.  Messages
    are written as rows of a Parquet folder and, given brokers, sent to Kafka
    without a key.  Returns the published lines.
    """
    path = target or new_work_dir(spark, "ad-lines")
    adlog.encode_clicks(adlog.parse_clicks(ads.records(spark, data_dir))).write.parquet(path)
    lines = spark.read.parquet(path)
    if kafka_brokers:
        adlog.publish_kafka(lines, kafka_brokers, topic)
    return lines


# --- Key-value publication -------------------------------------------------

HASH_SCHEMA_LONG = "hash_key string, field string, value bigint"
HASH_SCHEMA_TEXT = "hash_key string, field string, value string"


def render_user_ad_counters(counters: DataFrame) -> DataFrame:
    """Counters as ``user_ads_click:<day>`` hash entries ``<user>_<ad>``."""
    return counters.select(F.concat(F.lit("user_ads_click:"), F.col("day")).alias("hash_key"),
                           make_key("_", F.col("user_id"), F.col("ad_id")).alias("field"),
                           F.col("click_count").cast("long").alias("value"))


def render_click_totals(totals: DataFrame) -> DataFrame:
    """Totals as fields ``day:area:city:ad`` of the hash ``date:area:city:ads``."""
    return totals.select(F.lit("date:area:city:ads").alias("hash_key"),
                         make_key(":", F.col("day"), F.col("area"), F.col("city"), F.col("ad_id")).alias("field"),
                         F.col("click_count").cast("long").alias("value"))


def render_top_ads(json_rows: DataFrame) -> DataFrame:
    """Top-ads JSON as fields ``area`` of the hash ``area_top3_ads:<day>``."""
    return json_rows.select(F.concat(F.lit("area_top3_ads:"), F.col("day")).alias("hash_key"),
                            F.col("area").alias("field"), F.col("top_ads").alias("value"))


def render_blacklist(users: DataFrame) -> DataFrame:
    """Banned users as members of the set ``blacklist``."""
    return users.select(F.lit("blacklist").alias("set_key"), F.col("user_id").alias("member")).distinct()


FIELDS_LONG = Store("fields", HASH_SCHEMA_LONG, ("hash_key", "field"), "field", by_day=False)
FIELDS_TEXT = Store("fields", HASH_SCHEMA_TEXT, ("hash_key", "field"), "field", by_day=False)
MEMBERS = Store("members", "set_key string, member string", ("set_key", "member"), "member", by_day=False)


def _publish(rows: DataFrame, name: str, table: Store, store: str | None) -> DataFrame:
    """Upsert rows into the store and read back the newest value of every field.

    ``store`` is a lasting folder that successive runs share; without it the
    rows go to a new one.
    """
    spark = rows.sparkSession
    root = f"{store.rstrip('/')}/{name}" if store else new_work_dir(spark, f"kv-{name}")
    edition = Edition(spark, root, next_version(Folder(spark, root)))
    edition.change(table, rows)
    edition.commit()
    return read_store(spark, root, table)


def publish_user_ad_counters(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per-day user/ad counters as hash entries ``user_ads_click:<day>``."""
    rows = render_user_ad_counters(ads.user_ad_counters(spark, data_dir))
    return _publish(rows, "counters", FIELDS_LONG, store)


def publish_click_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running totals as fields of the hash ``date:area:city:ads``."""
    rows = render_click_totals(ads.ad_click_totals(spark, data_dir))
    return _publish(rows, "totals", FIELDS_LONG, store)


def publish_top_ads(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each day's top ads per area as JSON values of ``area_top3_ads:<day>``."""
    rows = render_top_ads(ads.area_top_ads_json(spark, data_dir))
    return _publish(rows, "top-ads", FIELDS_TEXT, store)


def publish_blacklist_set(spark: SparkSession, data_dir: str, threshold: int = 100, store: str | None = None) -> DataFrame:
    """Stored and threshold bans as members of the set ``blacklist``; members are only added."""
    stored = read_table(spark, data_dir, "banned_users")
    offenders = blacklist.ban_batches(ads.clicks_by_batch(spark, data_dir), threshold, listed=stored)
    members = render_blacklist(blacklist.merge_blacklist(stored, offenders))
    return _publish(members, "blacklist", MEMBERS, store)


def read_published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the key columns from published total fields; fields with stray ':' drop."""
    published = publish_click_totals(spark, data_dir)
    parts = split_key(F.col("field"), ":")
    return (published.where(F.size(parts) == 4)
            .select(parts[0].alias("day"), parts[1].alias("area"), parts[2].alias("city"),
                    parts[3].alias("ad_id"), F.col("value").alias("click_count")))


# --- DuckDB statements of the same results -------------------------------

PUBLISH_USER_AD_COUNTERS_SQL = ads.ADMITTED_CTE + """
SELECT 'user_ads_click:' || day AS hash_key, user_id || '_' || ad_id AS field, count(*) AS value
FROM admitted GROUP BY day, user_id, ad_id
"""

PUBLISH_CLICK_TOTALS_SQL = ads.ADMITTED_CTE + """
SELECT 'date:area:city:ads' AS hash_key, day || ':' || area || ':' || city || ':' || ad_id AS field,
       click_count AS value FROM totals
"""

PUBLISH_TOP_ADS_SQL = ads.ADMITTED_CTE + """
SELECT 'area_top3_ads:' || day AS hash_key, area AS field,
       '[' || string_agg('{' || to_json(ad_id) || ':' || CAST(click_count AS VARCHAR) || '}', ',' ORDER BY rank) || ']'
       AS value
FROM ranked GROUP BY day, area
"""

PUBLISH_BLACKLIST_SET_SQL = ads.CLICKS_CTE + """
, kept AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM banned_users))
, per AS (SELECT day, user_id, ad_id, batch, count(*) AS n FROM kept GROUP BY ALL)
, run AS (SELECT *, sum(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY batch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM per)
SELECT DISTINCT 'blacklist' AS set_key, user_id AS member
FROM (SELECT user_id FROM banned_users UNION SELECT user_id FROM run WHERE running >= 100)
"""

READ_PUBLISHED_TOTALS_SQL = ads.ADMITTED_CTE + """
SELECT * FROM totals WHERE strpos(area, ':') = 0 AND strpos(city, ':') = 0 AND strpos(ad_id, ':') = 0
  AND strpos(day, ':') = 0
"""

AD_LOG_PUBLISH_JOB_SQL = ads.CLICKS_CTE + """
SELECT CAST(ts AS VARCHAR) || ' ' || area || ' ' || city || ' ' || user_id || ' ' || ad_id AS line FROM clicks
"""

VISIT_ACTION_LOAD_JOB_SQL = """
SELECT date, user_id, session_id, page_id, action_time, search_keyword,
       coalesce(click_category_id, -1) AS click_category_id, coalesce(click_product_id, -1) AS click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM user_visit_action
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

VISIT_LOG_AUDIT_JOB_SQL = """
WITH groups AS (SELECT date, count(*) AS n FROM user_visit_action
                GROUP BY date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
                         order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id)
, faults AS (
  SELECT date, 'unknown_user' AS fault FROM user_visit_action WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM user_info)
  UNION ALL SELECT date, 'unknown_city' FROM user_visit_action WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_info)
  UNION ALL SELECT date, 'unknown_product' FROM user_visit_action
            WHERE click_product_id > 0 AND click_product_id NOT IN (SELECT product_id FROM product_info)
  UNION ALL SELECT date, 'wrong_day' FROM user_visit_action WHERE date IS DISTINCT FROM substr(action_time, 1, 10)
  UNION ALL SELECT date, 'repeated' FROM (SELECT date, unnest(range(n - 1)) FROM groups))
, days AS (SELECT date, count(*) AS day_rows FROM user_visit_action GROUP BY date)
SELECT f.date, fault, count(*) AS row_count, day_rows, count(*) / day_rows AS share
FROM faults f JOIN days d ON f.date IS NOT DISTINCT FROM d.date GROUP BY f.date, fault, day_rows
"""

SAVE_VISIT_ACTION_TABLE_SQL = "SELECT * FROM user_visit_action"

STORE_AREA_COUNT_INFO_SQL = ("SELECT area, product_name, clickcount, city_remark FROM ("
                             + AREA_TOP_PRODUCTS_SQL + ")")
