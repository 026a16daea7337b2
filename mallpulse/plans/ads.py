"""Ad-click reports in batch form: parsing, blacklist replay, totals and top ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import adclicks, blacklist
from ..operators.ranking import top_n
from ..sources import adlog
from ..session import materialize
from ..sources.tables import read_table

THRESHOLD = 100
BATCH_MS = 5000


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topic records of the folder's ads_log."""
    return adlog.distinct_records(read_table(spark, data_dir, "ads_log"))


def clicks_by_batch(spark: SparkSession, data_dir: str, batch_ms: int = BATCH_MS) -> DataFrame:
    """Valid distinct clicks with their micro-batch number."""
    return blacklist.with_batch(adlog.parse_clicks(records(spark, data_dir)), batch_ms)


def clicks(spark: SparkSession, data_dir: str, batch_ms: int = BATCH_MS) -> DataFrame:
    """:func:`clicks_by_batch`, written once.

    Splitting clicks by the blacklist reads them twice (for the bans, then for the admitted
    rows), so the scan and de-duplication of the log happen only once.
    """
    return materialize(clicks_by_batch(spark, data_dir, batch_ms), "ad-clicks")


def parse_ads_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks of the valid topic records, one per (partition, offset)."""
    return adlog.parse_clicks(records(spark, data_dir)).select(
        "topic_partition", "log_offset", "ingest_time", "ts", "day", "area", "city", "user_id", "ad_id")


def ads_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not parse, with their raw value."""
    return adlog.rejects(records(spark, data_dir))


def user_ad_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, user and ad before any blacklist."""
    return adclicks.user_ad_daily_clicks(adlog.parse_clicks(records(spark, data_dir)))


def ad_blacklist(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                 batch_ms: int = BATCH_MS) -> DataFrame:
    """(user_id, ban_batch) of users the click threshold bans."""
    return blacklist.ban_batches(clicks_by_batch(spark, data_dir, batch_ms), threshold)


def admitted(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
             batch_ms: int = BATCH_MS, listed: DataFrame | None = None) -> DataFrame:
    """Clicks that pass the blacklist.

    Each keeps its batch and its user's ban batch (NULL if never banned).
    """
    return blacklist.admitted_clicks(clicks(spark, data_dir, batch_ms), threshold, listed)


def admitted_ad_clicks(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                       batch_ms: int = BATCH_MS) -> DataFrame:
    """Clicks that pass the blacklist, with their batch."""
    return admitted(spark, data_dir, threshold, batch_ms).select(
        "topic_partition", "log_offset", "batch", "ts", "day", "area", "city", "user_id", "ad_id")


def dropped_ad_clicks(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                      batch_ms: int = BATCH_MS) -> DataFrame:
    """Clicks withheld because their user was banned in an earlier batch."""
    return blacklist.dropped_clicks(clicks(spark, data_dir, batch_ms), threshold).select(
        "topic_partition", "log_offset", "batch", "ban_batch", "day", "user_id", "ad_id")


def user_ad_counters(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                     batch_ms: int = BATCH_MS) -> DataFrame:
    """Final per-day counters of admitted clicks per user and ad."""
    return blacklist.user_ad_counters(admitted(spark, data_dir, threshold, batch_ms))


def clicks_without_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks minus those of users on the stored ban list (exact match)."""
    listed = read_table(spark, data_dir, "banned_users")
    return blacklist.exclude_listed(adlog.parse_clicks(records(spark, data_dir)), listed).select(
        "topic_partition", "log_offset", "ts", "area", "city", "user_id", "ad_id")


def merge_blacklist(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                    batch_ms: int = BATCH_MS) -> DataFrame:
    """Stored bans together with the users the click threshold bans."""
    stored = read_table(spark, data_dir, "banned_users")
    return blacklist.merge_blacklist(stored, ad_blacklist(spark, data_dir, threshold, batch_ms))


def ad_click_totals(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                    batch_ms: int = BATCH_MS) -> DataFrame:
    """Admitted clicks per day, area, city and ad."""
    return adclicks.click_totals(admitted(spark, data_dir, threshold, batch_ms))


def ad_click_totals_changes(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                            batch_ms: int = BATCH_MS) -> DataFrame:
    """The per-batch change feed of running totals, with absolute values."""
    return adclicks.total_changes(admitted(spark, data_dir, threshold, batch_ms))


def area_ad_daily_clicks(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                         batch_ms: int = BATCH_MS) -> DataFrame:
    """Admitted clicks per day, area and ad."""
    return adclicks.area_ad_clicks(ad_click_totals(spark, data_dir, threshold, batch_ms))


def area_top_ads(spark: SparkSession, data_dir: str, n: int = 3, threshold: int = THRESHOLD,
                 batch_ms: int = BATCH_MS) -> DataFrame:
    """The n most clicked ads per day and area."""
    return adclicks.area_top_ads(area_ad_daily_clicks(spark, data_dir, threshold, batch_ms), n)


def city_top_ads(spark: SparkSession, data_dir: str, n: int = 3, threshold: int = THRESHOLD,
                 batch_ms: int = BATCH_MS) -> DataFrame:
    """The n most clicked ads per day, area and city among admitted clicks, ranked 1..n."""
    totals = ad_click_totals(spark, data_dir, threshold, batch_ms)
    ranked = top_n(totals, [F.col("click_count").desc(), F.col("ad_id").asc()], n,
                   partition_by=["day", "area", "city"], rank_col="rank")
    return ranked.select("day", "area", "city", F.col("rank").cast("int").alias("rank"), "ad_id", "click_count")


def area_top_ads_json(spark: SparkSession, data_dir: str, n: int = 3, threshold: int = THRESHOLD,
                      batch_ms: int = BATCH_MS) -> DataFrame:
    """Each day's and area's top ads as a JSON array."""
    return adclicks.top_ads_json(area_top_ads(spark, data_dir, n, threshold, batch_ms))


def top_ads_by_day(spark: SparkSession, data_dir: str, n: int = 3, threshold: int = THRESHOLD,
                   batch_ms: int = BATCH_MS) -> DataFrame:
    """One map per day from area to its top-ads JSON."""
    return adclicks.top_ads_by_day(area_top_ads_json(spark, data_dir, n, threshold, batch_ms))


def approx_unique_ad_users(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per day, area and ad, before any blacklist."""
    return adclicks.approx_unique_users(adlog.parse_clicks(records(spark, data_dir)), lg_config_k)


# --- DuckDB statements of the same results -------------------------------

# Valid distinct clicks with their 5-second ingest batch.
CLICKS_CTE = """
WITH rec AS (
  SELECT DISTINCT ON (topic_partition, log_offset) value, topic_partition, log_offset, ingest_time
  FROM ads_log
), fld AS (
  SELECT topic_partition, log_offset, ingest_time, value,
         string_split(CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1)
                           ELSE value END, ' ') AS f
  FROM rec
), chk AS (
  SELECT *, (len(f) >= 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
             AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) AS ok
  FROM fld
), clicks AS (
  SELECT topic_partition, log_offset, ingest_time,
         TRY_CAST(f[1] AS BIGINT) AS ts,
         CAST(DATE '1970-01-01' + CAST(floor(TRY_CAST(f[1] AS BIGINT) / 86400000) AS INTEGER) AS VARCHAR) AS day,
         f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id,
         CAST(epoch_us(ingest_time) // 5000000 AS BIGINT) AS batch
  FROM chk WHERE ok
)
"""

# Bans and admitted clicks under the 100-clicks-per-day-and-ad rule.
ADMITTED_CTE = CLICKS_CTE + """
, per AS (SELECT day, user_id, ad_id, batch, count(*) AS n FROM clicks GROUP BY ALL)
, run AS (SELECT *, sum(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY batch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM per)
, bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE running >= 100 GROUP BY user_id)
, admitted AS (SELECT c.* FROM clicks c LEFT JOIN bans b USING (user_id)
               WHERE b.ban_batch IS NULL OR c.batch <= b.ban_batch)
, totals AS (SELECT day, area, city, ad_id, count(*) AS click_count FROM admitted GROUP BY ALL)
, area_ads AS (SELECT day, area, ad_id, sum(click_count) AS click_count FROM totals GROUP BY ALL)
, ranked AS (SELECT day, area, CAST(row_number() OVER (PARTITION BY day, area
                   ORDER BY click_count DESC, ad_id ASC) AS INTEGER) AS rank, ad_id, click_count
             FROM area_ads QUALIFY rank <= 3)
"""

PARSE_ADS_LOG_SQL = CLICKS_CTE + """
SELECT topic_partition, log_offset, ingest_time, ts, day, area, city, user_id, ad_id FROM clicks
"""

ADS_LOG_REJECTS_SQL = CLICKS_CTE + """
SELECT topic_partition, log_offset, value FROM chk WHERE NOT coalesce(ok, false)
"""

USER_AD_DAILY_CLICKS_SQL = CLICKS_CTE + """
SELECT day, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
"""

AD_BLACKLIST_SQL = ADMITTED_CTE + "SELECT user_id, ban_batch FROM bans"

ADMITTED_AD_CLICKS_SQL = ADMITTED_CTE + """
SELECT topic_partition, log_offset, batch, ts, day, area, city, user_id, ad_id FROM admitted
"""

DROPPED_AD_CLICKS_SQL = ADMITTED_CTE + """
SELECT c.topic_partition, c.log_offset, c.batch, b.ban_batch, c.day, c.user_id, c.ad_id
FROM clicks c JOIN bans b USING (user_id) WHERE c.batch > b.ban_batch
"""

USER_AD_COUNTERS_SQL = ADMITTED_CTE + """
SELECT day, user_id, ad_id, count(*) AS click_count FROM admitted GROUP BY ALL
"""

CLICKS_WITHOUT_LISTED_USERS_SQL = CLICKS_CTE + """
SELECT topic_partition, log_offset, ts, area, city, user_id, ad_id FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM banned_users WHERE user_id IS NOT NULL)
"""

MERGE_BLACKLIST_SQL = ADMITTED_CTE + """
SELECT user_id FROM banned_users UNION SELECT user_id FROM bans
"""

AD_CLICK_TOTALS_SQL = ADMITTED_CTE + "SELECT * FROM totals"

AD_CLICK_TOTALS_CHANGES_SQL = ADMITTED_CTE + """
, pb AS (SELECT batch, day, area, city, ad_id, count(*) AS n FROM admitted GROUP BY ALL)
SELECT batch, day, area, city, ad_id,
       CAST(sum(n) OVER (PARTITION BY day, area, city, ad_id ORDER BY batch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS click_count
FROM pb
"""

AREA_AD_DAILY_CLICKS_SQL = ADMITTED_CTE + "SELECT * FROM area_ads"

AREA_TOP_ADS_SQL = ADMITTED_CTE + "SELECT * FROM ranked"

CITY_TOP_ADS_SQL = ADMITTED_CTE + """
SELECT day, area, city, CAST(row_number() OVER (PARTITION BY day, area, city
       ORDER BY click_count DESC, ad_id ASC) AS INTEGER) AS rank, ad_id, click_count
FROM totals QUALIFY rank <= 3
"""

TOP_ADS_BY_DAY_SQL = ADMITTED_CTE + """
, js AS (
  SELECT day, area,
         '[' || string_agg('{' || to_json(ad_id) || ':' || CAST(click_count AS VARCHAR) || '}', ',' ORDER BY rank) || ']'
         AS top_ads
  FROM ranked GROUP BY day, area
)
SELECT day, map_from_entries(list({'k': area, 'v': top_ads} ORDER BY area)) AS areas FROM js GROUP BY day
"""

AREA_TOP_ADS_JSON_SQL = ADMITTED_CTE + """
SELECT day, area,
       '[' || string_agg('{' || to_json(ad_id) || ':' || CAST(click_count AS VARCHAR) || '}', ',' ORDER BY rank) || ']'
       AS top_ads
FROM ranked GROUP BY day, area
"""
