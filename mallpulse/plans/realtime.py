"""The ad-click stream jobs, run over a data folder's topic records.

Each function streams the ``ads_log`` records of ``data_dir`` through the job in
several micro-batches, in a fresh folder below the session's shared folder, and
returns the job's final published state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import MS_PER_DAY
from ..session import new_work_dir
from ..sources import adlog
from ..sources.tables import read_table
from ..streaming import ingest, listed, realtime, trend, watermark
from ..streaming.realtime import AdsJobLayout, AdsRules
from .ads import ADMITTED_CTE, CLICKS_CTE
from .jobs import render_blacklist, render_click_totals, render_top_ads, render_user_ad_counters

THRESHOLD = 100
BATCH_MS = 5000
WATERMARK_DELAY_MS = 2 * 3600 * 1000
#: Parts of the topic that a replay takes one after the other.
PARTS = 3
CLICK_COLUMNS = ["topic_partition", "log_offset", "batch", "ts", "day", "area", "city", "user_id", "ad_id"]


def record_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's ads_log records as a file stream."""
    return adlog.read_records_stream(spark, adlog.table_stream_source(data_dir), max_files_per_trigger)


def ingest_cuts(records: DataFrame, width_ms: int | None = None) -> list[Column]:
    """Conditions that cut a topic by ingest time: into stretches of ``width_ms`` since the epoch, or ``PARTS`` equal ones.

    Without records there is one cut, which takes nothing.
    """
    first, last = records.select(F.min(F.unix_millis("ingest_time")), F.max(F.unix_millis("ingest_time"))).first()
    if first is None:
        return [F.lit(False)]
    marks = range(first // width_ms * width_ms + width_ms, last + 1, width_ms) if width_ms else [first + (last - first) * i // PARTS for i in range(1, PARTS)]
    marks = [F.timestamp_millis(F.lit(ms)) for ms in sorted(set(marks))]
    time = F.col("ingest_time")
    return [(time >= low if low is not None else F.lit(True)) & (time < high if high is not None else F.lit(True)) for low, high in zip([None, *marks], [*marks, None])]


def stored_bans(data_dir: str) -> Callable[[SparkSession], DataFrame]:
    """Reads the ban list that is kept outside the stream."""
    return lambda spark: read_table(spark, data_dir, "banned_users").select("user_id")


def run_job(spark: SparkSession, data_dir: str, **rules) -> AdsJobLayout:
    """Run the ad-click job with some :class:`AdsRules` over the folder's records; returns where it published."""
    layout = AdsJobLayout(new_work_dir(spark, "ads-job"))
    records = read_table(spark, data_dir, "ads_log")
    realtime.replay_topic(spark, records, ingest_cuts(records), layout, AdsRules(**rules))
    return layout


def realtime_ads_job(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                     batch_ms: int = BATCH_MS) -> DataFrame:
    """The full stream job, starting from the stored ban list; final running totals."""
    return realtime.final_totals(spark, run_job(spark, data_dir, threshold=threshold, batch_ms=batch_ms, listed=stored_bans(data_dir)))


def realtime_ads_restart(spark: SparkSession, data_dir: str, stop_after: int = 1) -> DataFrame:
    """Final running totals of a job that stops after some micro-batches and is started again from its saved progress."""
    layout, rules = AdsJobLayout(new_work_dir(spark, "ads-restart")), AdsRules(listed=stored_bans(data_dir))
    records = read_table(spark, data_dir, "ads_log")
    cuts = ingest_cuts(records)
    realtime.replay_topic(spark, records, cuts[:stop_after], layout, rules, ended=False)
    realtime.replay_topic(spark, records, cuts, layout, rules)
    return realtime.final_totals(spark, layout)


def ads_archive_job(spark: SparkSession, data_dir: str, archive_after_ms: int = MS_PER_DAY) -> DataFrame:
    """Running totals of the live store and of the archive, to which days move a day of ingest time after their end."""
    layout = run_job(spark, data_dir, listed=stored_bans(data_dir), archive_after_ms=archive_after_ms)
    live, archive = (realtime.final_totals(spark, layout, archived).withColumn("archived", F.lit(archived)) for archived in (False, True))
    return live.unionByName(archive)


def ads_serving_store_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The serving store (hash_key, field, value) after one run of the job for each ingest day.

    ``store`` is a lasting folder.  Each run goes on from what the last one left
    there, and a day that is done isn't run again.  Members of the set
    ``blacklist`` are fields without a value.
    """
    layout, rules = AdsJobLayout(store or new_work_dir(spark, "serving-store")), AdsRules(listed=stored_bans(data_dir))
    records = read_table(spark, data_dir, "ads_log")
    days = ingest_cuts(records, MS_PER_DAY)
    for day in range(1, len(days) + 1):
        realtime.replay_topic(spark, records, days[:day], layout, rules, ended=day == len(days))
    counts = render_user_ad_counters(realtime.final_counters(spark, layout)).unionByName(render_click_totals(realtime.final_totals(spark, layout)))
    counts = counts.groupBy("hash_key", "field").agg(F.sum("value").cast("string").alias("value"))  # names that hold separators can meet in one field
    bans = render_blacklist(realtime.final_bans(spark, layout)).toDF("hash_key", "field").withColumn("value", F.lit(""))
    return counts.unionByName(render_top_ads(realtime.final_top_ads(spark, layout))).unionByName(bans)


def stream_ad_click_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted clicks per ad and minute, and those of the hour up to it."""
    return trend.final_trend(spark, run_job(spark, data_dir, also=(trend.publish_trend,)).root)


def stream_ad_blacklist(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                        batch_ms: int = BATCH_MS) -> DataFrame:
    """The ban list the stream builds from an empty start, with each ban's batch."""
    return realtime.final_bans(spark, run_job(spark, data_dir, threshold=threshold, batch_ms=batch_ms))


def stream_admitted_clicks(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                           batch_ms: int = BATCH_MS) -> DataFrame:
    """The admitted-click table the stream appends to."""
    layout = run_job(spark, data_dir, threshold=threshold, batch_ms=batch_ms)
    return realtime.admitted_table(spark, layout).select(*CLICK_COLUMNS)


def stream_user_ad_counters(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                            batch_ms: int = BATCH_MS) -> DataFrame:
    """The published per-day user and ad counters after the last batch."""
    return realtime.final_counters(spark, run_job(spark, data_dir, threshold=threshold, batch_ms=batch_ms))


def stream_ad_click_totals(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                           batch_ms: int = BATCH_MS) -> DataFrame:
    """The published running totals after the last batch."""
    return realtime.final_totals(spark, run_job(spark, data_dir, threshold=threshold, batch_ms=batch_ms))


def stream_area_top_ads(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                        batch_ms: int = BATCH_MS) -> DataFrame:
    """The published top-ads JSON per day and area after the last batch."""
    return realtime.final_top_ads(spark, run_job(spark, data_dir, threshold=threshold, batch_ms=batch_ms))


def stream_drop_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that pass a ban list re-read for every micro-batch."""
    root = new_work_dir(spark, "drop-listed")
    q = listed.start_drop_listed(record_stream(spark, data_dir),
                                 lambda s: read_table(s, data_dir, "banned_users"),
                                 f"{root}/kept", f"{root}/checkpoint")
    q.awaitTermination()
    return listed.read_kept(spark, f"{root}/kept").drop("version")


def stream_ad_click_totals_watermarked(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                                       batch_ms: int = BATCH_MS,
                                       delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Running totals that stop updating a day once the watermark passes its end."""
    layout = run_job(spark, data_dir, threshold=threshold, batch_ms=batch_ms, also=(watermark.publish_watermarked(delay_ms),))
    return watermark.final_watermarked_totals(spark, layout.root)


def ads_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the day-partitioned click table; returns its content."""
    root = new_work_dir(spark, "ads-ingest")
    clicks_q, bad_q = ingest.start_ingest(record_stream(spark, data_dir), f"{root}/clicks",
                                          f"{root}/quarantine", f"{root}/checkpoints")
    clicks_q.awaitTermination()
    bad_q.awaitTermination()
    return ingest.read_click_table(spark, f"{root}/clicks").select(
        "topic_partition", "log_offset", "ts", "day", "area", "city", "user_id", "ad_id")


# --- DuckDB statements of the same results -------------------------------

# Bans start from the stored list; listed users' clicks never count.
WITHOUT_LISTED_CTE = CLICKS_CTE + """
, kept AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM banned_users))
, per AS (SELECT day, user_id, ad_id, batch, count(*) AS n FROM kept GROUP BY ALL)
, run AS (SELECT *, sum(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY batch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM per)
, bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE running >= 100 GROUP BY user_id)
, admitted AS (SELECT k.* FROM kept k LEFT JOIN bans b USING (user_id) WHERE b.ban_batch IS NULL OR k.batch <= b.ban_batch)
"""

REALTIME_ADS_JOB_SQL = WITHOUT_LISTED_CTE + """
SELECT day, area, city, ad_id, count(*) AS click_count FROM admitted GROUP BY ALL
"""

STREAM_AD_CLICK_TOTALS_WATERMARKED_SQL = ADMITTED_CTE + """
, bmax AS (SELECT batch, max(ts) AS max_ts FROM clicks GROUP BY batch)
, marks AS (SELECT batch, max(max_ts) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          - 7200000 AS wm FROM bmax)
SELECT day, area, city, ad_id, count(*) AS click_count
FROM admitted a LEFT JOIN marks m USING (batch)
WHERE m.wm IS NULL OR (floor(a.ts / 86400000) + 1) * 86400000 > m.wm
GROUP BY ALL
"""

# A day is archived once a record arrives a day or more after its end.
ADS_ARCHIVE_JOB_SQL = f"""
WITH totals AS ({REALTIME_ADS_JOB_SQL})
SELECT *, epoch(day::DATE) + 2 * 86400 <= (SELECT max(epoch(ingest_time)) FROM ads_log) AS archived FROM totals
"""

ADS_SERVING_STORE_JOB_SQL = WITHOUT_LISTED_CTE + """
, sums AS (SELECT day, area, ad_id, count(*) AS n FROM admitted GROUP BY ALL)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY n DESC, ad_id) AS place FROM sums)
, fields AS (SELECT 'user_ads_click:' || day AS hash_key, user_id || '_' || ad_id AS field FROM admitted
             UNION ALL SELECT 'date:area:city:ads', day || ':' || area || ':' || city || ':' || ad_id FROM admitted)
SELECT hash_key, field, CAST(count(*) AS VARCHAR) AS value FROM fields GROUP BY ALL
UNION ALL
SELECT 'area_top3_ads:' || day, area, '[' || string_agg('{' || to_json(ad_id) || ':' || n || '}', ',' ORDER BY place) || ']'
FROM ranked WHERE place <= 3 GROUP BY day, area
UNION ALL
SELECT 'blacklist', user_id, '' FROM (SELECT user_id FROM bans UNION SELECT user_id FROM banned_users)
"""

STREAM_AD_CLICK_TREND_SQL = ADMITTED_CTE + """
, minutes AS (SELECT ad_id, CAST(floor(ts / 60000) AS BIGINT) AS minute, count(*) AS click_count FROM admitted GROUP BY ALL)
SELECT *, CAST(sum(click_count) OVER (PARTITION BY ad_id ORDER BY minute RANGE BETWEEN 59 PRECEDING AND CURRENT ROW) AS BIGINT) AS last_hour_clicks
FROM minutes
"""

ADS_LOG_INGEST_JOB_SQL = CLICKS_CTE + """
SELECT topic_partition, log_offset, ts, day, area, city, user_id, ad_id FROM clicks
"""
