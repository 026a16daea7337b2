"""The ad-click stream job.

One streaming query drops redelivered topic records by position and hands each
micro-batch to :func:`process_batch`, which

* stores the records, parsed, or with their raw text where they are no click;
* admits or drops the clicks of every rule batch that is finished by now;
* publishes the changed user and ad counters, bans, running totals and top ads.

All stores belong to one edition per micro-batch (:mod:`mallpulse.sources.editions`).
It is committed last, so a stop at any point is made good by doing the micro-batch
again.  Values are absolute.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.adlog import is_valid_line, parsed_columns
from ..operators import adclicks
from ..operators.blacklist import COUNTER_KEY, with_batch
from ..sources import adlog
from ..sources.editions import Edition, Folder, Run, Store, day_of, newest_edition, read_appended, read_store
from .gate import BEFORE_ALL, crowded_shares, finished_below, flag_clicks, same_key

CLICK_SCHEMA = ("topic_partition int, log_offset bigint, batch bigint, ts bigint, day string, area string, "
                "city string, user_id string, ad_id string")
ARRIVAL_SCHEMA = f"{CLICK_SCHEMA}, value string, valid boolean"
FLAGGED_SCHEMA = f"{CLICK_SCHEMA}, admitted boolean, counter bigint, ban_batch bigint"

COUNTERS = Store("counters", "day string, user_id string, ad_id string, click_count bigint", tuple(COUNTER_KEY), "user_id")
BANS = Store("bans", "user_id string, ban_batch bigint", ("user_id",), "user_id", by_day=False)
TOTALS = Store("totals", "day string, area string, city string, ad_id string, click_count bigint", tuple(adclicks.TOTAL_KEY), "area")
AREA_ADS = Store("area_ads", "day string, area string, ad_id string, click_count bigint", ("day", "area", "ad_id"), "area")
TOP_ADS = Store("top_ads", "day string, area string, top_ads string", ("day", "area"), "area")
DAILY = (COUNTERS, TOTALS, AREA_ADS, TOP_ADS)


@dataclass(frozen=True)
class AdsJobLayout:
    """The folder of one ad-click job: its tables, editions and the query's checkpoint."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")


@dataclass(frozen=True)
class AdsRules:
    """What the job does with the clicks.

    ``listed`` gives the bans kept outside the stream and is asked again for every
    micro-batch, so new entries act without a restart.  Its rows have a ``user_id``
    and may have a ``ban_batch``, the last batch in which the user still counts.

    Given the topic's number of ``partitions``, a rule batch is decided as soon as all
    of them have passed it.  None waits longer than ``idle_ms`` of ingest time for
    another, and without the number every batch waits that long.

    A day is archived ``archive_after_ms`` of ingest time after its end, if given;
    late clicks then still correct it.  ``shares`` is the number of slots that a
    day's counters are dealt to.  Where a small share of the users has more than
    ``busy_above`` clicks in a micro-batch, these are decided from counts, so that no
    task holds all clicks of a very busy user.  ``also`` are further publishers,
    called with the decided clicks of each micro-batch and its edition.
    """

    threshold: int = 100
    batch_ms: int = 5000
    top: int = 3
    partitions: int | None = None
    idle_ms: int = 600_000
    archive_after_ms: int | None = None
    shares: int = 4
    busy_above: int = 500_000
    listed: Callable[[SparkSession], DataFrame] | None = None
    also: tuple[Callable[[DataFrame, Edition], None], ...] = ()


def parse_arrivals(records: DataFrame, batch_ms: int) -> DataFrame:
    """Every record with its rule batch: parsed if ``valid``, else with its raw value."""
    fields = F.col("_fields")
    parsed = with_batch(adlog.with_fields(records), batch_ms).withColumn("valid", is_valid_line(fields))
    return parsed.select("topic_partition", "log_offset", "batch",
                         *parsed_columns(fields), F.when(~F.col("valid"), F.col("value")).alias("value"), "valid")


def known_bans(edition: Edition, rules: AdsRules, slots: list[str]) -> DataFrame:
    """(user_id, ban_batch) of bans that earlier micro-batches found or that are kept outside."""
    if rules.listed is None:
        return edition.read(BANS, slots)
    listed = rules.listed(edition.spark)
    since = F.coalesce("ban_batch", F.lit(BEFORE_ALL)) if "ban_batch" in listed.columns else F.lit(BEFORE_ALL)
    return (edition.read(BANS).unionByName(listed.select("user_id", since.alias("ban_batch")))
            .groupBy("user_id").agg(F.min("ban_batch").alias("ban_batch")))


def finished_clicks(arrived: DataFrame, edition: Edition, rules: AdsRules, ended: bool) -> DataFrame:
    """The clicks that can be decided now: of those that ``arrived`` and those held back so far.

    Clicks held back stay where earlier editions stored them; the edition's state
    names these and the batch up to which theirs are decided.
    """
    state = edition.state
    newest, waiting, decided = state.setdefault("newest", {}), state.setdefault("waiting", {}), state.get("decided")
    arrivals = edition.append("arrivals", arrived.sortWithinPartitions("batch"))  # so that later reads skip to what was held back
    last = None
    for partition, batch, click_batch in arrivals.groupBy("topic_partition").agg(F.max("batch"), F.max(F.when(F.col("valid"), F.col("batch")))).collect():
        newest[str(partition)] = max(batch, newest.get(str(partition), batch))
        last = max((b for b in (last, click_batch) if b is not None), default=None)
    below = max(newest.values(), default=-1) + 1 if ended else finished_below(newest, rules.partitions, rules.idle_ms // rules.batch_ms)
    if below is None:
        return arrivals.where(F.lit(False)).drop("value", "valid")
    clicks = arrivals.where(F.col("valid") & (F.col("batch") < below))
    for stamp in waiting:
        held = edition.appended("arrivals", stamp, ARRIVAL_SCHEMA).where(F.col("valid") & (F.col("batch") < below))
        clicks = clicks.unionByName(held if decided is None else held.where(F.col("batch") >= decided))
    state["waiting"] = {stamp: b for stamp, b in {**waiting, edition.stamp: last}.items() if b is not None and b >= below}
    state["decided"] = max(below, decided or below)
    return clicks.drop("value", "valid")


def process_batch(arrived: DataFrame, version: int, layout: AdsJobLayout, rules: AdsRules,
                  ended: bool = False, run: Run | None = None) -> None:
    """Decide all rule batches that ``arrived`` finishes, and publish what they change.

    With ``ended``, every batch counts as finished.  A version whose edition exists
    is over and isn't done again.
    """
    edition = Edition(arrived.sparkSession, layout.root, version, rules.shares, run)
    if edition.done:
        return
    finished = finished_clicks(arrived, edition, rules, ended)
    touched = edition.touched(finished, COUNTERS, BANS, TOTALS)
    if touched["bans"]:
        edition.reopen(map(day_of, touched["counters"]))
        bans = known_bans(edition, rules, touched["bans"])
        crowded = crowded_shares(finished, rules.busy_above)
        clicks = edition.append("clicks", flag_clicks(finished, edition.read(COUNTERS, touched["counters"]), bans, rules.threshold, crowded))
        admitted = adclicks.click_totals(clicks.where("admitted"))

        def publish_totals() -> None:
            changed = add_counts(admitted, TOTALS, edition, touched["totals"])
            publish_top_ads(sum_areas(changed, edition, touched["totals"]), edition, touched["totals"], rules.top)

        run_together(
            publish_totals,
            lambda: publish_bans(clicks, bans if rules.listed else None, edition, touched["bans"]),
            lambda: edition.change(COUNTERS, closing_counters(clicks, bool(crowded))))
        for publish in rules.also:
            publish(clicks, edition)
    if rules.archive_after_ms is not None and edition.state["newest"]:
        edition.archive(DAILY, days_before(max(edition.state["newest"].values()) * rules.batch_ms - rules.archive_after_ms))
    edition.commit()


def run_together(*steps: Callable[[], object]) -> None:
    """Run steps that write to different stores side by side: each is small and leaves most of the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(step) for step in steps]:
            step.result()


def days_before(ms: int) -> Callable[[str], bool]:
    """Whether a day, as text, had ended by some epoch milliseconds.  Days of five-digit years start with a sign and have not."""
    today = str((datetime(1970, 1, 1) + timedelta(milliseconds=ms)).date())
    return lambda day: "0" <= day[:1] <= "9" and day < today


def publish_bans(clicks: DataFrame, listed: DataFrame | None, edition: Edition, slots: list[str]) -> None:
    """Store the bans that decided ``clicks`` hold and those that came from outside, unless they are known."""
    found = clicks.where("ban_batch IS NOT NULL").select("user_id", "ban_batch")
    if listed is not None:
        found = found.unionByName(listed)
    stored = edition.read(BANS, None if listed is not None else slots)
    edition.change(BANS, found.groupBy("user_id").agg(F.min("ban_batch").alias("ban_batch")).join(stored, ["user_id", "ban_batch"], "left_anti"))


def add_counts(added: DataFrame, store: Store, edition: Edition, slots: list[str]) -> DataFrame:
    """Add to a store's ``click_count``; returns the changed rows."""
    rows = added.withColumn("fresh", F.lit(True)).unionByName(edition.read(store, slots).withColumn("fresh", F.lit(False)))
    sums = rows.groupBy(*store.keys).agg(F.sum("click_count").alias("click_count"), F.bool_or("fresh").alias("fresh"))
    return edition.change(store, sums.where("fresh").drop("fresh"))


def closing_counters(clicks: DataFrame, repeated: bool) -> DataFrame:
    """The counters that flagged ``clicks`` leave; ``repeated`` says that several clicks may close one."""
    counters = clicks.where("closes").select(*COUNTER_KEY, F.col("counter").alias("click_count"))
    return counters.distinct() if repeated else counters


def sum_areas(changed: DataFrame, edition: Edition, slots: list[str]) -> DataFrame:
    """Sum over cities the totals of every day, area and ad in which some ``changed``; returns the stored sums.

    A slot holds all cities of its areas, so the clicks need not be counted again.
    """
    totals = edition.read(TOTALS, slots)
    return edition.change(AREA_ADS, adclicks.area_ad_clicks(totals.join(changed, same_key(totals, changed, ["day", "area", "ad_id"]), "left_semi")))


def publish_top_ads(changed: DataFrame, edition: Edition, slots: list[str], n: int) -> None:
    """Rank the ads of every day and area in which sums ``changed``."""
    sums = edition.read(AREA_ADS, slots)
    sums = sums.join(changed, same_key(sums, changed, ["day", "area"]), "left_semi")
    edition.change(TOP_ADS, adclicks.top_ads_json(adclicks.area_top_ads(sums, n)))


def start_job(records: DataFrame, layout: AdsJobLayout, rules: AdsRules, trigger: dict, dedup_horizon: str | None = None):
    """Start the query over a stream of topic records; even versions belong to its micro-batches."""
    distinct = (records.withWatermark("ingest_time", dedup_horizon).dropDuplicatesWithinWatermark(adlog.RECORD_KEY) if dedup_horizon
                else adlog.distinct_stream_records(records))
    run = Run()
    return (parse_arrivals(distinct, rules.batch_ms).writeStream
            .foreachBatch(lambda arrived, number: process_batch(arrived, 2 * number, layout, rules, run=run))
            .option("checkpointLocation", layout.checkpoint).trigger(**trigger).start())


def end_topic(spark: SparkSession, layout: AdsJobLayout, rules: AdsRules) -> None:
    """Decide the clicks still held back, once the topic's last record has been read.

    Takes the odd version after the newest micro-batch.  Records of a later rule
    batch may still follow; the job can then go on.
    """
    newest = newest_edition(Folder(spark, layout.root))
    process_batch(spark.createDataFrame([], ARRIVAL_SCHEMA), (newest or 0) | 1, layout, rules, ended=True)


def run_ads_job(spark: SparkSession, records: DataFrame, layout: AdsJobLayout, rules: AdsRules | None = None,
                trigger: dict | None = None, dedup_horizon: str | None = None, ended: bool = True,
                wait: bool = True):
    """Run the ad-click job over a stream of topic records, from its saved progress.

    With the default ``availableNow`` trigger the query drains what is there and
    stops.  ``ended`` then says that no record of a rule batch seen so far will
    follow; otherwise clicks of unfinished batches wait for the next run.  With
    ``wait=False`` and a processing-time trigger the query is started and returned.
    """
    rules = rules or AdsRules()
    query = start_job(records, layout, rules, trigger or {"availableNow": True}, dedup_horizon)
    if wait:
        query.awaitTermination()
        if ended:
            end_topic(spark, layout, rules)
    return query


def replay_topic(spark: SparkSession, records: DataFrame, cuts: list[Column], layout: AdsJobLayout,
                 rules: AdsRules | None = None, ended: bool = True) -> None:
    """Run the job over a bounded table of topic records, one micro-batch to each of ``cuts``.

    A cut is a condition on ``ingest_time``, which reaches the table's scan, so
    each micro-batch reads its part and nothing is copied.  Together the cuts take
    every record once, redeliveries with their originals.  A later call with the same
    cuts and some more goes on after those that are done.  With ``ended``, the last
    micro-batch also decides what has been held back.
    """
    rules, run = rules or AdsRules(), Run()
    ticks = layout.path("ticks")
    offered = len(Folder(spark, ticks).names(""))
    for number in range(offered, len(cuts)):  # each makes the query take one more micro-batch
        spark.range(1).coalesce(1).write.parquet(f"{ticks}/{number}")

    def take(_: DataFrame, number: int) -> None:
        process_batch(parse_arrivals(adlog.distinct_records(records.where(cuts[number])), rules.batch_ms), 2 * number, layout, rules,
                      ended and number == len(cuts) - 1, run)

    (spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(f"{ticks}/*/*.parquet").writeStream.foreachBatch(take)
     .option("checkpointLocation", layout.checkpoint).trigger(availableNow=True).start().awaitTermination())


# --- Reading the job's published state -----------------------------------

def final_totals(spark: SparkSession, layout: AdsJobLayout, archived: bool | None = None) -> DataFrame:
    """The newest published running total of every (day, area, city, ad), or only those of days that are or aren't archived."""
    return read_store(spark, layout.root, TOTALS, archived)


def final_top_ads(spark: SparkSession, layout: AdsJobLayout) -> DataFrame:
    """The newest published top-ads JSON of every (day, area)."""
    return read_store(spark, layout.root, TOP_ADS)


def final_counters(spark: SparkSession, layout: AdsJobLayout) -> DataFrame:
    """The newest published counter of every (day, user, ad)."""
    return read_store(spark, layout.root, COUNTERS)


def final_bans(spark: SparkSession, layout: AdsJobLayout) -> DataFrame:
    """Every banned user with the batch after which the ban began (NULL if banned from the start)."""
    return read_store(spark, layout.root, BANS).select("user_id", F.nullif("ban_batch", F.lit(BEFORE_ALL)).alias("ban_batch"))


def flagged_clicks(spark: SparkSession, layout: AdsJobLayout) -> DataFrame:
    """Every decided click once, with its ``admitted`` flag, counter and ban."""
    return read_appended(spark, layout.root, "clicks", FLAGGED_SCHEMA)


def admitted_table(spark: SparkSession, layout: AdsJobLayout) -> DataFrame:
    """The admitted clicks."""
    return flagged_clicks(spark, layout).where("admitted")


def rejects_table(spark: SparkSession, layout: AdsJobLayout) -> DataFrame:
    """The quarantined records with their raw value."""
    return read_appended(spark, layout.root, "arrivals", ARRIVAL_SCHEMA).where("NOT valid").select("topic_partition", "log_offset", "value")
