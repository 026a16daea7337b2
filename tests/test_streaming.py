"""The stream job against hand-worked results, across micro-batches and a restart."""

import datetime as dt
import os
import tempfile
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from mallpulse import schemas
from mallpulse.sources import adlog
from mallpulse.sources.editions import Edition, Run, Store, newest_edition, Folder, read_store
from mallpulse.streaming import gate, listed, realtime, trend, watermark

from .test_edge_cases import BAN_BATCHES, sequential_replay

D1, D2 = "2026-01-01", "2026-01-02"
DAY_START_MS = {"d1": 1_767_225_600_000, "d2": 1_767_312_000_000}
INGEST0 = dt.datetime(2026, 1, 2, 12, tzinfo=dt.timezone.utc)


def batch_records(batch):
    """Made-up topic records of one 5-second batch of the worked example."""
    rows, offset = [], batch * 100
    for b, day, user, ad, count in BAN_BATCHES:
        if b != batch:
            continue
        for _ in range(count):
            ts = DAY_START_MS[day] + 3_600_000 + offset
            ingest = INGEST0 + dt.timedelta(milliseconds=b * 5000 + offset % 100)
            rows.append((f"{ts} N X {user} {ad}", 0, offset, ingest))
            offset += 1
    if batch == 2:
        # A redelivered record and a malformed one.
        rows.append(rows[0])
        rows.append(("bad line", 1, 7, INGEST0 + dt.timedelta(milliseconds=batch * 5000)))
    if batch == 3:
        # The malformed record delivered again, one micro-batch later.
        rows.append(("bad line", 1, 7, INGEST0 + dt.timedelta(milliseconds=2 * 5000)))
    return rows


def write_batch(spark, src, batch):
    spark.createDataFrame(batch_records(batch), schemas.ADS_LOG).coalesce(1).write.parquet(f"{src}/b{batch:03d}")


def run(spark, src, layout, threshold=3, ended=True):
    records = adlog.read_records_stream(spark, f"{src}/b*/*.parquet", max_files_per_trigger=1)
    realtime.run_ads_job(spark, records, layout, realtime.AdsRules(threshold), ended=ended)


EXPECTED_TOTALS = {(D1, "a1"): 7, (D1, "a2"): 3, (D2, "a1"): 2}
EXPECTED_TOP = {D1: '[{"a1":7},{"a2":3}]', D2: '[{"a1":2}]'}


def check_outputs(spark, layout):
    totals = {(r["day"], r["ad_id"]): r["click_count"] for r in realtime.final_totals(spark, layout).collect()}
    assert totals == EXPECTED_TOTALS
    top = {r["day"]: r["top_ads"] for r in realtime.final_top_ads(spark, layout).collect()}
    assert top == EXPECTED_TOP
    bans = {r["user_id"]: r["ban_batch"] for r in realtime.final_bans(spark, layout).collect()}
    base = int(INGEST0.timestamp() * 1000) // 5000
    assert bans == {"u1": base + 1, "u2": base + 3}
    assert [tuple(r) for r in realtime.rejects_table(spark, layout).collect()] == [(1, 7, "bad line")]
    assert realtime.admitted_table(spark, layout).count() == 12


def test_stream_batches_equal_worked_example(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "topic")
    for b in range(5):
        write_batch(spark, src, b)
    layout = realtime.AdsJobLayout(os.path.join(work, "job"))
    run(spark, src, layout)
    check_outputs(spark, layout)


def test_stream_restart_between_batches(spark):
    for stop_after in (1, 3):
        work = tempfile.mkdtemp(prefix="restart-")
        src = os.path.join(work, "topic")
        layout = realtime.AdsJobLayout(os.path.join(work, "job"))
        for b in range(stop_after):
            write_batch(spark, src, b)
        run(spark, src, layout, ended=False)
        for b in range(stop_after, 5):
            write_batch(spark, src, b)
        run(spark, src, layout)
        check_outputs(spark, layout)


def test_replayed_batch_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="replay-")
    src = os.path.join(work, "topic")
    for b in range(5):
        write_batch(spark, src, b)
    layout = realtime.AdsJobLayout(os.path.join(work, "job"))
    run(spark, src, layout)
    # As if the job had died after writing everything but before either record of it: the edition and Spark's own.
    newest = newest_edition(Folder(spark, layout.root))
    assert newest == 9
    for path in (f"{layout.root}/editions/0/9", f"{layout.root}/editions/0/8", f"{layout.checkpoint}/commits/4"):
        os.remove(path)
        crc = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
        if os.path.exists(crc):
            os.remove(crc)
    run(spark, src, layout)
    check_outputs(spark, layout)


def test_ban_list_is_reread_every_batch(spark):
    work = tempfile.mkdtemp(prefix="listed-")
    src, bans = os.path.join(work, "topic"), os.path.join(work, "bans")
    spark.createDataFrame([("u1",)], "user_id string").write.parquet(f"{bans}/v0")
    write_batch(spark, src, 0)
    records = adlog.read_records_stream(spark, f"{src}/b*/*.parquet", max_files_per_trigger=1)
    out, ck = os.path.join(work, "kept"), os.path.join(work, "ck")
    listed.start_drop_listed(records, lambda s: s.read.parquet(f"{bans}/*"), out, ck).awaitTermination()
    # A ban added while the stream runs applies from the next batch.
    spark.createDataFrame([("u2",)], "user_id string").write.parquet(f"{bans}/v1")
    write_batch(spark, src, 1)
    records = adlog.read_records_stream(spark, f"{src}/b*/*.parquet", max_files_per_trigger=1)
    listed.start_drop_listed(records, lambda s: s.read.parquet(f"{bans}/*"), out, ck).awaitTermination()
    kept = listed.read_kept(spark, out)
    users = sorted((r["version"], r["user_id"]) for r in kept.select("version", "user_id").distinct().collect())
    assert users == [(0, "u2")]


def test_watermark_closes_days(spark):
    """A click for a day that ended more than the delay before the batch's watermark is not counted."""
    rows = [
        # batch 0: a click late on day 1
        ("1767311000000 N X u1 a1", 0, 0, INGEST0),
        # batch 1: a click five hours into day 2 moves the watermark past day 1's end
        ("1767330000000 N X u1 a1", 0, 1, INGEST0 + dt.timedelta(seconds=5)),
        # batch 2: a late click for day 1 is dropped; one for day 2 counts
        ("1767300000000 N X u2 a1", 0, 2, INGEST0 + dt.timedelta(seconds=10)),
        ("1767320000000 N X u2 a1", 0, 3, INGEST0 + dt.timedelta(seconds=10)),
    ]
    work = tempfile.mkdtemp(prefix="wm-")
    recs = spark.createDataFrame(rows, schemas.ADS_LOG)
    recs.coalesce(1).write.parquet(f"{work}/topic/b000")
    layout = realtime.AdsJobLayout(os.path.join(work, "job"))
    rules = realtime.AdsRules(also=(watermark.publish_watermarked(2 * 3600 * 1000),))
    realtime.run_ads_job(spark, adlog.read_records_stream(spark, f"{work}/topic/b*/*.parquet"), layout, rules)
    got = {(r["day"], r["click_count"]) for r in watermark.final_watermarked_totals(spark, layout.root).collect()}
    assert got == {(D1, 1), (D2, 2)}
    # Without the watermark the late click counts.
    plain = {(r["day"], r["click_count"]) for r in realtime.final_totals(spark, layout).collect()}
    assert plain == {(D1, 2), (D2, 2)}


def test_continuous_query_follows_the_topic(spark):
    """With a processing-time trigger the query keeps up with a growing topic."""
    work = tempfile.mkdtemp(prefix="continuous-")
    src = os.path.join(work, "topic")
    layout = realtime.AdsJobLayout(os.path.join(work, "job"))
    write_batch(spark, src, 0)
    records = adlog.read_records_stream(spark, f"{src}/b*/*.parquet", max_files_per_trigger=1)
    rules = realtime.AdsRules(3)
    query = realtime.run_ads_job(spark, records, layout, rules, trigger={"processingTime": "1 second"}, wait=False)
    try:
        for b in range(1, 5):
            write_batch(spark, src, b)
            query.processAllAvailable()
    finally:
        query.stop()
    realtime.end_topic(spark, layout, rules)
    check_outputs(spark, layout)


def deliver(spark, layout, rules, micro_batches):
    """Feed lists of (partition, rule batch, day, user, ad) to the gate, one micro-batch each, then end the topic."""
    offset = 0
    for version, rows in enumerate(micro_batches):
        data = []
        for partition, batch, day, user, ad in rows:
            data.append((partition, offset, batch, 0, day, "N", "X", user, ad, None, True))
            offset += 1
        realtime.process_batch(spark.createDataFrame(data, realtime.ARRIVAL_SCHEMA), 2 * version, layout, rules)
    realtime.end_topic(spark, layout, rules)


def admitted_per_batch(spark, layout):
    return dict(Counter(r["batch"] for r in realtime.admitted_table(spark, layout).collect()))


def test_a_lagging_partition_does_not_change_bans(spark):
    """Partition 1 delivers batches 1 to 3 only after partition 0 has; the ban still follows batch 2."""
    layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="lag-"))
    micro_batches = [[(p, b, D1, "u", "a")] for p in (0, 1) for b in (1, 2, 3)]
    deliver(spark, layout, realtime.AdsRules(4, partitions=2), micro_batches)
    assert [tuple(r) for r in realtime.final_bans(spark, layout).collect()] == [("u", 2)]
    assert admitted_per_batch(spark, layout) == {1: 2, 2: 2}


def test_random_deliveries_equal_the_replay(spark):
    """However partitions lag and micro-batches are cut, the outputs are those of the rule run batch by batch."""
    for seed in range(2):
        random = Random(seed)
        logs = [sorted(((p, random.randrange(6), random.choice([D1, D2, None]), random.choice("uvw"),
                         random.choice("ab")) for _ in range(20)), key=lambda click: click[1]) for p in range(3)]
        keyed = [(b, day, user, ad, i) for i, (_, b, day, user, ad) in enumerate(sum(logs, []))]
        banned, admitted, counters = sequential_replay(keyed, 4)
        micro_batches = []
        while any(logs):
            cuts = [random.randrange(len(log) + 1) for log in logs]
            micro_batches.append(sum((log[:cut] for log, cut in zip(logs, cuts)), []))
            logs = [log[cut:] for log, cut in zip(logs, cuts)]
        layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="random-"))
        deliver(spark, layout, realtime.AdsRules(4, partitions=3), micro_batches)
        assert {r["user_id"]: r["ban_batch"] for r in realtime.final_bans(spark, layout).collect()} == banned
        assert realtime.admitted_table(spark, layout).count() == len(admitted)
        assert {(r["day"], r["user_id"], r["ad_id"]): r["click_count"]
                for r in realtime.final_counters(spark, layout).collect()} == counters


def test_outside_bans_act_from_the_next_micro_batch(spark):
    listed = []
    rules = realtime.AdsRules(partitions=1, listed=lambda s: s.createDataFrame(listed, "user_id string"))
    layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="outside-"))
    for version, batch in enumerate((1, 2, 3)):
        rows = [(0, batch, batch, 0, D1, "N", "X", "u", "a", None, True)]
        realtime.process_batch(spark.createDataFrame(rows, realtime.ARRIVAL_SCHEMA), 2 * version, layout, rules)
        if batch == 2:  # batch 1 is decided by now
            listed.append(("u",))
    realtime.end_topic(spark, layout, rules)
    assert admitted_per_batch(spark, layout) == {1: 1}
    assert [tuple(r) for r in realtime.final_bans(spark, layout).collect()] == [("u", None)]


def test_a_partition_that_turns_up_late_does_not_change_bans(spark):
    """Without the number of partitions, batches wait for one that may still turn up, but not for ever."""
    layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="late-"))
    micro_batches = [[(p, b, D1, "u", "a")] for p in (0, 1) for b in (1, 2, 3)]
    deliver(spark, layout, realtime.AdsRules(4, idle_ms=50_000), micro_batches)
    assert admitted_per_batch(spark, layout) == {1: 2, 2: 2}
    layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="idle-"))
    rows = [(0, 1, 1, 0, D1, "N", "X", "u", "a", None, True), (0, 2, 11, 0, D1, "N", "X", "u", "a", None, True), (1, 1, 1, 0, D1, "N", "X", "u", "a", None, True)]
    realtime.process_batch(spark.createDataFrame(rows, realtime.ARRIVAL_SCHEMA), 0, layout, realtime.AdsRules(partitions=2, idle_ms=45_000))
    assert admitted_per_batch(spark, layout) == {1: 2}  # partition 1 has been silent for nine batches


def test_late_clicks_correct_archived_days(spark):
    layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="archive-"))
    rules = realtime.AdsRules(threshold=3, partitions=1, archive_after_ms=86_400_000)
    first = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp()) // 5
    for version, (batch, day) in enumerate([(first, D1), (first + 17_280, D2), (first + 2 * 17_280, D2), (first + 2 * 17_280 + 1, D1), (first + 2 * 17_280 + 2, D1), (first + 3 * 17_280, "2026-01-04")]):
        rows = [(0, version, batch, 0, day, "N", "X", "u", "a", None, True)]
        realtime.process_batch(spark.createDataFrame(rows, realtime.ARRIVAL_SCHEMA), 2 * version, layout, rules)
        archived = {r["day"]: r["click_count"] for r in realtime.final_totals(spark, layout, True).collect()}
        live = {r["day"]: r["click_count"] for r in realtime.final_totals(spark, layout, False).collect()}
        # each click is decided when the next one arrives
        assert (archived, live) == [({}, {}), ({}, {D1: 1}), ({D1: 1}, {D2: 1}), ({D1: 1}, {D2: 2}), ({D1: 2}, {D2: 2}), ({D1: 3, D2: 2}, {})][version]
    assert [tuple(r) for r in realtime.final_bans(spark, layout).collect()] == [("u", first + 2 * 17_280 + 2)]


def test_trend_counts_the_hour_up_to_each_minute(spark):
    layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="trend-"))
    rules = realtime.AdsRules(1000, partitions=1, also=(trend.publish_trend,))
    midnight, random = 20_454 * 1440, Random(4)
    minutes = [midnight + random.randrange(-90, 90) for _ in range(60)] + [midnight - 3000]
    for version in range(3):
        rows = [(0, i, version, m * 60_000 + i, "d", "N", "X", "u", "ab"[i % 2], None, True) for i, m in enumerate(minutes) if i % 3 == version]
        realtime.process_batch(spark.createDataFrame(rows, realtime.ARRIVAL_SCHEMA), 2 * version, layout, rules, ended=version == 2)
    counts = Counter(("ab"[i % 2], m) for i, m in enumerate(minutes))
    expected = {(ad, m, n, sum(counts[ad, m - back] for back in range(60))) for (ad, m), n in counts.items()}
    assert {tuple(r) for r in trend.final_trend(spark, layout.root).collect()} == expected


def test_a_long_life_does_not_slow_a_store_down(spark, monkeypatch):
    """Micro-batches for one day read no files of other days, and neither reads, files nor look-ups grow with their number."""
    root, store = tempfile.mkdtemp(prefix="age-"), Store("s", "day string, k bigint, v bigint", ("day", "k"), "k")
    looked, exists = [], Folder.exists
    monkeypatch.setattr(Folder, "exists", lambda self, name: looked.append(name) or exists(self, name))
    job, used = Run(keep=2), {}
    for number in range(60):
        looked.clear()
        edition = Edition(spark, root, 2 * number, shares=1, run=job, merge_after=3)
        day = f"2026-01-{1 + number // 20:02d}"
        read = edition.read(store, edition.touched(spark.createDataFrame([(day, 0, 0)], store.columns), store)["s"]).inputFiles()
        assert all(f"slot={day}." in f for f in read)
        edition.change(store, spark.createDataFrame([(day, number % 3, number)], store.columns))
        edition.commit()
        used[number] = len(read), len(looked), sum(name.endswith(".parquet") for _, _, names in os.walk(f"{root}/s") for name in names)
    assert max(used[n][0] for n in used) <= 4 and max(used[n][1] for n in used) <= 6
    assert used[59][2] <= used[19][2] + 2 * 4  # each past day keeps the layers that it has not merged
    assert {(r["day"], r["k"]): r["v"] for r in read_store(spark, root, store).collect()} == {(f"2026-01-{1 + n // 20:02d}", n % 3): n for n in range(60)}
    looked.clear()
    assert newest_edition(Folder(spark, root)) == 118 and len(looked) < 16


def scans(df):
    """How often the plan of ``df`` reads files."""
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def test_clicks_are_read_once_to_decide_and_once_to_count(spark, tmp_path):
    clicks = [("2026-03-01", "u", "1", b) for b in (1, 1, 2, 3)] + [("2026-03-01", "v", "1", 2)]
    spark.createDataFrame(clicks, "day string, user_id string, ad_id string, batch long").write.parquet(f"{tmp_path}/clicks")
    stored = spark.createDataFrame([("2026-03-01", "u", "1", 2), ("2026-03-01", "w", "1", 9)], "day string, user_id string, ad_id string, click_count long")
    decided = gate.decide(spark.read.parquet(f"{tmp_path}/clicks"), stored, spark.createDataFrame([("v", 1)], "user_id string, ban_batch long"), threshold=5)
    assert scans(decided) == 1
    assert sorted((r["user_id"], r["batch"], r["admitted"], r["counter"], r["ban_batch"]) for r in decided.collect()) == [
        ("u", 1, True, 4, 2), ("u", 2, True, 5, 2), ("u", 3, False, None, 2), ("v", 2, False, None, 1)]

    class OneStore:
        def read(self, store, slots):
            return stored

        def change(self, store, changed):
            return changed

    added = spark.read.parquet(f"{tmp_path}/clicks").groupBy("day", "user_id", "ad_id").agg(F.count("batch").alias("click_count"))
    sums = realtime.add_counts(added, realtime.COUNTERS, OneStore(), [])
    assert scans(sums) == 1
    assert sorted(map(tuple, sums.collect())) == [("2026-03-01", "u", "1", 6), ("2026-03-01", "v", "1", 1)]


def test_clicks_are_flagged_in_one_pass(spark, tmp_path):
    """Each click gets its counter and ban without a second look at the clicks; those of crowded shares get the same by counts."""
    clicks = [("2026-03-01", "u", "1", b, b) for b in (1, 1, 2, 3)] + [("2026-03-01", "v", "1", 2, 0), (None, "w", "2", 1, 0), (None, "w", "2", 1, 1)]
    spark.createDataFrame(clicks, "day string, user_id string, ad_id string, batch long, ts long").write.parquet(f"{tmp_path}/clicks")
    stored = spark.createDataFrame([("2026-03-01", "u", "1", 2), (None, "w", "2", 1)], "day string, user_id string, ad_id string, click_count long")
    bans = spark.createDataFrame([("v", 1)], "user_id string, ban_batch long")
    read = spark.read.parquet(f"{tmp_path}/clicks")
    flagged = gate.flag_clicks(read, stored, bans, 5)
    assert scans(flagged) == 1
    expected = Counter({("u", 1, True, 4, 2): 2, ("u", 2, True, 5, 2): 1, ("u", 3, False, None, 2): 1, ("v", 2, False, None, 1): 1, ("w", 1, True, 3, None): 2})
    assert len(gate.crowded_shares(read, 1)) == 2 and gate.crowded_shares(read, 4) == []
    for crowded in ([], gate.crowded_shares(read, 3), gate.crowded_shares(read, 0)):
        rows = gate.flag_clicks(read, stored, bans, 5, crowded).collect()
        assert Counter((r["user_id"], r["batch"], r["admitted"], r["counter"], r["ban_batch"]) for r in rows) == expected


def test_flagged_clicks_tell_counters_without_grouping(spark, tmp_path):
    """The click that closes a key holds its counter, so flagged clicks are neither grouped nor shuffled for it."""
    clicks = [("2026-03-01", "u", "1", b) for b in (1, 1, 2, 3)] + [("2026-03-01", "v", "1", 2), (None, "w", "2", 1), (None, "w", "2", 1), ("2026-03-01", "u", "2", 3)]
    read = spark.createDataFrame(clicks, "day string, user_id string, ad_id string, batch long")
    stored = spark.createDataFrame([("2026-03-01", "u", "1", 2), (None, "w", "2", 1)], "day string, user_id string, ad_id string, click_count long")
    bans = spark.createDataFrame([("v", 1)], "user_id string, ban_batch long")
    for name, crowded in (("few", []), ("many", gate.crowded_shares(read, 0))):
        gate.flag_clicks(read, stored, bans, 5, crowded).write.parquet(f"{tmp_path}/{name}")
        counters = realtime.closing_counters(spark.read.parquet(f"{tmp_path}/{name}"), bool(crowded))
        assert Counter(map(tuple, counters.collect())) == Counter([("2026-03-01", "u", "1", 5), (None, "w", "2", 3)])
        assert crowded or "Exchange" not in counters._jdf.queryExecution().executedPlan().toString()


def test_busy_users_are_banned_like_others(spark):
    """A user too busy for one task gets the same bans and counters over several micro-batches."""
    micro_batches = [[(0, b, D1, user, "a") for user in "uuv" for _ in range(2)] for b in (1, 2, 3)]
    outputs = []
    for busy_above in (3, 500_000):
        layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="busy-"))
        deliver(spark, layout, realtime.AdsRules(5, partitions=1, busy_above=busy_above), micro_batches)
        outputs.append([sorted(map(tuple, df.collect())) for df in (realtime.final_bans(spark, layout), realtime.final_counters(spark, layout), realtime.admitted_table(spark, layout))])
    assert outputs[0] == outputs[1] and outputs[0][0] == [("u", 2), ("v", 3)]


def test_held_back_clicks_are_stored_in_order(spark):
    """A file's clicks are sorted by batch, so that reading those held back can skip the others."""
    layout = realtime.AdsJobLayout(tempfile.mkdtemp(prefix="order-"))
    rows = [(0, i, batch, 0, D1, "N", "X", "u", "a", None, True) for i, batch in enumerate((5, 1, 4, 2, 3))]
    realtime.process_batch(spark.createDataFrame(rows, realtime.ARRIVAL_SCHEMA).coalesce(1), 0, layout, realtime.AdsRules(partitions=1))
    assert [r["batch"] for r in spark.read.parquet(f"{layout.root}/arrivals/*").collect()] == [1, 2, 3, 4, 5]
