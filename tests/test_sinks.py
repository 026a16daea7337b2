"""Sinks: executor-side pushes to an external store, and result-table appends."""

import datetime as dt
import glob
import json
import os
import tempfile
import uuid

import pytest

from mallpulse import schemas
from mallpulse.plans import ads, jobs
from mallpulse.sources.editions import Edition, read_store
from mallpulse.sources.kvstore import push_partitions


def test_push_partitions_delivers_every_row_once(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    rows = jobs.render_click_totals(ads.ad_click_totals(spark, data)).repartition(5)
    store = tempfile.mkdtemp(prefix="kv-")

    def write_batch(batch, root=store):
        # A made-up store client: each partition writes its upserts to its own file.
        entries = [{"hash_key": r["hash_key"], "field": r["field"], "value": r["value"]} for r in batch]
        with open(os.path.join(root, f"{uuid.uuid4().hex}.json"), "w", encoding="utf-8") as f:
            json.dump(entries, f, ensure_ascii=False)

    push_partitions(rows, write_batch)
    stored = [e for path in glob.glob(os.path.join(store, "*.json"))
              for e in json.load(open(path, encoding="utf-8"))]
    assert sorted((e["field"], e["value"]) for e in stored) == sorted(
        (r["field"], r["value"]) for r in rows.collect())


def test_result_tables_keep_earlier_runs(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    first = jobs.offline_category_job(spark, data, task_id="run-a")
    second = jobs.offline_category_job(spark, data, task_id="run-b")
    table = spark.table("mallpulse_results.category_top10")
    counts = {r["task_id"]: r["count"] for r in table.groupBy("task_id").count().collect()}
    assert counts["run-a"] == first.count() and counts["run-b"] == second.count()
    sessions = spark.table("mallpulse_results.category_top10_session_top10")
    assert {"run-a", "run-b"} <= {r["task_id"] for r in sessions.select("task_id").distinct().collect()}
    assert sessions.columns == ["task_id", "category_id", "session_id", "click_count"]


def test_result_table_survives_its_application(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    jobs.store_category_top10(spark, data, task_id="earlier")
    # A new application has an empty in-memory catalog; the files stay.
    spark.sql("DROP TABLE mallpulse_results.category_top10")
    jobs.store_category_top10(spark, data, task_id="later")
    assert {"earlier", "later"} <= {r[0] for r in spark.table("mallpulse_results.category_top10").select("task_id").collect()}


def test_serving_store_is_updated_by_later_runs(spark, test_data_dir):
    store = tempfile.mkdtemp(prefix="store-")
    old = spark.createDataFrame([("date:area:city:ads", "2026-03-01:N:X:1", -5), ("date:area:city:ads", "gone:N:X:1", 7)],
                                jobs.HASH_SCHEMA_LONG)
    edition = Edition(spark, f"{store}/totals", 0)
    edition.change(jobs.FIELDS_LONG, old)
    edition.commit()
    data = os.path.join(test_data_dir, "odd")
    first = {r["field"]: r["value"] for r in jobs.publish_click_totals(spark, data, store=store).collect()}
    again = {r["field"]: r["value"] for r in jobs.publish_click_totals(spark, data, store=store).collect()}
    fresh = {r["field"]: r["value"] for r in jobs.publish_click_totals(spark, data).collect()}
    assert first == again == {"2026-03-01:N:X:1": -5, "gone:N:X:1": 7} | fresh


def test_unreadable_store_is_an_error(spark):
    store = tempfile.mkdtemp(prefix="broken-")
    assert read_store(spark, store, jobs.MEMBERS).count() == 0
    os.makedirs(f"{store}/editions/0")
    with open(f"{store}/editions/0/0", "w", encoding="utf-8") as f:
        f.write("no manifest")  # deliberately corrupted
    with pytest.raises(ValueError):
        read_store(spark, store, jobs.MEMBERS)


def test_a_repeated_task_stores_each_row_once(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    top = jobs.store_category_top10(spark, data, task_id="stopped")  # as if the job had failed before the second table
    again = [jobs.offline_category_job(spark, data, task_id="stopped") for _ in range(2)]
    assert sorted(top.collect()) == sorted(again[0].collect()) == sorted(again[1].collect())
    for table, key in (("category_top10", ["category_id"]), ("category_top10_session_top10", ["category_id", "session_id"])):
        rows = spark.table(f"mallpulse_results.{table}").where("task_id = 'stopped'")
        assert 0 < rows.count() == rows.select(key).distinct().count()


def test_a_click_with_line_breaks_is_one_message(spark):
    data = tempfile.mkdtemp(prefix="lines-")
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    lines = ["1 No\rrth X\ny 7 1", "-9223372036854775808 N X 1 2", "9223372036854775807 N X 1 2"]
    spark.createDataFrame([(v, 0, i, at) for i, v in enumerate(lines)], schemas.ADS_LOG).write.parquet(f"{data}/ads_log.parquet")
    assert sorted(r["line"] for r in jobs.ad_log_publish_job(spark, data).collect()) == sorted(lines)


def test_malformed_visits_go_to_quarantine_unchanged(spark):
    good = ("2026-03-01", 1, "s", 1, "2026-03-01 10:00:00", None, None, None, None, None, None, None, 1)
    bad = [("2026-02-30", *good[1:]), (good[0], None, *good[2:]), (*good[:4], "10:00", *good[5:])]
    folder = tempfile.mkdtemp(prefix="visits-")
    loaded = jobs.load_visit_actions(spark.createDataFrame([good, *bad], schemas.USER_VISIT_ACTION), f"{folder}/actions", f"{folder}/quarantine")
    assert [r["click_category_id"] for r in loaded.collect()] == [-1]
    kept = spark.read.parquet(f"{folder}/quarantine").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, bad))
