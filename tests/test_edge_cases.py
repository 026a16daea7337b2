"""Hand-sized inputs for the rules where obvious code goes wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mallpulse import schemas
from mallpulse.functions.remark_sql import remark_from_counts
from mallpulse.operators import blacklist, categories, cohort, regions
from mallpulse.operators.cohort import CohortBounds
from mallpulse.sources import adlog

UNBOUNDED = CohortBounds(None, None, None, None)


def actions_df(spark, rows):
    """rows: dicts with any of the action columns; the rest default."""
    base = {"date": "2026-03-10", "user_id": 1, "session_id": "s", "page_id": 1,
            "action_time": "2026-03-10 10:00:00", "search_keyword": None, "click_category_id": -1,
            "click_product_id": -1, "order_category_ids": None, "order_product_ids": None,
            "pay_category_ids": None, "pay_product_ids": None, "city_id": 1}
    full = [tuple({**base, **r}[c] for c in schemas.ACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.USER_VISIT_ACTION)


def users_df(spark, rows):
    return spark.createDataFrame([(u, f"u{u}", f"name {u}", a, "student", "M") for u, a in rows],
                                 schemas.USER_INFO)


CATEGORY_ROWS = [
    {"session_id": "s1", "click_category_id": 1},
    {"session_id": "s1", "click_category_id": 1},
    {"session_id": "s2", "click_category_id": 1},
    {"session_id": "s2", "click_category_id": 2},
    {"session_id": "s1", "order_category_ids": "2,3"},
    {"session_id": "s2", "order_category_ids": "2,2,"},
    {"session_id": "s2", "order_category_ids": "", "pay_category_ids": "3,4"},
    {"session_id": "s3", "click_category_id": 1, "order_category_ids": "4", "pay_category_ids": "4"},
    {"session_id": "s3", "order_category_ids": "1", "pay_category_ids": "1"},
    {"session_id": "s3"},
]


def test_top_categories_kinds_and_lists(spark):
    acts = actions_df(spark, CATEGORY_ROWS)
    users = users_df(spark, [(1, 30)])
    top = categories.top_categories(acts, users, UNBOUNDED, 10).collect()
    assert [tuple(r) for r in top] == [("2", 1, 3, 0), ("1", 4, 1, 0), ("3", 0, 1, 1), ("4", 0, 0, 1)]
    sessions = categories.top_category_sessions(acts, users, categories.top_categories(acts, users, UNBOUNDED, 10),
                                                UNBOUNDED, 10)
    got = sorted(tuple(r) for r in sessions.collect())
    assert got == [("1", "s1", 2), ("1", "s2", 1), ("1", "s3", 1), ("2", "s2", 1)]


def test_list_items_are_verbatim(spark):
    acts = actions_df(spark, [{"order_category_ids": "3,,5"}, {"order_category_ids": "3, 5"},
                              {"order_category_ids": ","}, {"pay_category_ids": "7,7,,"}])
    items = sorted((r["list"], r["category_id"]) for r in categories.explode_list_items(acts).collect())
    assert items == [("order", ""), ("order", " 5"), ("order", "3"), ("order", "3"), ("order", "5"),
                     ("pay", "7"), ("pay", "7")]


def test_null_click_category_is_not_a_click(spark):
    acts = actions_df(spark, [{"click_category_id": None, "order_category_ids": "9"},
                              {"click_category_id": 0}])
    kinds = sorted(r["kind"] for r in categories.classify(acts).collect())
    assert kinds == ["click", "order"]


def test_cohort_bounds_and_duplicates(spark):
    users = users_df(spark, [(1, 19), (2, 20), (3, 50), (4, 51), (5, None), (6, 30), (6, 31)])
    acts = actions_df(spark, [{"user_id": u} for u in (1, 2, 3, 4, 5, 6, 7)] + [{"user_id": None}])
    got = cohort.cohort_actions(acts, users, CohortBounds(None, None, 20, 50))
    assert sorted(r["user_id"] for r in got.collect()) == [2, 3, 6, 6]
    # With no bounds a NULL age passes, unknown users still drop out.
    assert cohort.cohort_actions(acts, users, UNBOUNDED).count() == 7
    dates = actions_df(spark, [{"date": d} for d in ("2026-03-04", "2026-03-05", "2026-03-25", "2026-03-26")])
    kept = cohort.filter_dates(dates, "2026-03-05", "2026-03-25")
    assert sorted(r["date"] for r in kept.collect()) == ["2026-03-05", "2026-03-25"]


def test_area_ranks_keep_ties_and_missing_products_vanish(spark):
    cities = spark.createDataFrame([(1, "A", "North")], schemas.CITY_INFO)
    clicks = [{"click_product_id": p} for p, n in ((1, 5), (2, 4), (3, 3), (4, 3), (5, 2)) for _ in range(n)]
    clicks += [{"click_product_id": 0, "click_category_id": 0}]
    acts = actions_df(spark, clicks)
    products = spark.createDataFrame([(p, f"p{p}", "own_stock") for p in (1, 2, 3, 4, 5)], schemas.PRODUCT_INFO)
    got = regions.area_top_products(acts, cities, products, 3)
    assert sorted(r["product_id"] for r in got.collect()) == [1, 2, 3, 4]
    without_2 = products.where(F.col("product_id") != 2)
    got = regions.area_top_products(acts, cities, without_2, 3)
    assert sorted(r["product_id"] for r in got.collect()) == [1, 3, 4]


REMARKS = [
    ({"A": 5}, "A:100.0%"),
    ({"A": 2, "B": 1}, "A:66.7%,B:33.3%"),
    ({"A": 1, "B": 1, "C": 1}, "A:33.3%,B:33.3%,其他:33.4%"),
    ({"A": 5, "B": 3, "C": 1, "D": 1}, "A:50.0%,B:30.0%,其他:20.0%"),
    ({"A": 57, "B": 23}, "A:71.3%,B:28.8%"),
    ({"A": 201, "B": 199}, "A:50.2%,B:49.8%"),
    ({"A": 5000, "B": 5001, "C": 1}, "A:50.0%,B:50.0%,其他:0.0%"),
    ({"Åby": 1, "Zed": 1}, "Zed:50.0%,Åby:50.0%"),
]


@pytest.mark.parametrize("hist,expected", REMARKS)
def test_city_remark_python(hist, expected):
    assert remark_from_counts(hist) == expected


def test_city_remark_spark(spark):
    rows = [("X", i, city, n) for i, (hist, _) in enumerate(REMARKS) for city, n in hist.items()]
    hist = spark.createDataFrame(rows, "area string, click_product_id long, city_name string, city_clicks long")
    got = {r["click_product_id"]: r["city_remark"] for r in regions.city_remarks(hist).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(REMARKS)}


# Batches of the blacklist example, threshold 3: (batch, day, user, ad, count).
BAN_BATCHES = [
    (0, "d1", "u1", "a1", 2), (0, "d1", "u2", "a1", 2), (0, "d1", "u2", "a2", 2),
    (1, "d1", "u1", "a1", 2), (1, "d1", "u1", "a2", 1),
    (2, "d2", "u1", "a3", 1), (2, "d2", "u2", "a1", 2),
    (3, "d1", "u2", "a1", 1),
    (4, "d2", "u2", "a2", 1),
]
DAY_MS = {"d1": 1_767_225_600_000, "d2": 1_767_312_000_000}  # two made-up UTC days
BASE_INGEST = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ban_example_clicks(spark):
    rows, offset = [], 0
    for batch, day, user, ad, count in BAN_BATCHES:
        for _ in range(count):
            ingest = BASE_INGEST + dt.timedelta(milliseconds=batch * 5000 + offset % 4000)
            rows.append((0, offset, ingest, DAY_MS[day] + offset, day, "N", "X", user, ad))
            offset += 1
    df = spark.createDataFrame(rows, schemas.AD_CLICK)
    return blacklist.with_batch(df).withColumn("batch", F.col("batch") - F.lit(
        int(BASE_INGEST.timestamp() * 1000) // 5000))


def sequential_replay(rows, threshold):
    """Run the ban rule batch by batch: rows are (batch, day, user, ad, key)."""
    banned, counters, admitted = {}, {}, set()
    for b in sorted({r[0] for r in rows}):
        for batch, day, user, ad, key in (r for r in rows if r[0] == b):
            if user in banned:
                continue
            admitted.add(key)
            counters[(day, user, ad)] = counters.get((day, user, ad), 0) + 1
        for (day, user, ad), n in counters.items():
            if n >= threshold and user not in banned:
                banned[user] = b
    return banned, admitted, counters


def test_blacklist_example(spark):
    clicks = ban_example_clicks(spark)
    bans = {r["user_id"]: r["ban_batch"] for r in blacklist.ban_batches(clicks, 3).collect()}
    assert bans == {"u1": 1, "u2": 3}
    admitted = blacklist.admitted_clicks(clicks, 3)
    per_batch = {r["batch"]: r["count"] for r in admitted.groupBy("batch").count().collect()}
    assert per_batch == {0: 6, 1: 3, 2: 2, 3: 1}
    totals = {(r["day"], r["ad_id"]): r["n"] for r in
              admitted.groupBy("day", "ad_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert totals == {("d1", "a1"): 7, ("d1", "a2"): 3, ("d2", "a1"): 2}


def test_blacklist_closed_form_equals_sequential_replay(spark, test_data_dir):
    import os
    from mallpulse.plans import ads
    data = os.path.join(test_data_dir, "odd")
    clicks = ads.clicks(spark, data)
    rows = [(r["batch"], r["day"], r["user_id"], r["ad_id"], (r["topic_partition"], r["log_offset"]))
            for r in clicks.collect()]
    for threshold in (3, 10, 100):
        banned, admitted, counters = sequential_replay(rows, threshold)
        got_bans = {r["user_id"]: r["ban_batch"] for r in blacklist.ban_batches(clicks, threshold).collect()}
        assert got_bans == banned
        got = {(r["topic_partition"], r["log_offset"]) for r in blacklist.admitted_clicks(clicks, threshold).collect()}
        assert got == admitted
        got_counters = {(r["day"], r["user_id"], r["ad_id"]): r["click_count"] for r in
                        blacklist.user_ad_counters(blacklist.admitted_clicks(clicks, threshold)).collect()}
        assert got_counters == counters


# Made-up topic lines, including malformed ones.
LINES = [
    ("1704153599999 N X 1 2", ("2024-01-01", "1", "2")),
    ("1704153600000 N X 01 2 extra", ("2024-01-02", "01", "2")),
    ("1704153600000 N X 1 2\r", ("2024-01-02", "1", "2")),
    ("-86400001 N X 1 2", ("1969-12-30", "1", "2")),
    ("1704153600000 N X 1", None),
    ("abc N X 1 2", None),
    ("1704153600000 N  X 1 2", None),
    ("", None),
    ("+5 N X 1 2", None),
    ("99999999999999999999 N X 1 2", None),
    ("1704153600000 N X 1 2\r\r", ("2024-01-02", "1", "2\r")),
]


def test_parse_lines(spark):
    recs = spark.createDataFrame(
        [(line, 0, i, BASE_INGEST) for i, (line, _) in enumerate(LINES)], schemas.ADS_LOG)
    parsed = {r["log_offset"]: (r["day"], r["user_id"], r["ad_id"]) for r in adlog.parse_clicks(recs).collect()}
    assert parsed == {i: exp for i, (_, exp) in enumerate(LINES) if exp is not None}
    bad = {r["log_offset"]: r["value"] for r in adlog.rejects(recs).collect()}
    assert bad == {i: line for i, (line, exp) in enumerate(LINES) if exp is None}


def test_encode_round_trip(spark):
    # A last field that itself ends in a carriage return cannot survive the
    # line format: the reader strips one trailing CR.
    recs = spark.createDataFrame(
        [(line, 0, i, BASE_INGEST) for i, (line, exp) in enumerate(LINES) if exp and not exp[2].endswith("\r")],
        schemas.ADS_LOG)
    clicks = adlog.parse_clicks(recs)
    lines = adlog.encode_clicks(clicks).withColumnRenamed("line", "value")
    again = adlog.parse_clicks(lines.select("value", F.lit(0).alias("topic_partition"),
                                            F.monotonically_increasing_id().alias("log_offset"),
                                            F.lit(BASE_INGEST).alias("ingest_time")))
    cols = ["ts", "day", "area", "city", "user_id", "ad_id"]
    assert sorted(map(tuple, clicks.select(cols).collect())) == sorted(map(tuple, again.select(cols).collect()))


def test_sql_remark_functions_agree(spark):
    from mallpulse.functions.remark_sql import CITY_REMARK_OF_ROWS, register_city_remark
    register_city_remark(spark)
    rows = [(i, city, n) for i, (hist, _) in enumerate(REMARKS) for city, n in hist.items()]
    spark.createDataFrame(rows, "g long, city_name string, clicks long").createOrReplaceTempView("remark_cases")
    by_python = spark.sql("""
        SELECT g, city_remark_counted(city_name, clicks) AS r FROM remark_cases GROUP BY g""").collect()
    by_sql = spark.sql("""
        SELECT g, city_remark_of(collect_list(named_struct('city_name', city_name, 'clicks', clicks))) AS r
        FROM remark_cases GROUP BY g""").collect()
    expected = {i: text for i, (_, text) in enumerate(REMARKS)}
    assert {r["g"]: r["r"] for r in by_python} == expected
    assert {r["g"]: r["r"] for r in by_sql} == expected
    raw = [(0, "A")] * 5 + [(1, "A"), (1, "A"), (1, "B"), (1, None)]
    spark.createDataFrame(raw, "g long, city_name string").createOrReplaceTempView("remark_raw")
    plain = {r["g"]: r["r"] for r in spark.sql(
        "SELECT g, city_remark(city_name) AS r FROM remark_raw GROUP BY g").collect()}
    assert plain == {0: "A:100.0%", 1: "A:66.7%,B:33.3%"}
    merged = spark.sql(f"SELECT g, {CITY_REMARK_OF_ROWS} AS r FROM (SELECT * FROM remark_raw UNION ALL SELECT 2, NULL) GROUP BY g")
    assert {r["g"]: r["r"] for r in merged.collect()} == plain | {2: None}
