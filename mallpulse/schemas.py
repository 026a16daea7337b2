"""Declared schemas of the shop's tables and the ad-click topic."""

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

# One record of the ad-click topic as delivered: the text line and its
# position (partition, offset) plus the time it reached the topic.
ADS_LOG = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
])

BANNED_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("banned_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

# A parsed ad click.
AD_CLICK = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("ts", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
])

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ads_log": ADS_LOG,
    "banned_users": BANNED_USERS,
}

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]
