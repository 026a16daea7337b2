"""Page-to-page conversion along a target flow of page ids.

Consecutive steps of a session are found without holding a whole session
in one task: steps are paired within ten minutes of the session (a window
over session and span), and only the last step of a span is paired with the
first step of the next one (a window over one row per span).  Many sessions
end within ten minutes, so few rows move twice.  A session with a huge share
of the rows is still spread over as many tasks as it has spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def page_jumps(actions: DataFrame) -> DataFrame:
    """(from_page, to_page, jumps) for every pair of consecutive steps in sessions.

    Steps are ordered by action_time as text, ties by page_id; repeated
    identical steps each count.
    """
    # The text's start and its rest keep text order: sorting by both is sorting by time.
    steps = actions.select("session_id", F.expr("substring(action_time, 1, 15)").alias("span"),
                           F.expr("substring(action_time, 16)").alias("time_in_span"), "page_id")
    # A session's steps compress so well side by side that adaptive execution, which goes by
    # compressed size, would merge too many of them into one task.  A given count is kept.
    partitions = int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = steps.repartition(partitions, "session_id", "span")
    in_span = Window.partitionBy("session_id", "span").orderBy("time_in_span", "page_id")
    paired = (steps.withColumn("next_page", F.lead("page_id").over(in_span))
              .withColumn("first_page", F.first("page_id").over(in_span))
              .withColumn("is_last", F.lead(F.lit(True)).over(in_span).isNull()))
    inner = (paired.where(F.col("next_page").isNotNull())
             .select(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page")))
    # One row per span; its last step links to the first of the next span.
    following = F.lead("first_page").over(Window.partitionBy("session_id").orderBy("span"))
    across = (paired.where("is_last").select("session_id", "span", "first_page", "page_id")
              .select(F.col("page_id").alias("from_page"), following.alias("to_page"))
              .where(F.col("to_page").isNotNull()))
    return (inner.unionByName(across)
            .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("jumps")))


def page_flow_conversion(actions: DataFrame, flow=DEFAULT_FLOW) -> DataFrame:
    """(from_page, to_page, jumps, visits, rate) for each consecutive pair of ``flow``."""
    spark = actions.sparkSession
    flow = [int(p) for p in flow]
    pairs = spark.createDataFrame([(a, b) for a, b in zip(flow, flow[1:])],
                                  "from_page bigint, to_page bigint")
    pages = sorted(set(flow))
    visits = (actions.where(F.col("page_id").isin(pages)).groupBy(F.col("page_id").alias("from_page"))
              .agg(F.count(F.lit(1)).alias("visits")))
    jumps = page_jumps(actions)
    # The flow has a handful of pairs: broadcasting it is bounded by the argument.
    out = (F.broadcast(pairs).join(jumps, ["from_page", "to_page"], "left")
           .join(F.broadcast(visits), "from_page", "left"))
    jumps_c = F.coalesce(F.col("jumps"), F.lit(0)).cast("long")
    visits_c = F.coalesce(F.col("visits"), F.lit(0)).cast("long")
    return out.select("from_page", "to_page", jumps_c.alias("jumps"), visits_c.alias("visits"),
                      F.when(visits_c > 0, jumps_c / visits_c).cast("double").alias("rate"))
