"""The blacklist rule over finished rule batches, with state from earlier ones.

The rule needs each 5-second batch whole: a ban starts after the batch in
which a counter reaches the threshold.  The partitions of a topic can lag
behind each other, so a batch is finished only once every partition has
delivered a record of a later one or has been idle for long; until then its clicks
are held back.
Finished batches are decided together, in one pass over their clicks.  Very busy
users are decided from counts per (day, user, ad, batch), which are small however
often one user clicks.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.blacklist import COUNTER_KEY, per_batch_counts

# Sorts before every batch: marks stored counters, and users banned from the start.
BEFORE_ALL = -(2 ** 63)
USER_SHARES = 10_000


def same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """A join condition on ``keys`` that also matches NULL with NULL."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def finished_below(newest: dict[str, int], partitions: int | None, idle_batches: int) -> int | None:
    """The batch that partitions haven't finished yet; all earlier ones are finished.  None if there is none.

    ``newest`` has the newest batch that each topic partition has delivered.  A
    partition that falls ``idle_batches`` behind the fastest counts as idle and holds
    nobody back.  Unless all ``partitions`` have been seen, one may still turn up, so
    every batch waits as long as for an idle one.
    """
    if not newest:
        return None
    waited = max(newest.values()) - idle_batches
    return max(waited, min(newest.values())) if partitions and len(newest) >= partitions else waited


def flag_rows(rows: DataFrame, counters: DataFrame, bans: DataFrame, threshold: int) -> DataFrame:
    """Add ``admitted``, ``counter``, ``ban_batch`` and ``closes`` to rows that each stand for ``n`` clicks of a (day, user_id, ad_id, batch).

    ``counters`` (day, user_id, ad_id, click_count) and ``bans`` (user_id,
    ban_batch) hold what earlier batches left.  ``counter`` is the key's admitted
    clicks at the end of the batch (NULL if not admitted) and ``ban_batch`` the
    batch after which the user is banned, or NULL.  One row of each key that has
    admitted clicks ``closes`` it: its ``counter`` is what the key ends with.
    """
    stored = counters.select(*COUNTER_KEY, F.lit(BEFORE_ALL).alias("batch"), F.col("click_count").alias("n"))
    known = bans.select("user_id", F.lit(BEFORE_ALL).alias("batch"), F.lit(0).alias("n"), F.col("ban_batch").alias("known_ban"))
    # A frame by range ends with the batch.  Dealt and sorted by user first, the rows serve the running sums and the bans.
    in_order = Window.partitionBy("user_id", "day", "ad_id").orderBy("batch")
    to_here = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    is_click = F.col("batch") > BEFORE_ALL
    counted = (rows.unionByName(stored, allowMissingColumns=True).unionByName(known, allowMissingColumns=True).repartition("user_id")
               .withColumns({"counter": F.sum("n").over(to_here), "next_batch": F.lead("batch").over(in_order)})
               .where(is_click | F.col("known_ban").isNotNull()))
    ban = F.least("known_ban", F.when(is_click & (F.col("counter") >= threshold), F.col("batch")))
    decided = counted.withColumn("ban_batch", F.min(ban).over(Window.partitionBy("user_id"))).where(is_click)
    admitted = F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))
    is_last = F.col("next_batch").isNull() | F.coalesce(F.col("next_batch") > F.col("ban_batch"), F.lit(False))
    return decided.select(*[c for c in rows.columns if c != "n"], admitted.alias("admitted"),
                          F.when(admitted, F.col("counter")).alias("counter"), "ban_batch", (admitted & is_last).alias("closes"))


def decide(clicks: DataFrame, counters: DataFrame, bans: DataFrame, threshold: int = 100) -> DataFrame:
    """One row per (day, user_id, ad_id, batch) of ``clicks``, saying what becomes of its clicks as :func:`flag_rows` does."""
    return flag_rows(per_batch_counts(clicks), counters, bans, threshold)


def user_share() -> Column:
    """One of ``USER_SHARES`` shares that users are dealt to."""
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_SHARES))


def crowded_shares(clicks: DataFrame, limit: int) -> list[int]:
    """The user shares with more than ``limit`` clicks."""
    counts = clicks.groupBy(user_share().alias("share")).count()
    return [row["share"] for row in counts.where(F.col("count") > limit).collect()]


def flag_clicks(clicks: DataFrame, counters: DataFrame, bans: DataFrame, threshold: int = 100, crowded: Collection[int] = ()) -> DataFrame:
    """Every click with the ``admitted``, ``counter``, ``ban_batch`` and ``closes`` that :func:`flag_rows` finds for it.

    A user's clicks meet in one task.  In ``crowded`` shares some user may have too
    many for that, so theirs are decided by counts per batch and stay spread; all
    clicks of such a user's last batch close their key.
    """
    if not crowded:
        return flag_rows(clicks.withColumn("n", F.lit(1)), counters, bans, threshold)
    is_crowded = user_share().isin(list(crowded))
    many, few = clicks.where(is_crowded), clicks.where(~is_crowded)
    keys = [*COUNTER_KEY, "batch"]
    decisions = decide(many, counters.where(is_crowded), bans, threshold).withColumnsRenamed({key: f"decided_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"decided_{key}")) for key in keys]
    flagged = many.join(decisions, same).drop(*[f"decided_{key}" for key in keys])
    return flag_clicks(few, counters.where(~is_crowded), bans, threshold).unionByName(flagged)
