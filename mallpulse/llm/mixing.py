"""Mixing sources to target weights by balanced sampling.

Every source gets a target number of words, and from it the share of its words
that the mix takes.  The whole part of that share is taken of every document;
the rest becomes each document's chance of one more copy.  The cube method
draws these copies: it moves the chances along directions that change neither
the expected number of documents nor that of words, until they are 0 or 1.
At most two documents stay open.  They are rounded at the end, and a few single
documents change sides to make up for that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallpulse.session import materialize

#: Documents of one source that are drawn together; what they leave open, at most two, is drawn again among the leftovers of all.
GROUP = 4096
#: Documents whose chances move at once.
_BLOCK = 512
_EPS = 1e-9

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, documents, source_size, target) from (source, size).

    Sources, in order of their code points and null last, weigh ``weights`` in
    turn.  They share all words by weight; none gets more than ``most`` times its
    own, and what is above is shared again.  The windows hold one row to a source.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn.cast("int"))).withColumn("cap", most * F.col("source_size"))
    # Were exactly the sources before this one at their cap, the others would get this much per weight; the true value is the highest.
    to_here = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, after = to_here.rowsBetween(Window.unboundedPreceding, -1), to_here.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return level.select("source", "documents", "source_size", target.alias("target"))


def _direction(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray | None:
    """How to move all chances, the largest document's most, with the sums of chances and of words unchanged."""
    held = np.stack([np.ones(len(sizes)), sizes])
    for lead in range(min(2, len(sizes))):  # if all others are of one size, the largest can't move but they can
        weights = chances * (1 - chances)
        weights[lead] = 0
        factors = np.linalg.lstsq((held * weights) @ held.T, held[:, lead], rcond=1e-10)[0]
        move = -weights * (factors @ held)
        move[lead] = 1
        if np.abs(held @ move).max() < 1e-7:
            return move
    return None


def draw_balanced(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """``chances`` moved to 0 or 1, all but two at most, without changing their sum or the expected number of words.

    The largest documents are settled first, while many others can make up for them.
    """
    chances, open_ = chances.copy(), np.empty(0, int)
    for start in range(0, len(sizes), _BLOCK):
        open_ = np.concatenate([open_, np.arange(start, min(start + _BLOCK, len(sizes)))])
        open_ = open_[np.argsort(-sizes[open_], kind="stable")]
        while len(open_ := open_[(chances[open_] > _EPS) & (chances[open_] < 1 - _EPS)]) > 1:
            here = chances[open_]
            move = _direction(sizes[open_] / max(sizes[open_[0]], 1), here)
            if move is None:
                break
            with np.errstate(divide="ignore"):
                up = np.where(move > 0, 1 - here, here) / np.abs(move)
                down = np.where(move > 0, here, 1 - here) / np.abs(move)
            up, down = up.min(), down.min()
            chances[open_] = np.clip(here + move * (up if random.random() * (up + down) < down else -down), 0, 1)
    near = np.round(chances)
    return np.where(np.abs(chances - near) <= _EPS, near, chances)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The open chances rounded.  Then, while that brings the words nearer to their expected number, a document goes in, out, or in for another."""
    missing = sizes @ (chances - np.round(chances))
    nobody = len(sizes)  # stands for no document, on both sides
    sizes, drawn = np.append(sizes, 0), np.append(np.round(chances), 0)
    while True:
        outside = np.append(np.flatnonzero(drawn[:nobody] == 0), nobody)
        inside = np.append(np.flatnonzero(drawn[:nobody] == 1), nobody)
        outside = outside[np.argsort(sizes[outside], kind="stable")]
        wanted = missing + sizes[inside]
        place = np.searchsorted(sizes[outside], wanted)
        near = outside[np.clip([place - 1, place], 0, len(outside) - 1)]
        left = np.abs(wanted - sizes[near])
        side, old = np.unravel_index(left.argmin(), left.shape)
        if left[side, old] >= abs(missing) - _EPS:
            return drawn[:nobody]
        missing = wanted[old] - sizes[near[side, old]]
        drawn[near[side, old]], drawn[inside[old]] = 1, 0


def _draw_group(rows: pa.Table) -> pa.Table:
    """Settles the chances of one group, with ``groups`` - 1 others of its source beside it.

    The first of several groups waits, so that the last round has enough documents
    to make up for what the others leave open.
    """
    groups, place = rows["groups"][0].as_py(), rows["place"][0].as_py()
    if groups > 1 and place % groups == 0:
        return rows
    rows = rows.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
    sizes = rows["size"].to_numpy().astype(float)
    chances = draw_balanced(sizes, rows["chance"].to_numpy(), np.random.default_rng(rows["place"][0].as_py() % 2 ** 64))
    if groups == 1:
        chances = land(sizes, chances)
    return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies), one row to an input row.

    Needs ``doc_id``, ``text`` and ``source``.  ``size`` is the text's number of
    words, 0 for null and empty texts.  ``copies`` is at most ``most``.  The words
    taken of a source differ from its ``target`` by less than a short document; by
    more where a few long documents make up most of the source.  The same
    rows give the same result.  Without rows there is no result.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = materialize(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("place")), "sizes")
    targets = source_targets(sized, weights, most)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("whole", F.floor(share)).withColumn("chance", share - F.col("whole"))
            .withColumn("groups", F.ceil(F.col("documents") / GROUP)).drop("documents"))
    settled = []
    while True:
        grouped = rows.groupBy("source", F.pmod("place", "groups"))
        drawn = materialize(grouped.applyInArrow(_draw_group, rows.schema), "drawn")
        settled.append(drawn.where("chance in (0, 1)"))
        rows = drawn.where("chance not in (0, 1)").withColumn("groups", F.ceil(2 * F.col("groups") / GROUP))
        if rows.isEmpty():
            break
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    return found.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))
