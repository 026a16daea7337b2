"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more coordinate that brings all candidates to the same length.
Distance then falls as the inner product rises, so the nearest candidates are
the best ones.

Each vector is keyed by its nearest pivot and its distance from it, sorted, and
cut into annuli: blocks of vectors at similar distances from one pivot.  Queries
first search the annulus they lie in, which gives each a k-th best score to
beat.  By the triangle inequality, no vector is nearer to a query than the
difference between their distances from a pivot.  So the annuli are sorted by
this bound, and the search expands from near to far ones in waves.  Each wave
raises the scores to beat, and a query stops where the bound leaves no room for
a better one.

Only the annuli's bounds are paired with blocks of queries.  The queries then
travel to the annuli, each of which goes to a worker once for many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mallpulse.session import materialize

#: Pivots, and vectors in an annulus at most.
PIVOTS = 32
ANNULUS = 4_096

#: Annuli that a block of queries searches in the first wave, and the factor by which each wave expands the search.
WAVE = 8

#: Blocks of queries that one copy of an annulus serves.
SHARE = 256

_ANNULI = pa.schema([("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("asking", pa.list_(pa.int32()))])
_HIT = [("spot", pa.int32()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
_HITS = pa.schema([("block", pa.int64()), *_HIT])
_QUERIES = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("longest", pa.float64()),
                      ("nearest", pa.list_(pa.float64())), ("farthest", pa.list_(pa.float64())), ("hits", pa.list_(pa.struct(_HIT)))])


def usable_vectors(table: DataFrame, factor: float) -> DataFrame:
    """(vec_id, v) with components floor(factor * x); rows without an id, or with a null or non-finite component, are left out."""
    x = F.col("embedding")
    sound = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & sound).select("vec_id", F.transform(x, lambda c: F.floor(c.cast("double") * factor)).alias("v"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


class Pivots:
    """Distances from the pivots.  ``reach`` is the squared length that the extra coordinate gives every candidate."""

    def __init__(self, rows: np.ndarray, reach: float):
        self.reach = reach
        self.points = np.column_stack([rows, np.sqrt(np.maximum(reach - (rows ** 2).sum(1), 0))])

    def distances(self, rows: np.ndarray, candidates: bool) -> np.ndarray:
        norms = (rows ** 2).sum(1)
        extra = np.sqrt(np.maximum(self.reach - norms, 0)) * candidates
        squares = (norms + extra ** 2)[:, None] + (self.points ** 2).sum(1) - 2 * np.column_stack([rows, extra]) @ self.points.T
        return np.sqrt(np.maximum(squares, 0))


def _key(pivots: Pivots, width: int):
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch["v"], width)
            away = pivots.distances(rows, True)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1)), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             names=["vec_id", "pivot", "away", "packed"])
    return key


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, as each may hold megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _cut_annuli(every: int):
    """Rows sorted by pivot, distance and id, as blocks of one pivot each.  ``asking`` holds the places of the queries, repeated rows once."""
    def annulus(held: list[tuple], asking: list[int]) -> pa.RecordBatch:
        ids, pivots, away, packed = zip(*held)
        return pa.RecordBatch.from_pylist([{"pivot": pivots[0], "low": away[0], "high": away[-1], "ids": np.array(ids, np.int64).tobytes(),
                                            "vectors": b"".join(packed), "asking": asking}], _ANNULI)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, asking, seen = [], [], set()
        last = None
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("vec_id", "pivot", "away", "packed"))):
                if held and (len(held) == ANNULUS or row[1] != held[0][1]):
                    yield annulus(held, asking)
                    held, asking = [], []
                if row[:3] != last:
                    last, seen = row[:3], set()
                if row[0] % every == 0 and row[3] not in seen:
                    seen.add(row[3])
                    asking.append(len(held))
                held.append(row)
        if held:
            yield annulus(held, asking)
    return cut


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors).reshape(len(numbers), -1)


def _best_hits(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bars: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(place of the query, id, score) of each query's k best vectors that reach its bar; ties go to smaller ids, in whose order the vectors come."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf  # a query is no candidate of its own
    found = []
    for spot, (line, bar) in enumerate(zip(scores, bars)):
        good = np.flatnonzero((line >= bar) & (line > -np.inf))
        good = good[np.argsort(-line[good], kind="stable")[:k]]
        found.append((np.full(len(good), spot), ids[good], line[good].astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _by_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def _search_home(pivots: Pivots, k: int):
    """The queries of each annulus as a block, with their best hits in it and their range of distances from each pivot."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _lines(batches):
            ids, vectors = _unpack(row["ids"], row["vectors"])
            query_ids, queries = ids[row["asking"]], vectors[row["asking"]]
            spots, found, scores = _best_hits(query_ids, queries, *_by_id(ids, vectors), np.full(len(queries), -np.inf), k)
            away = pivots.distances(queries, False)
            hits = [{"spot": s, "query_id": q, "vec_id": i, "score": n} for s, q, i, n in zip(*(c.tolist() for c in (spots, query_ids[spots], found, scores)))]
            yield pa.RecordBatch.from_pylist([{"block": row["annulus"], "ids": query_ids.tobytes(), "vectors": queries.tobytes(), "longest": (queries ** 2).sum(1).max(),
                                               "nearest": away.min(0).tolist(), "farthest": away.max(0).tolist(), "hits": hits}], _QUERIES)
    return search


def _best_scores(gap, norm, reach: float):
    """The highest score at a distance of at least ``gap``, with room for rounding."""
    return (norm + reach - gap * gap) / 2 * (1 + 1e-9) + 1e-3


def _search(pivots: Pivots, k: int):
    """Hits of the blocks of queries that follow each annulus, for the queries that it may still help."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _lines(batches):
            if row["block"] is None:
                annulus, (ids, vectors) = row, _by_id(*_unpack(row["ids"], row["vectors"]))
                continue
            query_ids, queries = _unpack(row["ids"], row["vectors"])
            bars = np.full(len(query_ids), -np.inf)
            bars[row["spots"] or []] = row["bars"] or []
            away = pivots.distances(queries, False)[:, annulus["pivot"]]
            gap = np.maximum(np.maximum(annulus["low"] - away, away - annulus["high"]), 0)
            open_ = np.flatnonzero(_best_scores(gap, (queries ** 2).sum(1), pivots.reach) >= bars)
            if len(open_):
                spots, found, scores = _best_hits(query_ids[open_], queries[open_], ids, vectors, bars[open_], k)
                spots = open_[spots]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(spots), row["block"])), pa.array(spots, pa.int32()), pa.array(query_ids[spots]),
                                                  pa.array(found), pa.array(scores)], schema=_HITS)
    return search


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("block", "spot").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _bars(best: DataFrame, k: int) -> DataFrame:
    """(block, spots, bars): the k-th best scores of a block's queries, of which there are at most ``ANNULUS``."""
    bars = best.where(F.col("rank") == k).groupBy("block").agg(F.collect_list(F.struct("spot", "score")).alias("bars"))
    return bars.select("block", F.col("bars.spot").alias("spots"), F.col("bars.score").alias("bars"))


def _may_help(reach: float):
    """Whether an annulus at ``gap`` can hold a hit for any query of a block; queries with fewer than k hits take all."""
    known = F.size("spots") == F.col("n_queries")
    return F.when(known, _best_scores(F.col("gap"), F.col("longest"), reach) >= F.array_min("bars")).otherwise(True)


def _pair_bounds(annuli: DataFrame, blocks: DataFrame, reach: float) -> DataFrame:
    """(block, annulus, gap, turn, share): for each block of queries the annuli that may help it, numbered from near to far."""
    near = blocks.select("block", "n_queries", "longest", "spots", "bars", F.posexplode(F.arrays_zip("nearest", "farthest")).alias("pivot", "away"))
    gap = F.greatest(F.col("low") - F.col("away.farthest"), F.col("away.nearest") - F.col("high"), F.lit(0.0))
    pairs = near.join(annuli.select("annulus", "pivot", "low", "high"), "pivot").where("annulus <> block").withColumn("gap", gap).where(_may_help(reach))
    turn = F.row_number().over(Window.partitionBy("block").orderBy("gap", "annulus"))
    place = F.row_number().over(Window.partitionBy("annulus").orderBy("turn", "block"))
    return pairs.select("block", "annulus", "gap", turn.alias("turn")).withColumn("share", F.floor((place - 1) / SHARE))


def _search_wave(annuli: DataFrame, blocks: DataFrame, pairs: DataFrame, pivots: Pivots, k: int) -> DataFrame:
    """The hits of all ``pairs`` that may still help."""
    asked = pairs.join(blocks, "block").where(_may_help(pivots.reach)).select("annulus", "share", "block", "ids", "vectors", "spots", "bars")
    served = annuli.join(pairs.select("annulus", "share").distinct(), "annulus").select("annulus", "share", "pivot", "low", "high", "ids", "vectors")
    rows = served.unionByName(asked, allowMissingColumns=True).repartition("annulus", "share")
    return rows.sortWithinPartitions("annulus", "share", F.asc_nulls_first("block")).mapInArrow(_search(pivots, k), from_arrow_schema(_HITS))


def top_k(table: DataFrame, every: int = 20, k: int = 20, factor: float = 64.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest integer inner product for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; candidates
    are all rows with another id.  Ranks start at 1 and ties go to the smaller
    ``vec_id``.  Components are floor(factor * x).  Vectors that are null, or
    hold a null or non-finite component, and rows without an id take no part;
    shorter vectors count as filled up with zeros.  Repeated rows are candidates
    each, but ask once; rows with one id and different vectors are queries each,
    with ranks of their own.  Squared lengths have to stay below 2**53, where
    doubles are exact.
    """
    vectors = usable_vectors(table, factor)
    norm = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    reach, width = vectors.agg(F.max(norm), F.max(F.size("v"))).first()
    if not width:
        return vectors.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0L as score").where("false")
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("v").toArrow()["v"].combine_chunks()
    pivots = Pivots(_rows(drawn, width), float(reach))
    keyed = vectors.mapInArrow(_key(pivots, width), "vec_id long, pivot int, away double, packed binary")
    cut = keyed.repartitionByRange("pivot", "away", "vec_id").sortWithinPartitions("pivot", "away", "vec_id").mapInArrow(_cut_annuli(every), from_arrow_schema(_ANNULI))
    annuli = materialize(cut.withColumn("annulus", F.monotonically_increasing_id()), "annuli")
    queries = materialize(annuli.where(F.size("asking") > 0).mapInArrow(_search_home(pivots, k), from_arrow_schema(_QUERIES)), "queries")
    best = _ranked(queries.select("block", F.inline("hits")), k)
    queries = queries.drop("hits").withColumn("n_queries", F.octet_length("ids") / 8)
    blocks = queries.join(_bars(best, k), "block", "left")
    pairs = materialize(_pair_bounds(annuli, blocks, pivots.reach), "pairs")
    turns, done, upto = pairs.agg(F.max("turn")).first()[0] or 0, 0, WAVE
    while done < turns:
        found = _search_wave(annuli, blocks, pairs.where(F.col("turn").between(done + 1, upto)), pivots, k)
        best = materialize(_ranked(best.drop("rank").unionByName(found), k), "best")
        blocks = queries.join(_bars(best, k), "block", "left")
        done, upto = upto, upto * WAVE
    return best.select("query_id", "rank", "vec_id", "score")
