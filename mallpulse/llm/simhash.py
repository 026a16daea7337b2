"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Fingerprints of 64 bits are linked when they differ in at most ``distance``
bits.  The bits are grouped into parts, correlated bits together.  If part i is
searched up to a distance of t_i and the sum of all (t_i + 1) is distance + 1,
each linked pair lies within t_i in some part.  The thresholds may differ
between parts, and a part with t_i = -1 is not searched at all.  Dynamic
programming picks them for the fewest expected candidates, from bit and
collision counts over all fingerprints.  Candidates are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.llm.components import connected_components
from mallpulse.session import materialize

BITS = 64
#: Fingerprints compared with one another in one group; larger buckets are cut into blocks that meet in pairs.
BLOCK = 4_096


def fingerprint(text: bytes | None, shingle: int) -> int:
    """A bit is set if more than half of the shingles' hashes have it; 0 without words.  As a signed long."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    stops = (ends - 1).tolist()[shingle - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8", len(stops))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return compute(text.cast("binary"))


def _bit_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together, summed over a task."""
    total = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = np.unpackbits(batch["fp"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], names=["pair", "n"])


def group_bits(together: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of nearly equal size; each group grows by the bit most correlated with it."""
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs(together / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for n in range(parts):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < BITS // parts + (n < BITS % parts):
            group.append(max(sorted(free), key=lambda bit: tied[bit, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds whose (t + 1) sum to distance + 1 at the least total cost; ``costs[i][t + 1]`` is part i's cost."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for extra, more in enumerate(cost):
                if used + extra <= distance + 1 and (total + more, chosen) < step.get(used + extra, (np.inf, [])):
                    step[used + extra] = total + more, [*chosen, extra - 1]
        best = step
    return best[distance + 1]


def plan_search(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part to search, from counts over all distinct fingerprints."""
    sums = {r["pair"]: r["n"] for r in prints.mapInArrow(_bit_sums, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()}
    together = np.array([sums.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)
    count = prints.count()
    share = np.diag(together) / max(count, 1)
    differ = 2 * share * (1 - share)
    layouts = {parts: group_bits(together, count, parts) for parts in range(2, distance + 2)}
    values = F.explode(F.array(*(F.struct(F.lit(parts * 100 + i).alias("part"), _masked("fp", bits).alias("value"))
                                 for parts, groups in layouts.items() for i, bits in enumerate(groups))))
    equal = {r["part"]: r["pairs"] for r in prints.select(values.alias("v")).groupBy("v.part", "v.value").count()
             .groupBy("part").agg((F.sum(F.col("count").cast("double") * (F.col("count") - 1)) / 2).alias("pairs")).collect()}
    best = (np.inf, [])
    for parts, groups in layouts.items():
        costs = []
        for i, bits in enumerate(groups):
            near = [1.0]  # expected pairs at distance k for each equal pair: sums of products of the bits' odds
            for odds in differ[bits] / (1 - differ[bits]):
                near = [a + odds * b for a, b in zip([*near, 0.0], [0.0, *near])]
            probes = np.cumsum([1.0, *(sum(1 for _ in combinations(bits, k)) / 2 for k in (1, 2))])
            # A compared pair costs about a hundredth of a row sent to a bucket.
            costs.append([0.0] + [100 * count * probes[t] + equal.get(parts * 100 + i, 0.0) * sum(near[:t + 1]) for t in range(3)])
        if distance + 1 <= 3 * parts:
            total, thresholds = allocate(costs, distance)
            if total < best[0]:
                best = total, [(bits, t) for bits, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _masked(column: str, bits: list[int]) -> Column:
    mask = sum(1 << bit for bit in bits)
    return F.col(column).bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask))


def _probes(parts: list[tuple[list[int], int]]):
    """Rows (part, value, fp, home): each fingerprint at its own value and, with up to t bits turned, at others'.

    Of a pair that differs in a part, the side whose lowest differing bit is 0 visits the other.
    """
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fp"].to_numpy().view(np.uint64)
            for part, (bits, threshold) in enumerate(parts):
                own = prints & np.uint64(sum(1 << b for b in bits))
                values, rows, home = [own], [prints], [np.ones(len(own), bool)]
                for k in range(1, threshold + 1):
                    for turned in combinations(bits, k):
                        low = own & np.uint64(1 << turned[0]) == 0
                        values.append(own[low] ^ np.uint64(sum(1 << b for b in turned)))
                        rows.append(prints[low])
                        home.append(np.zeros(low.sum(), bool))
                values, rows, home = map(np.concatenate, (values, rows, home))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), part, np.int32)), pa.array(values.view(np.int64)), pa.array(rows.view(np.int64)), pa.array(home)],
                                                 names=["part", "value", "fp", "home"])
    return probe


def spanning_links(prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints connected within a bucket: at most one for each, never all pairs."""
    label = np.arange(len(prints))
    for ahead in range(1, len(prints)):
        near = np.bitwise_count(prints[ahead:] ^ prints[:-ahead]) <= distance
        at = np.flatnonzero(near & (home[ahead:] | home[:-ahead]))
        a, b = at, at + ahead
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    hung = np.flatnonzero(label != np.arange(len(label)))
    return prints[hung], prints[label[hung]]


def _verify(distance: int):
    """Reads candidates sorted by bucket, holds one bucket's rows at a time, and yields links (a, b)."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] | None = None

        def links(columns, bounds):
            found = [spanning_links(columns[1][a:b], columns[2][a:b], distance) for a, b in zip(bounds, bounds[1:]) if b - a > 1]
            a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            columns = [batch["bucket"].to_numpy(), batch["fp"].to_numpy().view(np.uint64), batch["home"].to_numpy(zero_copy_only=False)]
            if kept:
                columns = [np.concatenate(pair) for pair in zip(kept, columns)]
            if not len(columns[0]):
                continue
            bounds = np.concatenate(([0], np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1))
            kept = [c[bounds[-1]:] for c in columns]
            yield links(columns, bounds)
        if kept:
            yield links(kept, [0, len(kept[0])])
    return verify


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``distance`` bits, directly or through others."""
    rows = prints.mapInArrow(_probes(plan_search(prints, distance)), "part int, value long, fp long, home boolean")
    blocks = (rows.groupBy("part", "value").count().where(F.col("count") > BLOCK)
              .select("part", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    dealt = (rows.join(blocks, ["part", "value"], "left").select("part", "value", "fp", "home", F.explode(meets).alias("cell"))
             .select(F.xxhash64("part", "value", "cell").alias("bucket"), "fp", "home"))
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_verify(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row (doc_id, fp, component_id) for each input row.

    ``fp`` is the fingerprint of the text's ``shingle``-word sequences with A-Z
    in lower case; texts with fewer words have one sequence, null or blank texts
    the fingerprint 0.  ``component_id`` is the smallest id of all documents that
    links of at most ``distance`` bits reach, the row's own included.  Equal
    fingerprints, repeated rows among them, are one node.  A row with a null id
    gets the component of its fingerprint, or null where no row of it has an id.
    """
    marked = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")), "fingerprints")
    nodes = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    joined = connected_components(link_fingerprints(nodes.select("fp"), distance))
    named = nodes.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
