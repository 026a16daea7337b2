"""Audit of how corpus filters interact: what each removes in every order of application.

Every filter is a condition on a document, so one bit mask says which ones it
fails, and all orders follow from the number of documents per mask.  The costly
filter removes repeated texts.  A counting Bloom filter over text hashes, merged
from small sketches of all tasks, finds the texts that can't occur twice.  Only the
others are grouped by their full text, to find the smallest id of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.session import materialize

#: Texts to a block of the Bloom filter, and the bits of a cell number within it: eight cells to a text.
BLOCK_TEXTS, _CELL_BITS, _PROBES = 2 ** 15, 18, 3

WORD = r"[^\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short (A), too repetitive (B), too many capitals (C), markup (D)."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def _cells(place: Column) -> list[Column]:
    """The cells of a text within its block, from a hash of its hash."""
    mixed = F.xxhash64(place)
    return [F.shiftrightunsigned(mixed, i * _CELL_BITS).bitwiseAND(2 ** _CELL_BITS - 1) for i in range(_PROBES)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, the cells that a batch of texts touches, twice if several do."""
    for batch in batches:
        block = batch["block"].to_numpy()
        keys = np.concatenate([block << _CELL_BITS | batch[f"cell{i}"].to_numpy() for i in range(_PROBES)])
        keys, counts = np.unique(keys, return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2))
        blocks, starts = np.unique(keys >> _CELL_BITS, return_index=True)
        cells = np.split((keys & (2 ** _CELL_BITS - 1)).astype(np.uint32), starts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array([c.tobytes() for c in cells], pa.binary())], names=["block", "cells"])


def _merge(sketches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters of one block added up, as a bit for every cell that counts more than one text."""
    counts, block = np.zeros(2 ** _CELL_BITS, np.uint8), None
    for batch in sketches:
        for row in batch.to_pylist():
            block = row["block"]
            cells, more = np.unique(np.frombuffer(row["cells"], np.uint32), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + more, 2)
    crowded = np.packbits(counts > 1, bitorder="little").view(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([crowded])], names=["block", "crowded"])


def possible_repeats(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``texts`` (text, place) whose text may occur more than once, and a few others.

    ``places`` has the ``place``, a 64-bit hash of the text, of every row.  The
    merged filter takes a byte to a row.  It is joined by block: sent to all tasks
    while it is small, and met by a shuffle once it isn't.
    """
    blocks = max(1, -(-places.count() // BLOCK_TEXTS))
    block = F.pmod("place", F.lit(blocks))
    sketches = places.select(block.alias("block"), *[c.alias(f"cell{i}") for i, c in enumerate(_cells(F.col("place")))])
    merged = materialize(sketches.mapInArrow(_sketch, "block long, cells binary").groupBy("block").applyInArrow(_merge, "block long, crowded array<long>"), "bloom")
    crowded = F.lit(True)
    for cell in _cells(F.col("place")):
        crowded &= F.getbit(F.get("crowded", F.shiftright(cell, 6).cast("int")), cell.bitwiseAND(63).cast("int")) == 1
    return texts.join(merged, (block == merged["block"]) & crowded).select(texts.columns)


def failure_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, source, mask) for each row: bit i is set if the document fails filter ``ABCDE``[i].

    A null text counts as empty.  E fails a document whose whole text another one
    with a smaller id has; a null id is larger than all others.  Rows that repeat
    the smallest id pass.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((fails.cast("int") * 2 ** i for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    facts = materialize(docs.select("doc_id", "source", mask.alias("mask"), digest.alias("digest"), F.xxhash64(text).alias("place")), "filter-masks")
    repeats = possible_repeats(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("place")), facts.select("place"))
    firsts = repeats.groupBy("text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    firsts = firsts.select(F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), "first")
    late = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return facts.join(firsts, "digest", "left").select("doc_id", "source", (F.col("mask") + 16 * late.cast("int")).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at each step of all 120 orders, for each source.

    Columns: part (the source; empty for null), filter_order, step, kept, removed
    (here), redundant (fails this filter, removed earlier), unique_fails (fails this
    filter only), good_lost and toxic_lost (removed here with that label), and
    shapley (this filter's removals summed over all orders).  ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; of several rows for one id any 1 counts.
    Without documents there is no row.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.expr("quality <=> 1").cast("int")).alias("good"), F.max(F.expr("toxic <=> 1").cast("int")).alias("bad"))
    masks = failure_masks(docs).join(known, "doc_id", "left")
    counted = masks.groupBy(F.coalesce("source", F.lit("")).alias("part"), "mask").agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    # at most 32 masks to a source
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "bad")).alias("masks"))
    steps = F.array(*[F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(1 << "ABCDE".index(order[i])).alias("own"),
                               F.lit(sum(1 << "ABCDE".index(f) for f in order[:i])).alias("before")) for order in permutations("ABCDE") for i in range(5)])

    own, before = F.col("at.own"), F.col("at.before")

    def fails(m: Column) -> Column:
        return m["mask"].bitwiseAND(own) > 0

    def is_left(m: Column) -> Column:
        return m["mask"].bitwiseAND(before) == 0

    def total(where, value) -> Column:
        return F.aggregate(F.filter("masks", where), F.lit(0).cast("long"), lambda so_far, m: so_far + value(m))

    return parts.select("part", "masks", F.explode(steps).alias("at")).select(
        "part", "at.filter_order", "at.step",
        total(lambda m: is_left(m) & ~fails(m), lambda m: m["n"]).alias("kept"),
        total(lambda m: is_left(m) & fails(m), lambda m: m["n"]).alias("removed"),
        total(lambda m: ~is_left(m) & fails(m), lambda m: m["n"]).alias("redundant"),
        total(lambda m: m["mask"] == own, lambda m: m["n"]).alias("unique_fails"),
        total(lambda m: is_left(m) & fails(m), lambda m: m["good"]).alias("good_lost"),
        total(lambda m: is_left(m) & fails(m), lambda m: m["bad"]).alias("toxic_lost"),
        # of the filters that a document fails, each comes first in equally many orders
        total(fails, lambda m: m["n"] * (120 / F.bit_count(m["mask"])).cast("long")).alias("shapley"))
