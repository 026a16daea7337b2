"""Removal of long word sequences that occur more than once in a corpus.

Every window of ``window`` consecutive words whose sequence also starts
somewhere else is cut, wherever it stands.  Comparing all windows would send
each word ``window`` times over the network, so windows are dealt out by
minimiser, the smallest hash of a few consecutive words inside a window:

1. Equal windows have equal minimisers, so a window whose minimiser occurs once
   in the corpus is unique.  Only minimisers are counted at first.
2. Of the rest, consecutive windows that share a minimiser travel as one packed
   string to that minimiser's bucket, where sorting finds the equal ones.
3. A minimiser with very many windows (a passage in a third of all documents)
   has no bucket.  Its windows go out one by one as 128-bit digests, each digest
   at most once from each task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.llm.words import hash_table, sliding_min, window_hashes, word_hashes
from mallpulse.session import materialize

#: Consecutive words whose hash can be a window's minimiser.
ANCHOR_WORDS = 8
#: Windows that one bucket sorts at most; minimisers with more go out as digests.
BUCKET_WINDOWS = 20_000

_RUNS = "doc_id long, text_hash long, start int, windows int, minimiser long, inner boolean"
_PARCELS = "doc_id long, text_hash long, start int, windows int, bucket long, packed binary"
_SPANS = "doc_id long, text_hash long, start int, stop int"


def _find_runs(window: int):
    """Rows for every run of windows that share a minimiser; ``inner``: one of them occurs twice in its document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, span = hash_table(), window - ANCHOR_WORDS + 1
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"].to_pylist()):
                hashes = word_hashes(text.split(), table)
                if len(hashes) < window:
                    continue
                anchors = window_hashes(hashes, ANCHOR_WORDS)
                least = sliding_min(anchors, span)
                starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
                inner = np.zeros(len(starts), bool)
                if len(np.unique(anchors)) < len(anchors):
                    whole = window_hashes(hashes, window)
                    order = np.argsort(whole, kind="stable")
                    same = whole[order][1:] == whole[order][:-1]
                    twice = np.zeros(len(whole), bool)
                    twice[order[1:][same]] = twice[order[:-1][same]] = True
                    inner = np.logical_or.reduceat(twice, starts)
                found.append((np.full(len(starts), row), starts, np.diff(starts, append=len(least)), least[starts].view(np.int64), inner))
            if found:
                rows, starts, windows, least, inner = map(np.concatenate, zip(*found))
                ids = [batch[name].take(pa.array(rows)) for name in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(starts, pa.int32()), pa.array(windows, pa.int32()), pa.array(least), pa.array(inner)],
                                                 names=["doc_id", "text_hash", "start", "windows", "minimiser", "inner"])
    return find


def _parcels(window: int):
    """Packs each run for its bucket.  Runs of very common minimisers become digests of single windows.

    A digest seen twice in a batch is repeated for certain.  Its later sights go
    out as finished spans (``windows`` is minus their length in words), and its
    first one as a parcel (``windows`` is 0) that tells the bucket so.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = defaultdict(list)
            ids, hashes = batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()

            def put(row, start, windows, bucket, packed):
                for name, value in zip(("doc_id", "text_hash", "start", "windows", "bucket", "packed"), (ids[row], hashes[row], start, windows, bucket, packed)):
                    out[name].append(value)

            once: dict[bytes, tuple] = {}
            again: set[bytes] = set()
            done = defaultdict(list)
            for row, (text, runs) in enumerate(zip(batch["text"].to_pylist(), batch["runs"].to_pylist())):
                if not runs:
                    continue
                words = text.split()
                for run in runs:
                    start, windows = run["start"], run["windows"]
                    if not run["common"]:
                        put(row, start, windows, run["minimiser"], b" ".join(words[start:start + windows + window - 1]))
                        continue
                    for at in range(start, start + windows):
                        digest = xxhash.xxh3_128_digest(b" ".join(words[at:at + window]))
                        if digest in once:
                            again.add(digest)
                            done[row].append(at)
                        else:
                            once[digest] = row, at
            for digest, (row, at) in once.items():
                bucket = int.from_bytes(digest[:8], "little", signed=True)
                put(row, at, 0, bucket, digest + (b"2" if digest in again else b"1"))
            for row, starts in done.items():
                for start, stop in _joined(starts, window):
                    put(row, start, start - stop, hashes[row] + start & 0x7FFFFFFF, None)
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=list(out))
    return pack


def _bucket_spans(parcels: list[tuple], window: int) -> Iterator[tuple]:
    """(doc_id, text_hash, start, stop) of the repeated windows among one bucket's parcels."""
    seen = []
    for n, (_, _, start, windows, packed) in enumerate(parcels):
        if windows == 0:
            seen += [(packed[:16], n, start)] * int(packed[16:])
            continue
        ends = [-1, *np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist(), len(packed)]
        seen += [(packed[ends[i] + 1:ends[i + window]], n, start + i) for i in range(windows)]
    seen.sort()
    repeated = defaultdict(set)
    for a, b in zip(seen, seen[1:]):
        if a[0] == b[0]:
            repeated[a[1]].add(a[2])
            repeated[b[1]].add(b[2])
    for n, starts in repeated.items():
        yield from ((*parcels[n][:2], start, stop) for start, stop in _joined(starts, window))


def _joined(starts, window: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start in sorted(starts):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], start + window
        else:
            spans.append((start, start + window))
    return spans


def _sort_buckets(window: int):
    """Reads parcels sorted by bucket and yields spans; holds one bucket at a time."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, parcels, spans = None, [], []

        def flush():
            columns = list(zip(*spans)) or [[]] * 4
            spans.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                                              names=["doc_id", "text_hash", "start", "stop"])

        for batch in batches:
            for key, *parcel in zip(*(batch[name].to_pylist() for name in ("bucket", "doc_id", "text_hash", "start", "windows", "packed"))):
                if parcel[3] < 0:
                    spans.append((*parcel[:3], parcel[2] - parcel[3]))
                    continue
                if key != bucket:
                    spans += _bucket_spans(parcels, window) if len(parcels) > 1 or parcels and parcels[0][3] != 1 else ()
                    bucket, parcels = key, []
                parcels.append(parcel)
            if len(spans) > 50_000:
                yield flush()
        spans += _bucket_spans(parcels, window)
        yield flush()
    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = text.split() if text else []
            rest, at = [], 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                rest += words[at:span["start"]]
                at = max(at, span["stop"])
            rest += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept) for each input row.

    ``kept`` is the UTF-8 text (binary) of the words outside every repeated
    window, joined by one blank.  Windows are judged on the input, so all copies
    go.  Null and empty texts have no words.  Repeated rows are copies of each
    other and lose every whole window.  Rows with a null id are treated alike.
    Other columns are ignored.  ``window`` is at least ``ANCHOR_WORDS``.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_hash"))
    runs = materialize(texts.where("text is not null").mapInArrow(_find_runs(window), _RUNS), "window-runs")
    common = (runs.groupBy("minimiser").agg(F.count("*").alias("n"), F.sum("windows").alias("total"), F.max("inner").alias("inner"))
              .where("n > 1 or inner").select("minimiser", (F.col("total") > BUCKET_WINDOWS).alias("common")))
    wanted = (runs.join(common, "minimiser").groupBy("doc_id", "text_hash")
              .agg(F.array_distinct(F.collect_list(F.struct("start", "windows", "minimiser", "common"))).alias("runs")))

    def with_list(lists: DataFrame, name: str) -> DataFrame:
        """All texts with their list.  Both uses join alike, so Spark deals the texts out once."""
        other = lists.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), name)
        return texts.join(other, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").drop("id", "hash")

    parcels = (with_list(wanted, "runs").select("doc_id", "text_hash", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs")
               .mapInArrow(_parcels(window), _PARCELS))
    spans = (parcels.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sort_buckets(window), _SPANS)
             .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return with_list(spans, "spans").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept binary")
