"""Documents that contain benchmark passages, also with numbers, names or units exchanged.

Texts are canonicalised: numbers, also in words, become a typed placeholder, and so
does whatever follows a number, which may be its unit.  Capitalised words in a row
become one more, as names do and the first words of sentences, which can't be told
from them.  Other words lose case and punctuation.  Windows of the canonical words
of benchmark items are looked up by hash in every document.  A match counts only if its placeholders
stand for the same things throughout: wherever the item repeats a value, the
document must repeat the value it put there.  Two values of an item may meet in
one, as exchanged numbers do by chance.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallpulse.llm.words import WordTable, window_hashes, word_hashes
from mallpulse.session import materialize

#: Numbers in words, whole or joined by hyphens.
NUMBER_WORDS = frozenset("""zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
    nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion half dozen""".split())
#: Words of an item in a row that are a benchmark passage, however small a part of the item they are.
PASSAGE = 20
#: Benchmark words looked up in one pass over the documents; more take more passes.
BLOCK_WORDS = 4_000_000

_CAPITAL, _NUMBER, _FLAGS = np.uint64(1), np.uint64(2), np.uint64(3)
_NAME_HASH, _NUMBER_HASH, _UNIT_HASH = _PLACEHOLDERS = tuple(np.uint64(xxhash.xxh64_intdigest(t) & ~3) for t in ("<name>", "<number>", "<unit>"))


def _describe(word: bytes) -> int:
    """62 bits of hash over the bare word in lower case, then whether it may be a name and whether it is a number."""
    text = word.decode("utf-8", "replace")
    bare = text if text.isalnum() else "".join(c for c in text if c.isalnum()) or text
    low = bare.lower()
    number = low in NUMBER_WORDS or any(map(str.isdigit, bare)) or "-" in text and all(part in NUMBER_WORDS for part in text.lower().strip(".,;:!?()").split("-"))
    return xxhash.xxh64_intdigest(low) & ~3 | (bare[0].isupper() and bare[1:] == low[1:]) | number << 1


def canonical(words: list[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """For each canonical word a hash, equal for all that one placeholder stands for, and a hash of what stands there."""
    found = word_hashes(words, table)
    if not len(found):
        return found, found
    number = found & _NUMBER != 0
    name = (found & _CAPITAL != 0) & ~number
    starts = np.flatnonzero(~name | ~np.concatenate(([False], name[:-1])))
    values = np.add.reduceat(found & ~_FLAGS, starts)
    number, name = number[starts], name[starts]
    hashes = values.copy()
    hashes[np.concatenate(([False], number[:-1]))] = _UNIT_HASH
    hashes[name] = _NAME_HASH
    hashes[number] = _NUMBER_HASH
    return hashes, values


class Templates:
    """The windows of some benchmark items, by hash."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        self.items, self.window = items, window

    @cached_property
    def table(self) -> WordTable:
        return WordTable(_describe)

    @cached_property
    def canonical(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [canonical(text.split(), self.table) for _, text in self.items]

    @cached_property
    def places(self) -> dict[int, dict[int, list[tuple[int, int]]]]:
        """By window length and hash, (item number, position); items shorter than a window are one window."""
        found: dict = defaultdict(lambda: defaultdict(list))
        for number, (hashes, _) in enumerate(self.canonical):
            size = min(self.window, len(hashes))
            for at, key in enumerate(window_hashes(hashes, size).tolist() if size else ()):
                found[size][key].append((number, at))
        return {size: dict(keys) for size, keys in found.items()}

    @cached_property
    def sieves(self) -> dict[int, np.ndarray]:
        """For each window length, a bit table that lets few other hashes through."""
        sieves = {}
        for size, keys in self.places.items():
            sieves[size] = np.zeros(1 << 22, bool)
            sieves[size][np.fromiter(keys, np.uint64, len(keys)) >> np.uint64(42)] = True
        return sieves

    def matches(self, words: list[bytes]) -> dict[int, tuple[float, int]]:
        """By item number, the share of its windows that a document holds and the length of the longest passage."""
        (hashes, values), seen = canonical(words, self.table), defaultdict(list)
        for size, sieve in self.sieves.items():
            keys = window_hashes(hashes, size)
            for at in np.flatnonzero(sieve[keys >> np.uint64(42)]).tolist():
                for number, place in self.places[size].get(int(keys[at]), ()):
                    seen[number].append((place, at, size))
        return {number: (self._consistent(number, places, values), self._longest_passage(number, places, values)) for number, places in seen.items()}

    def _consistent(self, number: int, places: list[tuple[int, int, int]], ours: np.ndarray) -> float:
        hashes, theirs = self.canonical[number]
        copies: dict[int, tuple[dict, set]] = defaultdict(lambda: ({}, set()))
        for place, at, size in sorted(places):
            there, held = copies[at - place]
            slots = [(theirs[place + k], ours[at + k]) for k in range(size) if hashes[place + k] in _PLACEHOLDERS]
            values = dict(slots)
            if all(there.get(a, b) == b == values[a] for a, b in slots):
                there.update(values)
                held.add(place)
        return len(set().union(*(held for _, held in copies.values()))) / max(1, len(theirs) - self.window + 1)

    def _longest_passage(self, number: int, places: list[tuple[int, int, int]], values: np.ndarray) -> int:
        """Words in the longest run of consecutive windows throughout which placeholders stand for the same things.

        At least half of a passage has to be the same words in both texts: a row
        of numbers is no passage of any other row of numbers.
        """
        (hashes, item), longest = self.canonical[number], 0
        copies: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for place, at, size in sorted(places):
            copies[at - place].append((place, size))
        for shift, held in copies.items():
            start = stop = 0
            same: list[int] = []
            last: dict[int, tuple[int, int]] = {}
            for place, size in held:
                if place > stop:
                    start = stop = place
                for k in range(stop, place + size):
                    theirs, ours = item[k], values[k + shift]
                    if hashes[k] in _PLACEHOLDERS:
                        value, before = last.get(theirs, (ours, k))
                        if value != ours:
                            start = max(start, before + 1)
                        last[theirs] = ours, k
                    if theirs == ours:
                        same.append(k)
                    longest = max(longest, min(k + 1 - start, 2 * (len(same) - bisect_left(same, start))))
                stop = place + size
        return longest


def find_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, share: float = 0.5, passage: int = PASSAGE) -> DataFrame:
    """(doc_id, item_id, share) for each document and item of which it holds at least ``share`` of all windows or ``passage`` words in a row.

    Each input row is judged by itself; repeated rows give repeated results, rows
    with a null id a null id.  Null or empty texts and items match nothing.
    Other columns are ignored.  The benchmark is sent to the workers in blocks of
    about ``BLOCK_WORDS`` words, with one pass over the documents for each.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
                        .where("text is not null").distinct(), "benchmark")
    words = items.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = max(1, math.ceil(words / BLOCK_WORDS))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        templates = docs.sparkSession.sparkContext.broadcast(Templates([(r[0], bytes(r[1])) for r in rows], window))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = templates.value
            for batch in batches:
                found = [(row, known.items[number][0], held) for row, text in enumerate(batch["text"].to_pylist())
                         for number, (held, longest) in known.matches(text.split()).items() if held >= share or longest >= passage]
                rows, numbers, held = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int64()), pa.array(held, pa.float64())],
                                                 names=["doc_id", "item_id", "share"])

        return texts.mapInArrow(find, "doc_id long, item_id long, share double")

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    return found
