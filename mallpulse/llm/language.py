"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are
bound into one vector: the product of the three, the first shifted by two places
and the second by one.  A document is the sum of its letter triples, a language
the sum of its documents at equal length.  The prediction is the language whose
profile has the highest cosine with the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
#: Documents multiplied with the triples' vectors at once.
_CHUNK = 128


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _vector(letter: int) -> np.ndarray:
    return np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * np.int8(2) - np.int8(1)


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples, packed into 63 bits, and their counts.  All that isn't a letter separates words."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32).astype(np.int64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:  # no letters
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def document_vectors(texts: list[str | None]) -> np.ndarray:
    """One row of length 1 for each text, or of zeros where it has no letters."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(texts), _CHUNK):
        found = [triples(t) for t in texts[first:first + _CHUNK]]
        known, places = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
        if not len(known):
            continue
        letters, index = np.unique(np.stack([known >> 42, known >> 21 & 0x1FFFFF, known & 0x1FFFFF]), return_inverse=True)
        index, table = index.reshape(3, -1), np.stack([_vector(int(i)) for i in letters])
        for at in range(0, len(known), 16_384):
            part = slice(at, at + 16_384)
            bound = np.roll(table, 2, 1)[index[0, part]] * np.roll(table, 1, 1)[index[1, part]] * table[index[2, part]]
            counts = np.zeros((len(found), len(bound)), np.float32)
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys, _ in found])
            here = (places >= at) & (places < at + 16_384)
            counts[rows[here], places[here] - at] = np.concatenate([n for _, n in found])[here]
            vectors[first:first + len(found)] += counts @ bound.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _profile_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        vectors = document_vectors(batch["text"].to_pylist())
        for language, group in pd.Series(np.arange(len(vectors))).groupby(batch["lang"].to_pandas()):
            total[language] = total.get(language, 0) + vectors[group].sum(0, dtype=np.float64)
    for language, vector in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([language] * DIMENSIONS), pa.array(np.arange(DIMENSIONS)), pa.array(vector)], names=["lang", "place", "total"])


def learn_profiles(docs: DataFrame, per_language: int = 3_000) -> dict[str, np.ndarray]:
    """A profile for each non-null ``lang``, from about ``per_language`` documents of it, drawn by a hash of the id."""
    docs = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text")
    sums = drawn.mapInArrow(_profile_sums, "lang string, place long, total double").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    profiles: dict[str, np.ndarray] = {}
    for row in sums.collect():
        profiles.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["total"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def predict_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct (lang, score): the closest profile and its cosine, at least 0; ``und`` and 0 for texts without letters.

    Of equally close languages the first by name wins.
    """
    names = np.array([*profiles, "und"], dtype=object)
    matrix = np.array([*profiles.values()], np.float32).reshape(-1, DIMENSIONS).T

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            vectors = document_vectors(texts.tolist())
            scores = np.column_stack([vectors @ matrix, np.full(len(vectors), -2.0)])
            best = np.where(vectors.any(1), scores.argmax(1), len(names) - 1)
            yield pd.DataFrame({"lang": names[best], "score": np.clip(scores[np.arange(len(best)), best], 0, 1)})
    return predict(text)
