"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics: length, word variety, direct
repeats, capitals, symbols and the like.  For both labels a normal distribution
is fitted to them, with the covariance shrunk towards a multiple of the
identity.  The score is the probability of label 1 that the two log-densities
give, computed from Mahalanobis distances with Cholesky factors kept from the
fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.session import materialize

#: Byte groups whose share of a text is a statistic.
_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*@^~<>{}[]\\=+_", b"|", b"!?", b".,;:", b"\n"]
_MEMBER = np.array([[byte in group for group in _GROUPS] for byte in range(256)], float)
SIZE = len(_GROUPS) + 6


def statistics(text: bytes | None) -> np.ndarray:
    """The statistics of one text; a null text counts as empty.

    Shares are taken of the text and some more neutral words, so that a very
    short text isn't judged by chance.
    """
    text = text or b""
    words = text.split()
    n, size = len(words) + 20, len(text) + 120
    again = len(words) - len(set(words))
    pairs_again = max(len(words) - 1, 0) - len(set(zip(words, words[1:])))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MEMBER / size
    return np.array([np.log(n), np.log(size / n), again / n, np.sqrt(sum(map(eq, words, words[1:])) / n),
                     np.sqrt(pairs_again / n), np.sqrt(max(map(len, words), default=0) / size), *np.sqrt(shares)])


def statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype=object)
    return compute(text.cast("binary"))


@dataclass
class QualityModel:
    """Centre and scale of the statistics; per label the mean, inverse Cholesky factor and log weight."""

    centre: np.ndarray
    scale: np.ndarray
    classes: list[tuple[np.ndarray, np.ndarray, float]]
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(rows), self.prior)
        rows = (rows - self.centre) / self.scale
        bad, good = (weight - (((rows - mean) @ inverse.T) ** 2).sum(1) / 2 for mean, inverse, weight in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and label, the sums of all products of (1, statistics) with itself."""
    total = np.zeros((2, SIZE + 1, SIZE + 1))
    for batch in batches:
        labels = batch["quality"].to_numpy()
        rows = np.column_stack([np.ones(len(labels)), np.array(batch["stats"].flatten()).reshape(-1, SIZE)])
        for label in (0, 1):
            total[label] += rows[labels == label].T @ rows[labels == label]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) for each input row."""
    return docs.select("doc_id", statistics_column(F.col("text")).alias("stats"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, from which nothing is learned; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(stats: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on all rows of ``stats`` that ``labels`` (doc_id, quality 0 or 1) covers and that are not held out.

    Only sums of products leave the workers.  Where a label has fewer than two
    rows, every score is the share of label 1, or 0.5 without any labelled row.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = stats.where(~is_held_out(F.col("doc_id"))).join(known, "doc_id").select("quality", "stats")
    cells = {r["cell"]: r["total"] for r in rows.mapInArrow(_sums, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()}
    sums = np.array([cells.get(i, 0.0) for i in range(2 * (SIZE + 1) ** 2)]).reshape(2, SIZE + 1, SIZE + 1)
    both, counts = sums.sum(0), sums[:, 0, 0]
    n = max(both[0, 0], 1)
    centre = both[0, 1:] / n
    scale = np.sqrt(np.maximum(np.diag(both)[1:] / n - centre ** 2, 1e-6))
    classes = []
    for total, count in zip(sums, counts):
        if count >= 2:
            mean = total[0, 1:] / count
            spread = (total[1:, 1:] / count - np.outer(mean, mean)) / np.outer(scale, scale)
            spread = (1 - shrinkage) * spread + shrinkage * max(np.trace(spread) / SIZE, 1e-3) * np.eye(SIZE)
            factor = np.linalg.cholesky(spread)
            classes.append(((mean - centre) / scale, np.linalg.inv(factor), float(np.log(count / n) - np.log(np.diag(factor)).sum())))
    return QualityModel(centre, scale, classes, counts[1] / n if both[0, 0] else 0.5)


def score_statistics(stats: Column, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")
    return score(stats)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row (doc_id, held_out, score) for each input row; ``score`` is the probability of label 1.

    Only the text decides a score; null and empty texts get one too.
    """
    stats = materialize(text_statistics(docs), "text-statistics")
    return stats.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score_statistics(F.col("stats"), fit_quality(stats, labels)).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns."""
    model = fit_quality(materialize(text_statistics(docs), "text-statistics"), labels)
    return docs.where(score_statistics(statistics_column(F.col("text")), model) >= least)
