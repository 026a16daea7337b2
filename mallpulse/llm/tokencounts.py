"""Sub-word token counts by a linear longest-match automaton.

A word is cut greedily: the longest vocabulary piece that starts the rest of
the word comes off first.  The automaton is the vocabulary's trie with failure
links.  When no edge fits the next byte, the link of a node leads to the state
reached after taking off the pieces that are certain by then, and the node
stores how many these are.  Every byte is read once, no piece is ever built,
and a word costs time linear in its length.

Pieces that begin a word carry a leading blank in the vocabulary, as in
byte-level vocabularies; all other pieces continue one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallpulse.llm.words import WordTable


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Piece bytes and ids of a rank file: one base64 piece and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


class LongestMatch:
    """Counts greedy longest-match pieces.  Bytes that no piece covers make the word one unknown piece."""

    def __init__(self, pieces):
        self.edges: dict[int, int] = {}  # node * 256 + byte -> node
        made, ends = [], {0: False}  # depth, node, its parent and last byte
        for piece in sorted(pieces, key=len):
            node = 0
            for depth, byte in enumerate(piece):
                step = node * 256 + byte
                if step not in self.edges:
                    self.edges[step] = len(ends)
                    ends[len(ends)] = False
                    made.append((depth, self.edges[step], node, byte))
                node = self.edges[step]
            ends[node] = node != 0
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        for _, node, parent, byte in sorted(made):  # a link leads to a node that is less deep
            if ends[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            back, count = self.fail[parent], self.popped[parent]
            while back >= 0 and back * 256 + byte not in self.edges:
                count += self.popped[back]
                back = self.fail[back]
            if back >= 0:
                self.fail[node], self.popped[node] = self.edges[back * 256 + byte], count

    def count(self, word: bytes) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (step := edges.get(node * 256 + byte)) is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


def piece_count(text: Column, spark, vocabulary_path: str) -> Column:
    """The number of pieces over all words of a text; 0 for a null or empty text."""
    shared = spark.sparkContext.broadcast(LongestMatch(read_vocabulary(vocabulary_path)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = shared.value
        table = WordTable(lambda word: automaton.count(b" " + word))
        for texts in batches:
            yield pd.Series([0 if t is None else sum(map(table.__getitem__, t.split())) for t in texts], dtype="int64")

    return count(text.cast("binary"))


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """One row (doc_id, n_tokens) for each input row; other columns are ignored.

    A null, empty or blank text has 0 tokens.  Repeated rows are counted each.
    ``vocabulary_path`` defaults to the multilingual rank file in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return docs.select("doc_id", piece_count(F.col("text"), docs.sparkSession, path).alias("n_tokens"))
