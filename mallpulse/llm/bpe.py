"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

The merges are compiled into a transducer that reads a piece byte by byte.  A
state holds every token boundary that a longer token may still start from, each
with the tokens that lead to it.  Tokens common to all of them are certain and
leave the state, so the lookahead never exceeds the longest token.  States and
steps are built when a text first needs them and are then looked up.

Two tokens may stand side by side exactly when merging their joined bytes gives
these two again.  A row of tokens is the BPE encoding of its bytes exactly when
all neighbours may stand side by side, which leaves one last token for every
prefix.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from mallpulse.llm.tokencounts import read_vocabulary
from mallpulse.llm.words import WordTable

#: Unicode white space, named so that control characters 1C-1F stay outside.
_SPACE = r"\t-\r \x85\xa0  -     　"

#: The split pattern published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
                 .replace(r"[^\s", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]"))

_INSIDE = -1
#: Rows that leave a worker together.
_ROWS = 256
#: Entries of the tables that a worker learns, each of a few hundred bytes at most.
_STATES, _PIECES, _LONGEST_PIECE = 100_000, 400_000, 64
#: Bytes that the decoder takes at once.
_PART = 2 ** 16


class Transducer:
    """Encodes pieces as a rank file's merges do.  Holds at most ``max_states`` states, then starts afresh."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = _STATES):
        self.ranks, self.max_states = ranks, max_states
        self.bytes_of = {rank: piece for piece, rank in ranks.items()}
        self.starts = {piece[:n] for piece in ranks for n in range(1, len(piece))}
        self.tails = WordTable(lambda token: self._edge(token, 1))
        self.heads = WordTable(lambda token: self._edge(token, 0))
        self.neighbours = WordTable(self._may_meet)
        self._reset()

    def _reset(self) -> None:
        # A state maps the next byte to the next state and the tokens that are certain by then.  Under
        # _INSIDE it holds the bytes read since the last certain token and, for each boundary that a
        # token may still start from, the bytes since it and the tokens that lead to it.
        self.first: dict = {_INSIDE: (b"", [(b"", ())])}
        self.states = {b"": self.first}

    def merge(self, piece: bytes, least: int = 1) -> list[bytes]:
        """Plain merging, lowest rank first, until ``least`` parts are left or no two parts merge."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]] | None:
        """The parts that stand at one end of a token while it is merged, each with the rank that uses it up.

        None if merging never makes the token.
        """
        parts, piece = [], self.bytes_of[token]
        used = np.inf
        while True:
            parts.append((piece, used))
            if len(piece) == 1:
                return parts[::-1]
            halves = self.merge(piece, 2)
            if len(halves) > 2:
                return None
            used, piece = self.ranks[piece], halves[side]

    def _may_meet(self, pair: tuple[int | None, int]) -> bool:
        left, right = pair
        after = self.heads[right]
        if left is None or after is None:
            return after is not None
        before, ranks = self.tails[left], self.ranks
        i = j = 0
        while True:  # both sides merge on their own as long as nothing merges across
            (a, a_used), (b, b_used) = before[i], after[j]
            across = ranks.get(a + b, np.inf)
            if across < a_used and across <= b_used and across != np.inf:
                return False
            if a_used == b_used == np.inf:
                return True
            if a_used <= b_used:
                i += 1
            else:
                j += 1

    def _step(self, state: dict, byte: int) -> tuple[dict | None, tuple[int, ...]]:
        """Adds a state's missing step; it leads to None where no row of tokens fits."""
        read, paths = state[_INSIDE]
        kept, whole, last = [], None, bytes([byte])
        for rest, path in paths:
            rest += last
            if whole is None and (token := self.ranks.get(rest)) is not None and self.neighbours[path[-1] if path else None, token]:
                whole = (*path, token)
            if rest in self.starts:
                kept.append((rest, path))
        if whole is None:
            state[byte] = None, ()
            return state[byte]
        kept.append((b"", whole))
        certain = len(os.path.commonprefix([path for _, path in kept]))
        read = (read + last)[sum(len(self.bytes_of[t]) for t in whole[:certain]):]
        if read not in self.states:
            self.states[read] = {_INSIDE: (read, [(rest, path[certain:]) for rest, path in kept])}
        state[byte] = self.states[read], whole[:certain]
        return state[byte]

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece.

        A state doesn't remember the last certain token, which keeps states few.
        So neighbours are checked at the end; where two may not meet, which is
        rare, plain merging encodes the piece.
        """
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.states) > self.max_states:
            self._reset()
        state, out = self.first, []
        for byte in piece:
            state, certain = state.get(byte) or self._step(state, byte)
            if certain:
                out += certain
            elif state is None:
                break
        else:
            out += state[_INSIDE][1][-1][1]
            if all(map(self.neighbours.__getitem__, zip(out, out[1:]))):
                return tuple(out)
        return tuple(self.ranks[part] for part in self.merge(piece))


class RankTable(dict):
    """Ranks by piece.  What a worker compiles from them and learns stays with them between its tasks."""

    @cached_property
    def pieces(self) -> WordTable:
        """The token ids of a piece of text, as the bytes of 32-bit integers."""
        transducer = Transducer(self)
        return WordTable(lambda piece: np.array(transducer.encode(piece.encode()), np.int32).tobytes(), _PIECES, _LONGEST_PIECE)

    @cached_property
    def by_id(self) -> pa.Array:
        """The piece at the place of its id."""
        pieces: list[bytes | None] = [None] * (max(self.values(), default=-1) + 1)
        for piece, rank in self.items():
            pieces[rank] = piece
        return pa.array(pieces, pa.binary())


def characters(pieces: Iterable[bytes]) -> Iterator[str]:
    """Text as bytes arrive: a character is given out once its last byte is in.

    An incomplete or wrong sequence becomes the replacement character.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for piece in pieces:
        if text := machine.decode(piece):
            yield text
    if text := machine.decode(b"", final=True):
        yield text


def decode_stream(ids: Iterable[int], bytes_of: dict[int, bytes]) -> Iterator[str]:
    """The text of token ids, while they arrive."""
    return characters(map(bytes_of.__getitem__, ids))


def _encode(texts: pa.Array, ranks: RankTable) -> pa.Array:
    tokens, pieces = ranks.pieces.__getitem__, regex.compile(SPLIT_PATTERN).findall
    found = [np.frombuffer(b"".join(map(tokens, pieces(t or ""))), np.int32) for t in texts.to_pylist()]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))


def _decode(ids: pa.Array, ranks: RankTable) -> pa.Array:
    pieces = ranks.by_id.take(ids.flatten())  # side by side in one buffer
    _, ends, data = pieces.buffers()
    ends, data = np.frombuffer(ends, np.int32), memoryview(data or b"")
    rows = ends[np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])].tolist()
    return pa.array(["".join(characters(bytes(data[at:min(at + _PART, b)]) for at in range(a, b, _PART))) for a, b in zip(rows, rows[1:])], pa.string())


#: What each step makes: (source column, new column, its type, function).
_ENCODING = ("text", "ids", "array<int>", _encode)
_DECODING = ("ids", "decoded", "string", _decode)


def _with_columns(rows: DataFrame, rank_path: str | None, *steps: tuple) -> DataFrame:
    """``rows`` with the columns that ``steps`` make in one worker; few rows at a time, as one may hold a book."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = rows.sparkSession.sparkContext.broadcast(RankTable(read_vocabulary(path)))
    rows = rows.drop(*[name for _, name, _, _ in steps])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                for source, name, _, compute in steps:
                    part = part.append_column(name, compute(part[source], ranks.value))
                yield part
    return rows.mapInArrow(add, StructType([*rows.schema.fields, *(StructField(name, DataType.fromDDL(kind)) for _, name, kind, _ in steps)]))


def encode_texts(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The input with a column ``ids`` (array of int), which replaces a column of that name.

    Each match of the split pattern is encoded by itself, without special
    tokens.  A null or empty text has no ids.  ``rank_path`` defaults to the
    multilingual file in the folder that TOKENIZER_DIR names.
    """
    return _with_columns(docs, rank_path, _ENCODING)


def decode_ids(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The input with a column ``decoded`` (string) made from ``ids``; null ids decode to an empty text."""
    return _with_columns(encoded, rank_path, _DECODING)


def encode_and_decode(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The input with both columns: ``ids`` as from :func:`encode_texts`, and ``decoded``, the text that they give again.

    One worker does both, with one copy of the ranks.
    """
    return _with_columns(docs, rank_path, _ENCODING, _DECODING)
