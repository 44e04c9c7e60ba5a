"""Byte-level BPE encoding and decoding of text columns.

Text is cut into pieces by the GPT-2 split pattern without running a regular
expression.  Every character belongs to one of a few classes, each class is a
transition function of a small automaton, and the automaton's state after
every character comes from an associative scan over those functions.  Looking
at the state before a character tells whether a piece begins there.  Pieces
are then merged pair by pair in rank order, with a bounded cache of pieces
already merged.

``encode`` gives token ids with the byte offset of each token, ``decode``
places each token's bytes at its offset again.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import tables, textops

# Pieces remembered by each Python worker.
CACHE_PIECES = 1 << 17
LONG_PIECE = 64

# Character classes.
SPACE_OTHER, SPACE, LETTER, NUMBER, OTHER, SHORT_FORM, LONG_FORM = range(7)
# States after a character: in white space, in a run, inside or after a contraction such as 's or 'll.
AFTER_OTHER_SPACE, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_LEFT, TWO_LEFT, FRESH = range(8)


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: FRESH}.get(state, IN_LETTERS)
    if kind in (SHORT_FORM, LONG_FORM) and state not in (AFTER_SPACE, IN_OTHERS):
        return ONE_LEFT if kind == SHORT_FORM else TWO_LEFT
    return {SPACE_OTHER: AFTER_OTHER_SPACE, SPACE: AFTER_SPACE, NUMBER: IN_NUMBERS}.get(kind, IN_OTHERS)


def _begins(state: int, kind: int) -> bool:
    """Whether a piece begins at a character of ``kind``; white space within white space is settled elsewhere."""
    if kind in (SPACE_OTHER, SPACE):
        return state not in (AFTER_OTHER_SPACE, AFTER_SPACE)
    if state == AFTER_SPACE:
        return False
    if kind == LETTER:
        return state not in (IN_LETTERS, ONE_LEFT, TWO_LEFT)
    return state != (IN_NUMBERS if kind == NUMBER else IN_OTHERS)


class Automaton:
    """The automaton's transition functions, closed under composition, as lookup tables."""

    def __init__(self) -> None:
        kinds, states = range(7), range(8)
        single = [tuple(_next_state(s, k) for s in states) for k in kinds]
        # At a text's first character the state before it is always FRESH.
        first = [(f[FRESH],) * len(states) for f in single]
        functions = list(dict.fromkeys([*single, *first]))
        for f in functions:
            functions += [h for g in [*single, *first] if (h := tuple(g[s] for s in f)) not in functions]
        number = {f: i for i, f in enumerate(functions)}
        self.of_kind = np.array([number[f] for f in [*single, *first]], np.uint8)
        self.apply = np.array(functions, np.uint8)
        self.size = len(functions)
        self.then = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions],
                             np.uint8).ravel()
        self.begins = np.array([[_begins(s, k) for k in kinds] for s in states])

    def scan(self, f: np.ndarray) -> np.ndarray:
        """Entry i becomes the composition of all functions up to i."""
        if len(f) < 64:
            out = f.copy()
            for i in range(1, len(f)):
                out[i] = self.then[int(out[i - 1]) * self.size + int(f[i])]
            return out
        width = int(len(f) ** 0.5)
        rows = -(-len(f) // width)
        # Column i holds the i-th character of every block, so one step advances all blocks.
        block = np.full(rows * width, f[-1], np.uint8)
        block[:len(f)] = f
        block = np.ascontiguousarray(block.reshape(rows, width).T)
        for i in range(1, width):
            block[i] = self.then[block[i - 1].astype(np.uint16) * self.size + block[i]]
        before = self.scan(block[-1])[:-1]
        block[:, 1:] = self.then[before.astype(np.uint16) * self.size + block[:, 1:]]
        return block.T.ravel()[:len(f)]


@lru_cache(maxsize=1)
def automaton() -> Automaton:
    return Automaton()


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    general = textops.categories()
    kinds = np.full(len(general), OTHER, np.uint8)
    kinds[general == ord("L")] = LETTER
    kinds[general == ord("N")] = NUMBER
    kinds[textops.WHITE_SPACE] = SPACE_OTHER
    kinds[ord(" ")] = SPACE
    return kinds


def piece_starts(text: textops.Text) -> np.ndarray:
    """Code-point positions at which the split pattern's matches begin."""
    points, edges = text.points, text.point_at
    if not len(points):
        return np.zeros(0, np.int64)
    kinds = character_classes()[points]
    first = np.zeros(len(points), bool)
    first[edges[:-1][np.diff(edges) > 0]] = True
    marks = np.flatnonzero(points == ord("'"))
    ends = edges[np.searchsorted(edges, marks, "right")]
    ahead = np.concatenate([points, np.zeros(2, np.uint32)])
    one = np.where(marks + 1 < ends, ahead[marks + 1], 0)
    two = np.where(marks + 2 < ends, ahead[marks + 2], 0)
    kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
    for a, b in ("re", "ve", "ll"):
        kinds[marks[(one == ord(a)) & (two == ord(b))]] = LONG_FORM
    machine = automaton()
    state = machine.apply[machine.scan(machine.of_kind[kinds + 7 * first]), FRESH]
    before = np.empty_like(state)
    before[0], before[1:] = FRESH, state[:-1]
    before[first] = FRESH
    begins = machine.begins[before, kinds]
    # The last white space of a run stands apart from the run when text follows.
    blank = kinds <= SPACE
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:])
    begins[last] = True
    return np.flatnonzero(begins)


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece by a heap of pairs, so that a very long piece takes n log n steps."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and end[start] < n:
            stop = end[end[start]]
            rank = ranks.get(piece[start:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, start, stop))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        # Outdated when either part has grown or gone since.
        if middle <= start or middle >= n or end[middle] != stop:
            continue
        end[start], end[middle] = stop, -1
        if stop < n:
            before[stop] = start
        offer(start)
        offer(before[start])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class Codec:
    """One vocabulary: ranks, token bytes and the cache of merged pieces."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.count = max(self.ranks.values()) + 1
        tokens = [b""] * self.count
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.bytes_at = np.cumsum(self.lengths) - self.lengths
        self.all_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = {(self.ranks[t[:i]] * self.count + self.ranks[t[i:]]): rank for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self.merged: dict[bytes, bytes] = {}

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or ``count`` where there is none."""
        keys = left.astype(np.int64) * self.count + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], np.int32(self.count))

    def merge_equally_long(self, pieces: list[bytes]) -> None:
        """Merge pieces of one length together: each round merges the pair of lowest rank in every piece."""
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)]
        of = np.arange(len(pieces))
        pairs = self.rank_pairs(ids[:, :-1], ids[:, 1:])
        while len(of):
            width = ids.shape[1]
            if width > 1:
                best = pairs.argmin(axis=1)
                rank = pairs[np.arange(len(of)), best]
                done = rank == self.count
            else:
                done = np.ones(len(of), bool)
            if done.any():
                for i, row in zip(of[done].tolist(), ids[done]):
                    self.merged[pieces[i]] = row.tobytes()
                if done.all():
                    return
                of, ids, pairs, best, rank = (x[~done] for x in (of, ids, pairs, best, rank))
            row, column = np.arange(len(of)), np.arange(width - 1)
            ids[row, best] = rank
            ids = np.take_along_axis(ids, column + (column > best[:, None]), axis=1)
            pairs = np.take_along_axis(pairs, column[:-1] + (column[:-1] >= best[:, None]), axis=1)
            after, before = np.flatnonzero(best < width - 2), np.flatnonzero(best > 0)
            pairs[after, best[after]] = self.rank_pairs(rank[after], ids[after, best[after] + 1])
            pairs[before, best[before] - 1] = self.rank_pairs(ids[before, best[before] - 1], rank[before])

    def merge(self, pieces: list[bytes]) -> None:
        """Put the packed ids of new pieces into the cache."""
        by_length: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece in self.ranks:
                self.merged[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                self.merged[piece] = np.array(merge_long_piece(piece, self.ranks), np.int32).tobytes()
            else:
                by_length.setdefault(len(piece), []).append(piece)
        for same in by_length.values():
            self.merge_equally_long(same)

    def piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, packed as 32-bit integers."""
        merged = self.merged
        if len(merged) > CACHE_PIECES:
            merged.clear()
        new = {piece for piece in pieces if piece not in merged}
        if new:
            self.merge(list(new))
        return list(map(merged.__getitem__, pieces))

    def encode(self, column: pa.Array) -> pa.StructArray:
        text = textops.unpack(column)
        starts = piece_starts(text)
        # Documents begin at piece boundaries, so their pieces are a range of all pieces.
        piece_at = np.searchsorted(starts, text.point_at)
        if len(text.points) != len(text.data):
            starts = np.flatnonzero((np.frombuffer(text.data, np.uint8) & 0xC0) != 0x80)[starts]
        cuts = [*starts.tolist(), len(text.data)]
        packed = self.piece_ids([text.data[a:b] for a, b in zip(cuts, cuts[1:])])
        counts = np.zeros(len(packed) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, packed), np.int64, len(packed)) // 4, out=counts[1:])
        ids = np.frombuffer(b"".join(packed), np.int32)
        lengths = self.lengths[ids]
        token_at = counts[piece_at]
        begin = np.cumsum(lengths) - lengths - np.repeat(text.byte_at[:-1], np.diff(token_at))
        offsets = pa.array(token_at, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(ids)),
             pa.ListArray.from_arrays(offsets, pa.array(begin.astype(np.int32)))], ["ids", "starts"])

    def decode(self, tokens: pa.StructArray) -> pa.Array:
        ids_of, starts_of = tokens.field("ids"), tokens.field("starts")
        ids = ids_of.flatten().to_numpy(zero_copy_only=False)
        begin = starts_of.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = pc.fill_null(pc.list_value_length(ids_of), 0).to_numpy(zero_copy_only=False)
        last = np.cumsum(counts) - 1
        lengths = self.lengths[ids]
        sizes = np.zeros(len(tokens), np.int64)
        some = counts > 0
        sizes[some] = begin[last[some]] + lengths[last[some]]
        byte_at = np.zeros(len(tokens) + 1, np.int64)
        np.cumsum(sizes, out=byte_at[1:])
        begin += np.repeat(byte_at[:-1], counts)
        source = np.repeat(self.bytes_at[ids] - begin, lengths) + np.arange(byte_at[-1])
        return pa.Array.from_buffers(pa.binary(), len(tokens), [
            None, pa.py_buffer(byte_at.astype(np.int32)), pa.py_buffer(self.all_bytes[source])])


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def read_ranks(path: str) -> bytes:
    """The rank file's content; it travels with the job, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: bytes, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` with the ``ids`` of each text's tokens and the byte offset where each ``starts``.

    A null or empty text has no tokens.  Special tokens are never produced:
    their strings are ordinary text.  Results leave a task in small batches,
    since ids take several times the room of the text.
    """
    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema.fields, *[T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("ids", "starts")]])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in textops.chunks(batch.column(len(keep))):
                tokens = codec(rank_file).encode(part)
                others = [c.slice(at, len(part)) for c in batch.columns[:-1]]
                at += len(part)
                yield pa.RecordBatch.from_arrays([*others, *tokens.flatten()], schema.names)

    return docs.select(*keep, F.col("text").alias("text to encode")).mapInArrow(encoded, schema)


def decode(tokens: Column, rank_file: bytes) -> Column:
    """The UTF-8 bytes that ``encode``'s tokens stand for; null tokens give an empty value."""
    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(column.field("ids")), 0)
        block = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // (textops.CHUNK_BYTES // 4)
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(column)]
        parts = [codec(rank_file).decode(column.slice(a, b - a)) for a, b in zip(edges, edges[1:]) if b > a]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return decoded(tokens)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token ids, token count and digests of the ids and of the text decoded from them, per document.

    Rows stay one to one with ``docs``, repeated and null ids included; other
    columns of ``docs`` are not carried.
    """
    tokens = encode(docs, rank_file)
    both = tokens.select("doc_id", "ids", decode(F.struct("ids", "starts"), rank_file).alias("decoded"))
    ids = F.col("ids")
    return both.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, source_dir: str, rank_path: str | None = None) -> DataFrame:
    """Every text of ``documents`` encoded and decoded again, with digests of both."""
    return encode_documents(tables.read(spark, source_dir, "documents"), read_ranks(rank_path or tables.rank_path()))
