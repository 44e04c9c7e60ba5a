"""Which tokens of one tokenizer cover the same bytes as tokens of another.

Every distinct text is tokenised and aligned once: documents are grouped by
their full text, and a text's links count as often as documents have it.
Token ends of both tokenizers lie on one scale of bytes.  The stretch between
two neighbouring ends belongs to exactly one token of each, so stretches are
the links between tokens, and ends that both share cut the text into groups.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from . import tables, textops

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space exceed the stack of the faster library's pattern matcher.
LONG_BLANKS = re.compile(r"\s{10000}")
# Pairs of tokens that a task gathers before it passes them on, and that are looked up at once.
GATHERED_PAIRS = 1 << 21
LOOKED_UP_PAIRS = 1 << 22


def printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: themselves if printable, else from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokens(NamedTuple):
    """Tokens of some texts: ids, and where each text's tokens begin."""

    ids: np.ndarray
    token_at: np.ndarray


class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        begin = np.cumsum(sizes) - sizes
        return self.data[np.repeat(self.begin[ids] - begin, sizes) + np.arange(sizes.sum())]


class Tokenizers:
    """A byte-level BPE (a) and a sentencepiece BPE with byte fallback (b)."""

    def __init__(self, byte_file: bytes, piece_file: bytes) -> None:
        self.exact = Tokenizer.from_str(byte_file.decode())
        self.exact.encode_special_tokens = True
        special = {t.content for t in self.exact.get_added_tokens_decoder().values()}
        value = printable_bytes()
        vocabulary = self.exact.get_vocab()
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        # Every token merges back to itself, so ids are merge ranks and both libraries give the same tokens.
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a = TokenBytes(tokens)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        count = range(self.pieces.get_piece_size())
        self.b = TokenBytes([b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i) else
                             bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else
                             self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in count])
        # Each id as it is written inside a group (',' follows) and at the end of its side ('|' or ';').
        self.written = [f"{i}{end}" for size, ends in ((len(tokens), ",|"), (len(count), ",;")) for i in range(size) for end in ends]

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        a = [np.array(self.exact.encode(t, add_special_tokens=False).ids, np.int64) if LONG_BLANKS.search(t) else
             self.fast.encode_to_numpy(t) for t in (" " + t for t in texts)]
        b = [np.array(ids, np.int64) for ids in self.pieces.encode(texts, num_threads=1)]
        return tuple(Tokens(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64), np.cumsum([0, *map(len, x)])) for x in (a, b))


@lru_cache(maxsize=1)
def tokenizers(byte_file: bytes, piece_file: bytes) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


class Alignment:
    """Links and groups of texts whose tokens (``a`` and ``b``) cover the same bytes."""

    def __init__(self, both: Tokenizers, a: Tokens, b: Tokens) -> None:
        self.a, self.b, self.both = a, b, both
        ends = [np.cumsum(side.sizes[t.ids]) for side, t in ((both.a, a), (both.b, b))]
        size = int(ends[0][-1]) + 1 if len(ends[0]) else 1
        cut = np.zeros((2, size), bool)
        cut[0, ends[0]] = cut[1, ends[1]] = True
        stretches = np.flatnonzero(cut[0] | cut[1])
        self.link_a, self.link_b = (np.searchsorted(e, stretches) for e in ends)
        self.shared_a, self.shared_b = (np.flatnonzero(cut[1 - i][e]) for i, e in enumerate(ends))
        text_ends = np.append(0, ends[0])[a.token_at]
        self.link_at = np.searchsorted(stretches, text_ends, "right")
        self.group_at = np.searchsorted(self.shared_a, a.token_at)

    def pairs(self) -> np.ndarray:
        """One number per link for its pair of ids."""
        return self.a.ids[self.link_a] * len(self.both.b.sizes) + self.b.ids[self.link_b]

    def group_digests(self) -> list[str]:
        """Per text the digest of its groups, written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        last_a, last_b = np.zeros(len(self.a.ids), bool), np.zeros(len(self.b.ids), bool)
        last_a[self.shared_a] = last_b[self.shared_b] = True
        size_a, size_b = np.diff(self.shared_a, prepend=-1), np.diff(self.shared_b, prepend=-1)
        words = np.empty(len(last_a) + len(last_b), np.int64)
        words[np.arange(len(last_a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)] = self.a.ids * 2 + last_a
        words[np.arange(len(last_b)) + np.repeat(np.cumsum(size_a), size_b)] = (self.b.ids + len(self.both.a.sizes)) * 2 + last_b
        written, text_at = self.both.written, (self.a.token_at + self.b.token_at).tolist()
        return [hashlib.sha256("".join([written[i] for i in words[x:y].tolist()])[:-1].encode()).hexdigest() if y > x else ""
                for x, y in zip(text_at, text_at[1:])]


def _alignable(both: Tokenizers, texts: list[str], a: Tokens, b: Tokens) -> tuple[Tokens, Tokens]:
    """The same tokens without those of texts that either tokenizer does not reproduce."""
    data = [("" if not t else " " + t).encode() for t in texts]
    sides = []
    for side, tokens in ((both.a, a), (both.b, b)):
        joined, at = side.joined(tokens.ids).tobytes(), np.append(0, np.cumsum(side.sizes[tokens.ids]))[tokens.token_at].tolist()
        sides.append([bool(t) and joined[x:y] == t for t, x, y in zip(data, at, at[1:])])
    good = np.array(sides, bool).all(axis=0)
    if good.all():
        return a, b
    sizes = [np.diff(t.token_at) for t in (a, b)]
    return tuple(Tokens(t.ids[np.repeat(good, n)], np.append(0, np.cumsum(n * good))) for t, n in zip((a, b), sizes))


class PairCounts:
    """Counts of token pairs, merged whenever many have come together."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, pairs: np.ndarray, link_at: np.ndarray, copies: np.ndarray) -> None:
        weight = np.repeat(copies, np.diff(link_at))
        for times in np.unique(copies).tolist():
            found, n = np.unique(pairs[weight == times], return_counts=True)
            self.parts.append((found, n * times))
            self.size += len(found)

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        pairs, n = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*self.parts)) if self.parts else [np.zeros(0, np.int64)] * 2
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        out = pairs[first], np.add.reduceat(n[order], first) if len(first) else n
        self.parts, self.size = [out], len(first)
        return out


_TEXTS = ("digest binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "a_ids array<int>, b_ids array<int>, pair long, n long")


def _lists(tokens: Tokens) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(tokens.token_at, pa.int32()), pa.array(tokens.ids, pa.int32()))


def align_texts(texts: DataFrame, byte_file: bytes, piece_file: bytes) -> DataFrame:
    """Rows of two kinds: each text's measures and tokens by its ``digest``, and counts ``n`` of each ``pair`` of ids.

    ``texts`` has the columns ``text``, ``digest`` and ``copies``.  Pair
    counts stand in rows of their own, since a task gathers them over all its texts.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, counts = tokenizers(byte_file, piece_file), PairCounts()
        schema = pa.schema([("digest", pa.binary()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                            ("groups_sha256", pa.string()), ("a_ids", pa.list_(pa.int32())), ("b_ids", pa.list_(pa.int32())),
                            ("pair", pa.int64()), ("n", pa.int64())])

        def gathered() -> pa.RecordBatch:
            pairs, n = counts.merged()
            counts.__init__()
            return pa.RecordBatch.from_arrays([*[pa.nulls(len(pairs), f.type) for f in list(schema)[:-2]], pa.array(pairs), pa.array(n)], schema=schema)

        for batch in batches:
            at = 0
            for part in textops.chunks(batch["text"]):
                texts, copies = part.to_pylist(), batch["copies"].slice(at, len(part)).to_numpy()
                a, b = _alignable(both, texts, *both.encode(texts))
                links = Alignment(both, a, b)
                counts.add(links.pairs(), links.link_at, copies)
                sizes = [pa.array(np.diff(x), pa.int64()) for x in (a.token_at, b.token_at, links.group_at, links.link_at)]
                yield pa.RecordBatch.from_arrays([batch["digest"].slice(at, len(part)), *sizes, pa.array(links.group_digests(), pa.string()),
                                                  _lists(a), _lists(b), *[pa.nulls(len(part), pa.int64())] * 2], schema=schema)
                at += len(part)
                if counts.size > GATHERED_PAIRS and len(counts.merged()[0]) > GATHERED_PAIRS // 2:
                    yield gathered()
        yield gathered()

    return texts.select("text", "digest", "copies").mapInArrow(aligned, _TEXTS)


def _looked_up(a_ids: Column, b_ids: Column, pairs: pa.Table, byte_file: bytes, piece_file: bytes) -> Column:
    """Per text, how many links have a pair that is ``best``, and the sum of the pairs' counts."""
    pairs = pairs.sort_by("pair")
    known, n, best = (pairs[c].to_numpy() for c in ("pair", "n", "best"))
    kind = pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def measured(a_column: pa.Array, b_column: pa.Array) -> pa.Array:
        both, parts = tokenizers(byte_file, piece_file), []
        block = np.cumsum(pc.list_value_length(a_column).to_numpy(zero_copy_only=False)) // (1 << 18)
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(a_column)]
        for x, y in zip(cuts, cuts[1:]):
            sides = [Tokens(c.flatten().to_numpy().astype(np.int64), np.append(0, np.cumsum(pc.list_value_length(c).to_numpy())))
                     for c in (a_column.slice(x, y - x), b_column.slice(x, y - x))]
            links = Alignment(both, *sides)
            wanted = links.pairs()
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            found = known[at] == wanted
            sums = [np.append(0, np.cumsum(np.where(found, v[at], 0)))[links.link_at] for v in (best, n)]
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(s), pa.int64()) for s in sums], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return measured(a_ids, b_ids)


def align(docs: DataFrame, byte_file: bytes, piece_file: bytes, block_pairs: int = LOOKED_UP_PAIRS) -> DataFrame:
    """Per document its token, group and link counts, and how common its links are in all documents.

    ``n_best`` counts links whose pair of ids is the most frequent one of its
    second id, ``count_sum`` adds up the links' frequencies.  Texts that are
    null or empty, or that a tokenizer does not reproduce, have no tokens.
    Rows stay one to one with ``docs``; only ``doc_id`` is carried.
    """
    digest = F.unhex(F.sha2(F.col("text"), 256))
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", digest)
    aligned = tables.saved(align_texts(texts, byte_file, piece_file), "aligned-texts")
    second = F.col("pair") % len(tokenizers(byte_file, piece_file).b.sizes)
    counts = aligned.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = tables.saved(counts.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy(second))).cast("long")), "token-pairs")
    # Pairs are looked up in blocks of bounded size; a link's pair is in exactly one of them.
    blocks = -(-pairs.count() // block_pairs)
    measures = aligned.where("digest is not null").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(blocks):
        block = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == i).toArrow()
        if len(block):
            found = measures.withColumn("found", _looked_up(F.col("a_ids"), F.col("b_ids"), block, byte_file, piece_file))
            measures = found.withColumns({c: F.col(c) + F.col(f"found.{c}") for c in ("n_best", "count_sum")}).drop("found")
            measures = tables.saved(measures, "token-links") if blocks > 1 else measures
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select("doc_id", digest.alias("digest")).join(measures.select("digest", *numbers, "groups_sha256"), "digest", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def aligned_documents(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Every text of ``documents`` in two vocabularies of ``folder``, by default that of ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return align(tables.read(spark, source_dir, "documents"), *files)
