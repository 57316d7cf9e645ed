"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

The bytes of a pre-token form a linked list. Every adjacent pair that may merge
waits in the bucket of its merge rank, and a bitmap of two levels marks the
buckets in use, so the next rank is found by two find-first-set steps however
many pairs wait. A merge leaves the old entries of its neighbours behind; they are
skipped when their turn comes. The time for a pre-token grows with its length, not
with its square, which keeps very long ones cheap. Pre-tokens that are new to a
worker share one queue, so a bucket serves many of them in one go.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from payline.llm.text_arrays import pieces

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The last character of the basic plane; nearly all texts keep below it.
BASIC = 0xFFFF


def _category(letter: str, last: int) -> str:
    """The characters up to ``last`` of a general category (L: letters, N: numbers) as ranges for a character class."""
    member = [unicodedata.category(chr(c))[0] == letter for c in range(last + 1)] + [False]
    edges = [c for c in range(len(member)) if member[c] != (c > 0 and member[c - 1])]
    return "".join(f"{chr(first)}-{chr(end - 1)}" for first, end in zip(edges[::2], edges[1::2]))


@lru_cache(maxsize=2)
def split_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Splits a text without characters above ``last`` into contractions, words, numbers, other signs and white space."""
    letters, numbers = _category("L", last), _category("N", last)
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACE}{letters}{numbers}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


def split(text: str) -> list[str]:
    """The pre-tokens of a text; the classes of the basic plane alone are much faster to match."""
    basic = text.isascii() or ord(max(text)) <= BASIC
    return split_pattern(BASIC if basic else sys.maxunicode).findall(text)


#: Pre-tokens remembered by a worker; the memory is emptied when full.
REMEMBERED = 600_000
LONGEST_REMEMBERED = 64
#: Bytes of text that are encoded together, or one longer text.
TOGETHER = 1 << 20


def merge(words: list[bytes], ranks: dict[bytes, int]) -> Iterator[list[int]]:
    """Token ids of each pre-token: always its lowest rank merges first, then the leftmost."""
    data = b"".join(words)
    n = len(data)
    starts = list(accumulate(map(len, words), initial=0))
    edge = bytearray(n + 1)  # marks where pre-tokens start and end; no pair reaches across
    for i in starts:
        edge[i] = 1
    end = list(range(1, n + 1))  # where the part at a position ends, which is where the next one starts
    before = list(range(-1, n - 1))
    waiting = [-1 if edge[i + 1] else ranks.get(data[i : i + 2], -1) for i in range(n)]  # rank at which a part merges with the next
    buckets: dict[int, list[int]] = {}
    blocks: dict[int, int] = {}  # bit r & 255 of blocks[r >> 8]: bucket r holds positions
    used = 0  # bit k: blocks[k] has a bit
    for i, rank in enumerate(waiting):
        if rank >= 0:
            buckets.setdefault(rank, []).append(i)
    for rank in buckets:
        blocks[rank >> 8] = blocks.get(rank >> 8, 0) | 1 << (rank & 255)
        used |= 1 << (rank >> 8)
    while used:
        k = (used & -used).bit_length() - 1
        rank = k << 8 | (blocks[k] & -blocks[k]).bit_length() - 1
        bucket, lower = buckets[rank], False
        while bucket and not lower:
            i = heappop(bucket)
            if waiting[i] != rank:  # its neighbour has merged since
                continue
            gone = end[i]
            after = end[i] = end[gone]
            waiting[gone] = waiting[i] = -1
            if after < n:
                before[after] = i
            for j in (i,) if edge[i] else (i, before[i]):
                middle = end[j]
                new = waiting[j] = -1 if edge[middle] else ranks.get(data[j : end[middle]], -1)
                if new < 0:
                    continue
                if new in buckets:
                    heappush(buckets[new], j)
                else:
                    buckets[new] = [j]
                    blocks[new >> 8] = blocks.get(new >> 8, 0) | 1 << (new & 255)
                    used |= 1 << (new >> 8)
                lower = lower or new < rank
        if not bucket:
            del buckets[rank]
            blocks[k] ^= 1 << (rank & 255)
            if not blocks[k]:
                used ^= 1 << k
    for i, stop in zip(starts, starts[1:]):
        ids = []
        while i < stop:
            ids.append(ranks[data[i : end[i]]])
            i = end[i]
        yield ids


class Tokenizer:
    """Encodes and decodes with a table of ranks; made once per worker process."""

    def __init__(self, table: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, table.splitlines())}
        self.known: dict[str, bytes] = {}  # ids by pre-token, four bytes each
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def learn(self, words: set[str]) -> None:
        """Find the ids of the pre-tokens that aren't known yet."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        new = [(word, word.encode()) for word in words - self.known.keys()]
        self.known.update((word, array("i", [self.ranks[b]]).tobytes()) for word, b in new if b in self.ranks)
        new = [(word, b) for word, b in new if b not in self.ranks]
        self.known.update(zip((word for word, _ in new), (array("i", ids).tobytes() for ids in merge([b for _, b in new], self.ranks))))

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """The token ids of each text."""
        parts = [split(text) for text in texts]
        words = set(chain.from_iterable(parts))
        self.learn(words)
        ids = [b"".join(map(self.known.__getitem__, part)) for part in parts]
        for word in words:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes behind each list of ids; null gives no bytes."""
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        found = self.tokens.take(ids.flatten())
        _, at, data = found.buffers()
        at = np.frombuffer(at, np.int64, count=len(found) + 1) if len(found) else np.zeros(1, np.int64)
        rows = at[np.concatenate([[0], np.cumsum(lengths)])]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(rows), data or pa.py_buffer(b"")])
        return joined.cast(pa.binary())


@lru_cache(maxsize=2)
def tokenizer(table: bytes) -> Tokenizer:
    return Tokenizer(table)


def read_ranks(path: str) -> bytes:
    """The rank file as bytes, about a megabyte: one token in base64 and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), the token ids of the whole text, to ``docs``; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(ranks)
        for part, _, _ in pieces(batches, text, TOGETHER):
            ids = tok.encode(t or "" for t in part.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "ids"])

    plain = docs.drop("ids")
    return plain.mapInArrow(run, StructType([*plain.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def small(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that token lists of few texts are in memory at once."""
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` (binary), the bytes behind ``ids``, to ``tokens``; null ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(ranks)
        for batch in batches:
            for part in small(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, tok.decode(part.column("ids"))], names=[*part.schema.names, "decoded"])

    plain = tokens.drop("decoded")
    return plain.mapInArrow(run, StructType([*plain.schema.fields, StructField("decoded", BinaryType())]))


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode each text, decode its ids, and return digests of both, per doc_id."""
    back = decode(encode(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
