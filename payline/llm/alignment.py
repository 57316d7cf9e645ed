"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes, so each gives an ascending list of token ends. The
shorter list is looked up in the longer one by galloping: the step doubles until it
passes the wanted end, then a binary search finds the place. Ends that both lists hold
cut the text into groups, and the differences between neighbouring places tell which
tokens overlap. Overlapping tokens are linked, and links are counted over the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.text_arrays import pieces
from payline.operators.relational import materialize

#: Splits a text before byte-level merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"

#: Bytes of text in a block, or one longer text. Documents of a block look up the counts of its links together.
BLOCK = 1 << 21
#: Ends that start their search where the first of them was found.
STRIDE = 64

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "block long, links binary, pairs array<struct<a: int, b: int, n: long>>"
)


def byte_letters() -> dict[str, int]:
    """The byte behind each letter in which a byte-level vocabulary is written: printable bytes stand for themselves."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """A byte-level BPE (A) and a sentence-piece model (B), with the bytes of all their tokens."""

    def __init__(self, byte_bpe: str, pieces_model: bytes):
        letters = byte_letters()
        described = json.loads(byte_bpe)
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.bytes = [pa.array(a_bytes, pa.large_binary()), pa.array(map(self._piece, range(self.b.get_piece_size())), pa.large_binary())]
        self.sizes = [np.array([len(t.as_py()) for t in tokens], np.int64) for tokens in self.bytes]
        names = ([str(i) for i in range(len(tokens))] for tokens in self.bytes)
        labels = [name + mark for part, marks in zip(names, (",|", ",;")) for mark in marks for name in part]
        self.labels = pa.array(labels, pa.large_binary())  # ids of A before another of A, A before B, B before B, B before A

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()

    def encode(self, texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids by both tokenizers and where each text's ids start; texts whose bytes they see differently have none."""
        ids = [[self.a.encode_ordinary(" " + t) if t else [] for t in texts], self.b.encode(list(texts), num_threads=1)]
        joined = []
        for tokens, table in zip(ids, self.bytes):
            starts = np.cumsum([0, *map(len, tokens)])
            flat = np.fromiter((i for part in tokens for i in part), np.int32, int(starts[-1]))
            data, at = taken(table, flat)
            joined.append((data, at[starts]))
        same = [
            text != "" and joined[0][0][a:b] == joined[1][0][c:d] == (" " + text).encode()
            for text, a, b, c, d in zip(texts, joined[0][1], joined[0][1][1:], joined[1][1], joined[1][1][1:])
        ]
        out = []
        for tokens in ids:
            kept = [part if ok else [] for part, ok in zip(tokens, same)]
            starts = np.cumsum([0, *map(len, kept)])
            out.append((np.fromiter((i for part in kept for i in part), np.int32, int(starts[-1])), starts))
        return out


def taken(table: pa.Array, places: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen entries of a table of byte strings, end to end, and where each starts."""
    if not len(places):
        return b"", np.zeros(1, np.int64)
    _, at, data = table.take(pa.array(places)).buffers()
    return data.to_pybytes(), np.frombuffer(at, np.int64, count=len(places) + 1)


@lru_cache(maxsize=1)
def tokenizers(byte_bpe: str, pieces_model: bytes) -> Tokenizers:
    return Tokenizers(byte_bpe, pieces_model)


def gallop(wanted: np.ndarray, ends: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Index of the first of ``ends`` that reaches each wanted value, searched from ``low`` on; the last reaches all."""
    low, high, step = low.copy(), low.copy(), 1
    behind = np.flatnonzero(ends[high] < wanted)
    while len(behind):  # the step doubles until it passes the value
        low[behind] = high[behind] + 1
        high[behind] = np.minimum(high[behind] + step, len(ends) - 1)
        behind = behind[ends[high[behind]] < wanted[behind]]
        step *= 2
    apart = np.flatnonzero(low < high)
    while len(apart):
        middle = (low[apart] + high[apart]) >> 1
        short = ends[middle] < wanted[apart]
        low[apart[short]] = middle[short] + 1
        high[apart[~short]] = middle[~short]
        apart = apart[low[apart] < high[apart]]
    return low


def overlaps(shorter: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of the shorter list, the first and last overlapping token of the longer one, and whether both end together."""
    heads = gallop(shorter[::STRIDE], longer, np.zeros(len(shorter[::STRIDE]), np.int64))
    last = gallop(shorter, longer, np.repeat(heads, STRIDE)[: len(shorter)])
    together = longer[last] == shorter
    first = np.zeros(len(shorter), np.int64)
    first[1:] = last[:-1] + together[:-1]
    return first, last, together


class Alignment:
    """Groups and links of texts laid end to end, from the ids of both tokenizers."""

    def __init__(self, tok: Tokenizers, a: np.ndarray, b: np.ndarray):
        ends = [np.cumsum(size[ids]) for size, ids in zip(tok.sizes, (a, b))]
        swap = len(a) > len(b)
        short, long = (1, 0) if swap else (0, 1)
        first, last, together = overlaps(ends[short], ends[long])
        common = [together, np.zeros(len(ends[long]), bool)]
        common[1][last[together]] = True
        width = last - first + 1
        driver = np.repeat(np.arange(len(first)), width)
        other = np.arange(len(driver)) - np.repeat(np.cumsum(width) - width, width) + np.repeat(first, width)
        self.a_links, self.b_links = (other, driver) if swap else (driver, other)  # tokens of each link, in text order
        self.a_common, self.b_common = common[::-1] if swap else common  # tokens at whose end the other tokenizer cuts too

    def text(self, tok: Tokenizers, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All groups as text (``1,2|3;``), and where the groups that end with each common token end in it."""
        a_size, b_size = map(len, tok.sizes)
        a_cuts, b_cuts = np.flatnonzero(self.a_common) + 1, np.flatnonzero(self.b_common) + 1
        group_a, group_b = np.cumsum(self.a_common) - self.a_common, np.cumsum(self.b_common) - self.b_common
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], b_cuts])[group_a]] = a + a_size * self.a_common
        order[np.arange(len(b)) + a_cuts[group_b]] = b + 2 * a_size + b_size * self.b_common
        data, at = taken(tok.labels, order)
        return data, at, a_cuts + b_cuts


def aligned_documents(docs: DataFrame, byte_bpe: str, pieces_model: bytes) -> DataFrame:
    """Tokens, groups and links of each document (doc_id, text).

    ``groups`` lists the groups of overlapping tokens in text order: ids of A, ``|``,
    ids of B, with ``;`` between groups. Null and empty texts, and texts that the
    tokenizers don't cut as the same bytes, have no tokens. ``block`` names the rows
    that share numbers for linked pairs of ids; one row a block lists these ``pairs`` with
    their counts, and ``links`` holds the number of each link's pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizers(byte_bpe, pieces_model)
        block = TaskContext.get().partitionId() << 32
        for part, _, _ in pieces(batches, "text", BLOCK):
            (a, a_at), (b, b_at) = tok.encode([t or "" for t in part.column("text").to_pylist()])
            yield from _rows(tok, part.column("doc_id"), block, a, a_at, b, b_at)
            block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def _rows(tok, doc_ids, block, a, a_at, b, b_at) -> Iterator[pa.RecordBatch]:
    n = len(doc_ids)
    if len(a):
        found = Alignment(tok, a, b)
        text, at, _ = found.text(tok, a, b)
        groups = np.concatenate([[0], np.cumsum(found.a_common)])[a_at]
        link_at = np.searchsorted(found.a_links, a_at)
        keys = a[found.a_links].astype(np.int64) * len(tok.sizes[1]) + b[found.b_links]
        pairs, number, counts = np.unique(keys, return_inverse=True, return_counts=True)
        number = number.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)
        links = [number[i:j].tobytes() for i, j in zip(link_at, link_at[1:])]
        text_at = at[a_at + b_at]
        texts = [text[i : max(i, j - 1)].decode() for i, j in zip(text_at, text_at[1:])]
        pair_rows = pa.StructArray.from_arrays(
            [pa.array(pairs // len(tok.sizes[1]), pa.int32()), pa.array(pairs % len(tok.sizes[1]), pa.int32()), pa.array(counts, pa.int64())],
            names=["a", "b", "n"],
        )
    else:
        groups = link_at = np.zeros(n + 1, np.int64)
        links, texts, pairs, pair_rows = [b""] * n, [""] * n, [], pa.array([], pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
    listed = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * n, pa.int32()), pair_rows)  # the first row holds them all
    sizes = [pa.array(np.diff(x).astype(np.int64)) for x in (a_at, b_at, groups, link_at)]
    yield pa.RecordBatch.from_arrays(
        [doc_ids, *sizes, pa.array(texts, pa.string()), pa.array(np.full(n, block, np.int64)), pa.array(links, pa.binary()), listed],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "links", "pairs"],
    )


def _scored(docs: pa.Table, counts: pa.Table) -> pa.Table:
    total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    total[counts["number"].to_numpy()] = counts["total"].to_numpy()
    best[counts["number"].to_numpy()] = counts["best"].to_numpy()
    sums = []
    for n, links in zip(docs["n_links"].to_pylist(), docs["links"].to_pylist()):
        number = np.frombuffer(links, f"u{len(links) // n}") if n else np.zeros(0, np.int64)
        sums.append((int(best[number].sum()), int(total[number].sum())))
    kept = docs.drop_columns(["block", "links"])
    return kept.append_column("n_best", pa.array([s[0] for s in sums], pa.int64())).append_column("count_sum", pa.array([s[1] for s in sums], pa.int64()))


def link_counts(pairs: DataFrame) -> DataFrame:
    """How often each pair of ids is linked (a, b, total), and whether no other A id is linked with b more often (``best``)."""
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    return totals.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))


def alignment_statistics(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, how common its links are, and a digest of its groups.

    Rows that share a doc_id are aligned and counted each on its own.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_bpe = f.read()
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as f:
        pieces_model = f.read()
    aligned = aligned_documents(docs, byte_bpe, pieces_model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "block", "links", "pairs"))
    pairs = rows.where(F.size("pairs") > 0).select("block", F.posexplode("pairs").alias("number", "pair")).select("block", "number", "pair.*")
    counts = pairs.join(link_counts(pairs), ["a", "b"]).select(F.col("block").alias("of_block"), "number", "total", "best")
    found = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    scored = rows.drop("pairs").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(_scored, found)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
