"""Similarity join of documents on word shingles, with signature trees.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Documents with equal sets are one node from the start.
The others meet if they share one of their smallest shingle hashes. Of two similar
sets, each hash among the smallest of their union is in both with probability 0.75
or more, so the chance that twelve keys miss a pair is below 1 in 10 million. Where
documents meet, a signature tree over short sketches leaves candidates, and a second
one over whole sets decides exactly.

A key that many documents share is passed over while a document has enough others.
Groups beyond a block's size are dealt into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.components import components
from payline.llm.signature_tree import SignatureTree
from payline.llm.text_arrays import grouped, mixed, pieces, word_hashes
from payline.operators.relational import materialize

SHINGLE = 5
SIMILAR = 75  # percent
SKETCH = 32
KEYS = 12
#: A sketch overlap this small doesn't come from a similar pair (six standard deviations).
SKETCH_SHARE = 0.33
#: A key is common from so many documents on. The commonest are known to every task.
COMMON, COMMON_KNOWN = 200, 50_000
BLOCK_SETS = 20_000
BLOCK_SHINGLES = 4_000_000
PIECE_BYTES = 1 << 20
_STEPS = mixed(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a shorter text is one shingle."""
    words, first = word_hashes(data, starts)
    n = max(0, len(words) - SHINGLE + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        rolled += words[k : k + n] * _STEPS[k]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(rolled[a : b - SHINGLE + 1]))
        else:
            out.append(mixed((words[a:b] * _STEPS[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0])
    return out


def set_key(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(np.array([mixed(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, starts in pieces(batches, "text", PIECE_BYTES):
        sets = shingle_sets(data, starts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64()),
             pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary())],
            names=["doc_id", "n_shingles", "node", "sketch"],
        )


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sketches may come from similar sets: their share of common hashes up to where both reach."""
    top = min([x[-1] for x in (a, b) if len(x) == SKETCH], default=None)
    if top is not None:
        a, b = a[: np.searchsorted(a, top, "right")], b[: np.searchsorted(b, top, "right")]
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= SKETCH_SHARE * (len(a) + len(b) - common)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILAR * (len(a) + len(b) - common)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of two rows or more of a partition sorted by ``key``."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        runs = list(grouped(keys))
        for n, (a, b) in enumerate(runs):
            if rest and rest[0].column(key)[0].as_py() != keys[a]:
                if sum(r.num_rows for r in rest) > 1:
                    yield pa.Table.from_batches(rest)
                rest = []
            if n + 1 < len(runs) and not rest:
                if b - a > 1:
                    yield pa.Table.from_batches([batch.slice(a, b - a)])
            else:
                rest.append(batch.slice(a, b - a))
    if sum(r.num_rows for r in rest) > 1:
        yield pa.Table.from_batches(rest)


def _pairs(found: list[tuple[int, int]], nodes: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in found], pa.int64()), pa.array([nodes[j] for _, j in found], pa.int64())], names=["a", "b"])


def _sketch_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _whole_groups(batches, "cell"):
        sets = [np.frombuffer(s, np.uint64) for s in group.column("sketch").to_pylist()]
        sizes = group.column("n_shingles").to_numpy()
        found = SignatureTree(sets, sizes, lambda i, j: _alike(sets[i], sets[j]), SKETCH_SHARE, SIMILAR / 100).links()
        if found:
            yield _pairs(found, group.column("node").to_pylist())


def _set_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _whole_groups(batches, "cell"):
        sets = [s for _, data, starts in pieces(iter(group.to_batches()), "text", PIECE_BYTES) for s in shingle_sets(data, starts)]
        sizes = np.array([len(s) for s in sets])
        found = SignatureTree(sets, sizes, lambda i, j: _similar(sets[i], sets[j]), SIMILAR / 100, SIMILAR / 100).links()
        if found:
            yield _pairs(found, [set_key(s) for s in sets])


def _cells(key, block, blocks):
    """The pairs of blocks in which a row of one block meets the rows of all blocks."""
    with_block = lambda other: F.xxhash64(key, F.least(block, other), F.greatest(block, other))
    return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), with_block))


def _sorted_by_cell(df: DataFrame) -> DataFrame:
    return df.repartition("cell").sortWithinPartitions("cell")


def meetings(nodes: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Each of ``nodes`` (node, n_shingles, sketch) once per cell in which it meets others.

    A cell holds the nodes with one key, or those of two blocks of them if there are more than ``block_sets``.
    """

    def all_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.int64))], names=["key"])

    counted = nodes.select("sketch").mapInArrow(all_keys, "key long").groupBy("key").count()
    counted = materialize(counted.where(F.col("count") > min(COMMON, block_sets)))
    common = counted.where(F.col("count") > COMMON).orderBy(F.desc("count"), "key").limit(COMMON_KNOWN).select("key").toPandas()
    known = np.sort(common["key"].to_numpy(np.int64))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, keys = [], []
            for i, sketch in enumerate(batch.column("sketch").to_pylist()):
                own = np.frombuffer(sketch, np.int64)
                at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
                is_common = known[at] == own if len(known) else np.zeros(len(own), bool)
                chosen = np.flatnonzero(~is_common)[:KEYS]
                if len(own) - is_common.sum() < 2 * KEYS - 4:  # else a similar document may have no key in common
                    chosen = np.concatenate([chosen, np.flatnonzero(is_common)[:KEYS]])
                row += [i] * len(chosen)
                keys.append(own[chosen])
            picked = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))], names=["node", "n_shingles", "sketch", "key"])

    meeting = nodes.select("node", "n_shingles", "sketch").mapInArrow(keyed, "node long, n_shingles long, sketch binary, key long")
    # At most one key in ``block_sets`` / SKETCH nodes is in here.
    large = counted.where(F.col("count") > block_sets).select("key", F.ceil(F.col("count") / block_sets).alias("blocks"))
    meeting = meeting.join(F.broadcast(large), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    return meeting.select("node", "n_shingles", "sketch", _cells(F.col("key"), F.pmod("node", "blocks"), F.col("blocks")).alias("cell"))


def linked_nodes(docs: DataFrame, sketched: DataFrame, block_sets: int = BLOCK_SETS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) between nodes that connect all that similarity connects."""
    nodes = materialize(
        sketched.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )
    found = components(_sorted_by_cell(meetings(nodes, block_sets)).mapInArrow(_sketch_links, "a long, b long"))

    # Candidates of one component meet again, now with their whole texts.
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(nodes.select("node", "doc_id", "n_shingles"), "node")
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = members.join(sizes, "root").select(F.col("doc_id").alias("_doc"), "node", "root", "blocks")
    texts = docs.select("doc_id", "text").join(members, F.col("doc_id").eqNullSafe(F.col("_doc")))
    cell = _cells(F.col("root"), F.pmod("node", "blocks"), F.col("blocks"))
    return _sorted_by_cell(texts.select("text", cell.alias("cell"))).mapInArrow(_set_links, "a long, b long")


def similar_documents(docs: DataFrame, **blocks: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own
    included. A null text, or one without words, has no shingles and no links. Repeated
    rows are linked. An empty table gives an empty result.
    """
    sketched = materialize(docs.select("doc_id", "text").mapInArrow(_sketches, "doc_id long, n_shingles long, node long, sketch binary"))
    roots = components(linked_nodes(docs, sketched, **blocks))
    rows = sketched.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
