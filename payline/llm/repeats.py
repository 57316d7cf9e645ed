"""Removal of passages that repeat an earlier 100-byte string.

Only the first 100 bytes of a suffix matter here, so suffixes are compared to that
depth and no further. Every 100-byte string is named by the smallest hash among its
32-byte parts. Equal strings have equal names, and neighbouring strings mostly share
one, so a text becomes a short list of named stretches. Names that occur once are
settled. Stretches with a repeated name are sorted by name and place, with their
bytes, and each of their strings is compared with those before it.

A name that very many stretches have, as those around a common line do, is dealt
into cells. What is new in its cell is then compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.text_arrays import powers_of_base, mixed, pieces

LENGTH = 100
PART = 32
PIECE_BYTES = 1 << 20
#: Stretches of one name that are compared in one cell, about.
CELL_STRETCHES = 10_000
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64)
    powers, inverse = powers_of_base(1 << max(20, int(n + 1).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[:n], out=sums[1:], dtype=np.uint64)
    return mixed((sums[length:] - sums[: n - length + 1]) * inverse[: n - length + 1])


def stretches(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose strings have one name: text, first place in the data, number of places, name.

    Last, whether the part behind the name occurs again in the data: then even strings of one run may be equal.
    """
    parts = least = _hashes(data, PART)
    width, reach = LENGTH - PART + 1, 1
    while reach < width:  # minimum over `reach` places so far
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    n = len(least)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    inside = np.arange(n) + LENGTH <= starts[text + 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    count = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    name = least[first]
    parts, times = np.unique(parts[parts <= name.max(initial=0)], return_counts=True)
    return text[first], first, count, name.view(np.int64), np.isin(name, parts[times > 1])


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, starts in pieces(batches, "text", PIECE_BYTES):
        text, _, _, name, again = stretches(data, starts)
        text, name = np.repeat(text, again + 1), np.repeat(name, again + 1)
        yield pa.RecordBatch.from_arrays([pa.array(name), batch.column("doc_key").take(pa.array(text))], names=["name", "doc_key"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by name, those whose name occurs again."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        name = batch.column("name").to_numpy()
        same = name[1:] == name[:-1]
        keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        # The last row waits for its successor; one that is known to repeat then stays a neighbour of it.
        held = batch.slice(batch.num_rows - (2 if keep[-1] else 1))
        keep[batch.num_rows - held.num_rows :] = False
        yield batch.filter(pa.array(keep))
    if held is not None and held.num_rows == 2:
        yield held


def _frequent(most: int):
    """Of rows sorted by name, the names of more than ``most`` rows, with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = np.zeros(0, np.int64), np.zeros(0, np.int64)  # the last name may go on in the next batch
        found = lambda name, n: pa.RecordBatch.from_arrays([pa.array(name[n > most]), pa.array(n[n > most])], names=["name", "n"])
        for batch in batches:
            if not batch.num_rows:
                continue
            name = batch.column("name").to_numpy()
            first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
            names, count = name[first], np.diff(np.append(first, len(name)))
            if len(last) and last[0] == names[0]:
                count[0] += n[0]
            else:
                names, count = np.concatenate([last, names]), np.concatenate([n, count])
            yield found(names[:-1], count[:-1])
            last, n = names[-1:], count[-1:]
        yield found(last, n)

    return run


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with a repeated name, with their bytes."""
    for batch, data, starts in pieces(batches, "text", PIECE_BYTES):
        text, first, count, name, _ = stretches(data, starts)
        wanted = np.isin(name, batch.column("names").flatten().to_numpy())
        text, first, count, name = text[wanted], first[wanted], count[wanted], name[wanted]
        long = count + LENGTH - 1
        ends = np.concatenate([[0], np.cumsum(long)])
        gathered = data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], long)]
        context = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(gathered)])
        owner = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(name), batch.column("doc_id").take(owner), batch.column("doc_key").take(owner), pa.array(first - starts[text]), context],
            names=["name", "doc_id", "doc_key", "start", "context"],
        )


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of places whose string came earlier, from stretches sorted by cell and place.

    If a name has several cells, a string that is new in one may have come earlier in
    another. Such a place is ``open`` and has the string's hash.
    """
    last_cell, seen = None, np.zeros(0, np.uint64)
    for whole in batches:
        for batch, data, starts in pieces(iter([whole]), "context", PIECE_BYTES):
            hashes = _hashes(data, LENGTH)
            row = np.repeat(np.arange(len(starts) - 1), np.diff(starts) - LENGTH + 1)
            count = np.diff(starts) - LENGTH + 1
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            strings = hashes[starts[row] + place]
            cell = batch.column("cell").to_numpy()
            dealt = batch.column("dealt").to_numpy(zero_copy_only=False)[row]
            in_cell = np.where(dealt, mixed(strings + cell.view(np.uint64)[row]), strings) if dealt.any() else strings
            _, first = np.unique(in_cell, return_index=True)
            old = np.ones(len(strings), bool)
            old[first] = False
            if cell[0] == last_cell:
                old |= np.isin(in_cell, seen)
            of_last = in_cell[(cell == cell[-1])[row]]
            seen = np.union1d(seen, of_last) if cell[0] == last_cell == cell[-1] else np.unique(of_last)
            last_cell = cell[-1]
            begins = old.copy()
            begins[1:] &= ~old[:-1] | (row[1:] != row[:-1])
            at = np.flatnonzero(begins)
            runs = np.add.reduceat(old, at, dtype=np.int64) if len(at) else at
            new = np.flatnonzero(~old & dealt)
            both = np.concatenate([at, new])
            owner = pa.array(row[both])
            key = batch.column("doc_key").take(owner)
            string = np.concatenate([key.to_numpy()[: len(at)], strings[new].view(np.int64)])
            start = batch.column("start").to_numpy()[row[both]] + place[both]
            yield pa.RecordBatch.from_arrays(
                [string, np.arange(len(both)) >= len(at), batch.column("doc_id").take(owner), key, start, np.concatenate([runs, np.ones(len(new), np.int64)])],
                names=["string", "open", "doc_id", "doc_key", "start", "places"],
            )


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by string and place, all but the first open one of each string."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        string, is_open = batch.column("string").to_numpy(), batch.column("open").to_numpy(zero_copy_only=False)
        first = is_open & np.concatenate([[string[0] != last], (string[1:] != string[:-1]) | ~is_open[:-1]])
        last = string[-1] if is_open[-1] else None
        yield batch.select(["doc_key", "start", "places"]).filter(pa.array(~first))


def _cut(text: bytes, start: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, int]:
    """Which bytes stay, and the number of removed runs."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + places + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return ~gone, int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def compared_stretches(once: DataFrame, cell_stretches: int = CELL_STRETCHES) -> tuple[DataFrame, DataFrame]:
    """The documents (doc_id, doc_key, text) that may hold a repeat, and their stretches by the cell that compares them."""
    names = once.mapInArrow(_names, "name long, doc_key long").repartition("name").sortWithinPartitions("name")
    repeated = names.mapInArrow(_repeated, "name long, doc_key long").groupBy("doc_key").agg(F.collect_set("name").alias("names"))
    # Used twice, but shuffled once: both uses need all its columns and keep its partitioning.
    suspects = once.join(repeated, "doc_key").dropDuplicates(["doc_key"])
    contexts = suspects.mapInArrow(_contexts, "name long, doc_id long, doc_key long, start long, context binary")
    # At most one name in ``cell_stretches`` stretches is in here.
    frequent = names.mapInArrow(_frequent(cell_stretches), "name long, n long")
    contexts = contexts.join(F.broadcast(frequent), "name", "left")
    block = F.pmod("doc_key", F.ceil(F.col("n") / cell_stretches))
    cell = F.when(F.col("n").isNull(), F.col("name")).otherwise(F.xxhash64("name", "context", block))
    return suspects, contexts.select(cell.alias("cell"), F.col("n").isNotNull().alias("dealt"), "doc_id", "doc_key", "start", "context")


def remove_repeats(docs: DataFrame, cell_stretches: int = CELL_STRETCHES) -> DataFrame:
    """Add kept (binary), n_bytes, n_removed and n_spans to ``docs`` (doc_id, text, others).

    A byte goes if it lies in a 100-byte string that also starts earlier, in a document with a
    smaller doc_id or before in the same one. Strings are judged on the input. Texts are UTF-8
    bytes, a null text is empty, and a null doc_id comes first. Documents that share a doc_id are
    ordered by a hash of their text; a row repeated entirely counts once, with one result for all its copies.
    ``kept`` is null where nothing was removed.
    """
    plain = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "doc_key")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    keyed = plain.withColumn("doc_key", F.xxhash64("doc_id", "text")).withColumn("n_bytes", n_bytes)
    once = keyed.select("doc_id", "doc_key", "text")
    suspects, contexts = compared_stretches(once, cell_stretches)
    contexts = contexts.repartition("cell").sortWithinPartitions("cell", "doc_id", "doc_key", "start")
    runs = contexts.mapInArrow(_seen_before, "string long, open boolean, doc_id long, doc_key long, start long, places long")
    runs = runs.repartition("string").sortWithinPartitions("string", "open", "doc_id", "doc_key", "start")
    runs = runs.mapInArrow(_settled, "doc_key long, start long, places long")
    runs = runs.groupBy("doc_key").agg(F.collect_list("start").alias("starts"), F.collect_list("places").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in pieces(batches, "text", PIECE_BYTES):
            kept, removed, spans = [], [], []
            for i, (start, places) in enumerate(zip(batch.column("starts"), batch.column("places"))):
                text = data[at[i] : at[i + 1]]
                stays, n = _cut(text, start.values.to_numpy(), places.values.to_numpy())
                kept.append(text[stays].tobytes())
                removed.append(int(len(text) - stays.sum()))
                spans.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_key"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], names=["doc_key", "kept", "n_removed", "n_spans"])

    changed = suspects.join(runs, "doc_key").mapInArrow(cut, "doc_key long, kept binary, n_removed long, n_spans long")
    zero = F.lit(0).cast("long")
    return keyed.join(changed, "doc_key", "left").select(
        *plain.columns, "kept", "n_bytes",
        F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
    )


def repeat_digests(docs: DataFrame, **cells: int) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256, of the bytes that stay."""
    whole = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("whole"))
    return remove_repeats(whole, **cells).select("doc_id", "n_bytes", "n_removed", "n_spans", F.coalesce(F.sha2("kept", 256), "whole").alias("kept_sha256"))
