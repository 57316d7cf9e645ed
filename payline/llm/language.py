"""Language identification by multilingual mixture inference.

A document is a mixture of languages. Letter n-gram counts of labelled documents
give each language's n-gram probabilities. For a new text, expectation-maximisation
finds the proportions under which its n-grams are most likely, and a penalty on the
number of languages decides which of them are really there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from payline.llm.text_arrays import pieces

BUCKETS = 1 << 16
PIECE_BYTES = 1 << 20
ROUNDS = 8
#: An n-gram shares letters with its neighbours, so three of them count as one observation.
OVERLAP = 3.0

#: Letters in lower case, everything else in ASCII as a space.
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


def ngrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams around each letter byte, and the text each belongs to."""
    now = PLAIN[data]
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = now[:-1], now[1:]
    filled = np.flatnonzero(np.diff(starts))
    before[starts[filled]] = 32
    after[starts[filled + 1] - 1] = 32
    at = np.flatnonzero(now != 32)
    codes = (before[at] << 16 | now[at] << 8 | after[at]) * np.uint32(2654435761)
    return (codes >> np.uint32(16)).astype(np.int64), np.searchsorted(starts, at, "right") - 1


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and log probabilities by bucket and language, from all rows with text and lang.

    What the driver holds is bounded by the number of distinct labels times the buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch, data, starts in pieces(batches, "text", PIECE_BYTES):
            buckets, text = ngrams(data, starts)
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names.tolist()):
                here = np.bincount(buckets[(names == name)[text]], minlength=BUCKETS)
                counts[name] = counts.get(name, 0) + here
        for name, c in counts.items():
            full = np.flatnonzero(c)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full), pa.string()), pa.array(full), pa.array(c[full])], names=["lang", "bucket", "n"])

    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    found = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[found["bucket"], np.searchsorted(languages, found["lang"])] += found["n"]
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def proportions(buckets: np.ndarray, text: np.ndarray, n_texts: int, log_p: np.ndarray) -> np.ndarray:
    """Language proportions per text (rows sum to 1; 0 for a text without n-grams)."""
    out = np.zeros((n_texts, log_p.shape[1]))
    if not len(buckets) or not log_p.shape[1]:
        return out
    keys, counts = np.unique(text * BUCKETS + buckets, return_counts=True)
    text, buckets = keys // BUCKETS, keys % BUCKETS
    filled, first, owner = np.unique(text, return_index=True, return_inverse=True)
    per_text = lambda x: np.add.reduceat(x, first, axis=0)
    weight = counts[:, None].astype(np.float32)
    total = per_text(weight)

    # Each text's languages, from the one that explains it best on its own.
    alone = per_text(weight * log_p[buckets])
    chosen = np.argsort(-alone, axis=1, kind="stable")
    here = np.take_along_axis(log_p[buckets], chosen[owner], axis=1)
    top = here.max(axis=1, keepdims=True)
    likely = np.exp(here - top)

    def fit(share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            part = share[owner] * likely
            share = per_text(part * (weight / part.sum(axis=1, keepdims=True))) / total
        mixture = (share[owner] * likely).sum(axis=1, keepdims=True)
        return share, per_text(weight * (np.log(mixture) + top))[:, 0]

    share, _ = fit(np.full(chosen.shape, 1 / chosen.shape[1], np.float32), ROUNDS)
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1, kind="stable")
    best, best_value = None, None
    for k in range(1, chosen.shape[1] + 1):
        some = np.where(rank < k, np.maximum(share, 1e-6), 0)
        some, value = fit(some / some.sum(axis=1, keepdims=True), ROUNDS // 2 if k > 1 else 0)
        value = value / OVERLAP - (k - 1) * np.log(total[:, 0] + 1)
        better = np.full(len(value), True) if best is None else value > best_value
        best = some if best is None else np.where(better[:, None], some, best)
        best_value = value if best_value is None else np.where(better, value, best_value)
        if not better.any():  # no text gains by another language
            break
    rows = np.zeros((len(filled), log_p.shape[1]))
    np.put_along_axis(rows, chosen, best, axis=1)
    out[filled] = rows
    return out


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """Add lang_pred, score and languages to ``docs``.

    ``lang_pred`` is the language with the largest proportion, the first by name among
    equals, ``score`` its proportion, ``languages`` all that were selected, largest first. A text
    that is null or has no letter is ``und`` with score 0, and so is every text if the
    model has no language.
    """
    languages, log_p = model
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("languages", ArrayType(StringType()))]
    new = [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in pieces(batches, text, PIECE_BYTES):
            share = proportions(*ngrams(data, starts), batch.num_rows, log_p)
            letters = np.array(batch.column("_letters").to_pylist(), bool)
            known = letters & (share.sum(axis=1) > 0) if languages else np.zeros(len(letters), bool)
            order = np.argsort(-share, axis=1, kind="stable") if languages else None
            names, scores, sets = [], [], []
            for i, ok in enumerate(known.tolist()):
                names.append(languages[order[i, 0]] if ok else "und")
                scores.append(min(1.0, float(share[i, order[i, 0]])) if ok else 0.0)
                sets.append([languages[j] for j in order[i] if share[i, j] > 0] if ok else [])
            arrays = [batch.column(c) for c in kept] + [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + new)

    plain = docs.drop(*new)
    kept = plain.columns
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return plain.withColumn("_letters", has_letter).mapInArrow(run, StructType([*plain.schema.fields, *added]))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, chosen by checksum, that learning leaves aside."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from those not held out: doc_id, held_out, lang_pred, score, languages."""
    model = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
