"""Hidden Markov language model, trained by Baum-Welch over all partitions.

Each word is emitted by a latent state. The most frequent words are emissions of
their own; all others share one emission, within which a word has its smoothed
share of their counts, so every text has a probability. Each task adds up the
expected counts of its texts, Spark sums them, and the driver sees only the sums.
Scores come from the scaled forward recursion over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.text_arrays import pieces, word_hashes
from payline.operators.relational import materialize

STATES = 8
#: Words with an emission of their own.
EMISSIONS = 4096
#: Words whose counts every task holds; counts of rarer ones are joined.
HELD_COUNTS = 1 << 17
ROUNDS = 2
#: Texts for the first guess, on the driver, and its rounds. All later counts are over all texts.
FIRST_TEXTS, FIRST_CHARS, FIRST_ROUNDS = 500, 4000, 12
#: Training cuts texts into stretches of so many words, to walk through many at once.
STRETCH = 256
PIECE_BYTES = 8 << 20
SMOOTHING = 0.1
#: Stands for the end of a text.
END = np.uint64(0x656E64)


@dataclass
class Model:
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # states x emissions; the last one is for all rarer words


@dataclass
class Counts:
    """Counts of the most frequent words, by ascending hash, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    emission: np.ndarray  # index of a word's emission
    total: int
    distinct: int
    rare_total: int
    rare_distinct: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not held) and emission of each word."""
        if not len(self.words):
            return np.full(len(hashes), -1), np.full(len(hashes), EMISSIONS)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        held = self.words[at] == hashes
        return np.where(held, self.counts[at], -1), np.where(held, self.emission[at], EMISSIONS)


def tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by its end, and where each text starts."""
    words, first = word_hashes(data, starts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def count_words(texts: DataFrame) -> DataFrame:
    """All distinct tokens (word: hash) with their counts n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, starts in pieces(batches, "text", PIECE_BYTES):
            words, n = np.unique(tokens(data, starts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def hold_counts(counted: DataFrame) -> Counts:
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counted.orderBy(F.desc("n"), "word").limit(HELD_COUNTS).toPandas()
    emission = np.minimum(np.arange(len(top)), EMISSIONS)
    own = int(top["n"][:EMISSIONS].sum())
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Counts(words[order], top["n"].to_numpy(np.int64)[order], emission[order], total, distinct, total - own, distinct - min(len(top), EMISSIONS))


def _steps(first: np.ndarray, stretch: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the sequences to walk through, longest first."""
    lengths = np.diff(first)
    if stretch:
        n = -(-lengths // stretch)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(first[:-1], n) + at * stretch
        lengths = np.minimum(stretch, np.repeat(lengths, n) - at * stretch)
    else:
        start = first[:-1]
    order = np.argsort(-lengths, kind="stable")
    return start[order], lengths[order]


def log_likelihood(model: Model, emitted: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each text's emissions, by the scaled forward recursion."""
    start, lengths = _steps(first, None)
    texts = np.argsort(-np.diff(first), kind="stable")
    out = np.zeros(len(start))
    emit = np.ascontiguousarray(model.emit.T)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    alpha = np.empty(0)
    for t, n in enumerate(active.tolist()):
        ahead = alpha[:n] @ model.move if t else np.broadcast_to(model.start, (n, len(model.start)))
        alpha = ahead * emit[emitted[start[:n] + t]]
        scale = alpha.sum(axis=1)
        alpha /= scale[:, None]
        out[texts[:n]] += np.log(scale)
    return out


def expected_counts(model: Model, emitted: np.ndarray, first: np.ndarray) -> Model:
    """Expected starts, moves and emissions over the stretches of the texts."""
    start, lengths = _steps(first, STRETCH)
    k = len(model.start)
    emit = np.ascontiguousarray(model.emit.T).astype(np.float32)
    move = model.move.astype(np.float32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left").tolist()
    forward, likely = [], []
    for t, n in enumerate(active):
        seen = emit[emitted[start[:n] + t]]
        alpha = (forward[-1][:n] @ move if t else model.start.astype(np.float32)) * seen
        scale = alpha.sum(axis=1, keepdims=True)
        forward.append(alpha / scale)
        likely.append(seen / scale)
    moves, emissions = np.zeros((k, k)), np.zeros((emit.shape[0], k))
    beta = np.ones((0, k), np.float32)
    for t in range(len(active) - 1, -1, -1):
        full = np.ones((active[t], k), np.float32)
        if t + 1 < len(active):
            later = likely[t + 1] * beta
            moves += forward[t][: active[t + 1]].T @ later
            full[: active[t + 1]] = later @ move.T
        beta = full
        state = forward[t] * beta
        where = emitted[start[: active[t]] + t]
        for j in range(k):
            emissions[:, j] += np.bincount(where, state[:, j], minlength=emit.shape[0])
        likely[t] = likely[t] if t else None
        if t == 0:
            starts = state.sum(axis=0)
    return Model(starts if active else np.zeros(k), moves * model.move, emissions.T)


def normalized(sums: Model, share: np.ndarray) -> Model:
    """Probabilities from expected counts; ``share`` (each emission's part of all words) smooths emissions."""
    rows = lambda x: x / x.sum(axis=-1, keepdims=True)
    return Model(rows(sums.start + 1), rows(sums.move + 0.1), rows(sums.emit + share))


def first_guess(texts: DataFrame, counts: Counts, share: np.ndarray) -> Model:
    """A start for training, from the beginnings of a few texts."""
    some = texts.orderBy(F.xxhash64("text")).limit(FIRST_TEXTS).select(F.substring("text", 1, FIRST_CHARS).alias("text"))
    batch = pa.RecordBatch.from_pandas(some.toPandas()[["text"]].astype(object), schema=pa.schema([("text", pa.string())]), preserve_index=False)
    random = np.random.default_rng(0)
    model = normalized(Model(np.ones(STATES), np.eye(STATES) * 20 + 1, share * random.gamma(1.0, size=(STATES, len(share))) * 1000), share)
    for _ in range(FIRST_ROUNDS):
        for _, data, starts in pieces(iter([batch]), "text", PIECE_BYTES):
            words, first = tokens(data, starts)
            model = normalized(expected_counts(model, counts.look_up(words)[1], first), share)
    return model


def train(texts: DataFrame, counts: Counts, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all ``texts``: every round sums the expected counts of all partitions."""
    per = np.bincount(counts.emission, counts.counts, minlength=EMISSIONS + 1).astype(float)
    per[EMISSIONS] = counts.rare_total
    share = (per + SMOOTHING) / (per + SMOOTHING).sum()
    model = first_guess(texts, counts, share)
    shapes = [(STATES,), (STATES, STATES), (STATES, EMISSIONS + 1)]
    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for _, data, starts in pieces(batches, "text", PIECE_BYTES):
                words, first = tokens(data, starts)
                sums = expected_counts(model, counts.look_up(words)[1], first)
                total = total + np.concatenate([sums.start, sums.move.ravel(), sums.emit.ravel()])
            if isinstance(total, np.ndarray):
                full = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["at", "value"])

        summed = texts.select("text").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
        flat = np.zeros(sum(int(np.prod(s)) for s in shapes))
        flat[summed["at"]] = summed["value"]
        a, b = STATES, STATES + STATES**2
        model = normalized(Model(flat[:a], flat[a:b].reshape(shapes[1]), flat[b:].reshape(shapes[2])), share)
    return model


def score(docs: DataFrame, model: Model, counts: Counts, counted: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score (log10) to ``docs`` without its text.

    A null text is empty: its only token is the end. Rows are scored one by one, repeated
    ones too. ``base_score`` is the smoothed unigram model, ``score`` the hidden Markov one.
    """
    base_sum = np.log10(counts.total + SMOOTHING * (counts.distinct + 1))
    rare_sum = np.log10(counts.rare_total + SMOOTHING * (counts.rare_distinct + 1))
    kept = [c for c in docs.columns if c != "text"]
    new = "n_tokens long, n_known long, base_score double, score double, rare array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in pieces(batches, "text", PIECE_BYTES):
            words, first = tokens(data, starts)
            count, emitted = counts.look_up(words)
            held, rare = count >= 0, emitted == EMISSIONS
            per_text = lambda x: np.add.reduceat(x, first[:-1])
            log_count = np.log10(np.where(held, count, 1) + SMOOTHING) * held
            n = np.diff(first)
            hidden = log_likelihood(model, emitted, first) / np.log(10) + per_text(log_count * rare) - per_text(rare * 1.0) * rare_sum
            left = np.flatnonzero(~held)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(left, first).astype(np.int32)), pa.array(words[left].view(np.int64)))
            arrays = [pa.array(n), pa.array(per_text(held * 1)), pa.array(per_text(log_count) - n * base_sum), pa.array(hidden), lists]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *arrays], names=kept + ["n_tokens", "n_known", "base_score", "score", "rare"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != "text"), new])
    scored = materialize(docs.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()))
    # Words too rare to be held by every task get their counts by a join.
    rare = scored.select("_row", F.explode("rare").alias("word")).join(counted, "word", "left")
    rare = rare.groupBy("_row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def held_out():
    """A tenth of the documents, chosen by checksum, that training leaves aside."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))


def document_scores(docs: DataFrame) -> DataFrame:
    """Train on the documents that aren't held out and score all: doc_id, held_out and the columns of :func:`score`."""
    training = docs.where(~held_out()).select(F.coalesce("text", F.lit("")).alias("text"))
    counted = materialize(count_words(training))
    counts = hold_counts(counted)
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), train(training, counts), counts, counted)
