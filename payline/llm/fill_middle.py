"""Fill-in-the-middle examples: texts cut at word boundaries into prefix, middle and suffix, and reordered.

Where words end and characters begin is asked of a wavelet matrix over the classes of
the bytes. Its rank queries, added up, count the word ends before any place, and a
bisection on these counts finds the place of a cut. So a cut costs a few steps
however long the text is, and the index takes a few bits a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from payline.llm.text_arrays import WHITE, pieces

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"

#: Bytes of text that share a wavelet matrix, or one longer text.
TOGETHER = 1 << 22

#: Classes of bytes: white space, and those of words by whether they continue a character and end the word.
BLANK, START, FURTHER, LAST_START, LAST_FURTHER = range(5)
CLASS_BITS = 3


class WaveletMatrix:
    """Counts how often a class stands before any place of an array."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (classes >> level & 1).astype(bool)
            words = np.zeros(len(classes) // 64 + 1, np.uint64)
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((level, words, before, int(np.count_nonzero(~ones))))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, which: int, places: np.ndarray) -> np.ndarray:
        """How often class ``which`` stands before each of the places."""
        low, high = np.zeros_like(places), places
        for level, words, before, zeros in self.levels:
            moved = []
            for place in (low, high):
                below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[place >> 6] + np.bitwise_count(words[place >> 6] & below)
                moved.append(zeros + ones if which >> level & 1 else place - ones)
            low, high = moved
        return high - low


class WordEnds:
    """The units of several texts laid end to end: each word with the white space before it, and white space at the end."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        blank = WHITE[data]
        ends = np.ones(len(data) + 1, bool)
        ends[:-1] = blank
        ends[starts] = True
        further = (data & 0xC0) == 0x80
        classes = np.where(blank, BLANK, START + further + 2 * ends[1:]).astype(np.uint8)
        self.matrix = WaveletMatrix(classes, CLASS_BITS)
        self.first, self.last = starts[:-1], starts[1:]
        self.before = self.words(self.first)
        closing = np.zeros(len(self.first), bool)  # white space after the last word is a unit too
        filled = self.last > self.first
        closing[filled] = blank[self.last[filled] - 1]
        self.count = self.words(self.last) - self.before + closing

    def words(self, places: np.ndarray) -> np.ndarray:
        """Words that end before each place."""
        return self.matrix.rank(LAST_START, places) + self.matrix.rank(LAST_FURTHER, places)

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Characters that begin before each place."""
        return places - self.matrix.rank(FURTHER, places) - self.matrix.rank(LAST_FURTHER, places)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place after so many units of each text, found by bisection."""
        low, high = self.first.copy(), self.last.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            short = (self.words(middle) - self.before < units) & (low < high)
            low, high = np.where(short, middle + 1, low), np.where(short, high, middle)
        return low


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, starts in pieces(batches, "text", TOGETHER):
        ends = WordEnds(data, starts)
        draws = np.stack([part.column(c).to_numpy() % (ends.count + 1) for c in ("first_draw", "second_draw")])
        marks = [ends.characters(p) for p in (ends.first, ends.after(draws.min(axis=0)), ends.after(draws.max(axis=0)))]
        found = [ends.count, marks[1] - marks[0], marks[2] - marks[1]]
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), part.column("text"), part.column("plain"), part.column("form"), *map(pa.array, found)],
            names=["row", "text", "plain", "form", "n_units", "prefix_chars", "middle_chars"],
        )


def rearranged(docs: DataFrame, seed: str = "42", percent: int = 50, suffix_first: int = 80, key: str = "doc_id") -> DataFrame:
    """Add the reordered text as ``output`` to ``docs`` (columns ``key``, ``text`` and any others).

    ``percent`` of the texts are cut in two places, drawn from a digest of ``seed`` and
    ``key``, so reruns agree and rows that share both key and text come out alike. Of
    these, ``suffix_first`` percent put the suffix first (``form`` spm), the others the
    prefix (psm). The rest, empty texts and texts that hold a marker stay as they are (plain).

    Also adds ``n_units`` (words, and white space at the end), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain). A null text is empty, a null
    key counts as an empty one, and input columns with the names of new ones are replaced.
    """
    added = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    kept = [c for c in docs.columns if c not in added]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct(*[c for c in kept if c != "text"]).alias("row"), "text", digest.alias("digest"))
    first, second, whether, which = (F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    plain = F.coalesce(F.col("text"), F.lit("")).rlike(f"^$|{MARKERS}") | (whether % 100 >= percent)
    rows = rows.select(
        "row", "text", plain.alias("plain"), F.when(which % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        first.alias("first_draw"), second.alias("second_draw"),
    )
    shape = rows.select("row", "text", "plain", "form").schema
    counts = [StructField(c, LongType()) for c in ("n_units", "prefix_chars", "middle_chars")]
    cut = rows.mapInArrow(_cut, StructType([*shape.fields, *counts]))
    begin = F.col("prefix_chars") + 1
    prefix = F.substr("text", F.lit(1), F.col("prefix_chars"))
    middle = F.substr("text", begin, F.col("middle_chars"))
    suffix = F.substr("text", begin + F.col("middle_chars"))
    output = (
        F.when(F.col("plain"), F.coalesce("text", F.lit("")))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return cut.select(
        *["text" if c == "text" else F.col("row")[c].alias(c) for c in kept], "n_units",
        F.when(F.col("plain"), "plain").otherwise(F.col("form")).alias("form"),
        *[F.when(~F.col("plain"), F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")], output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text behind a reordered one."""
    parts = F.split(output, MARKERS)  # nothing stands before the first marker
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def rearranged_digests(docs: DataFrame) -> DataFrame:
    """Digests of each document's reordered text and of the text restored from it."""
    made = rearranged(docs.select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
