"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every word shingle is hashed once. The top bits of a hash choose its bin, and
each bin keeps its smallest hash. An empty bin borrows from a full one, found by
a probe sequence that depends on the bin alone (optimal densification), so two
texts that agree on their full bins also agree on the borrowed ones. Of each bin
only the lowest 4 bits are stored, as one hexadecimal digit; comparing two
fingerprints corrects for digits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BINS_LOG2 = 7
BINS = 1 << BINS_LOG2
DIGIT_BITS = 4
PROBES = 6
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - BINS_LOG2)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``{text column: new column}``.

    A fingerprint has 128 hexadecimal digits and depends on the text alone. Words
    are separated by ASCII white space and compared in lower case; a text of fewer
    than five words is one shingle. A null text, or one without words, has the
    empty fingerprint.
    """
    keep = list(df.columns)
    step = df.select("*", *[
        F.transform(
            F.array_remove(F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), WHITE_SPACE), ""), lambda w: F.xxhash64(w)
        ).alias(f"_words_{new}")
        for c, new in columns.items()
    ])
    names = list(columns.values())

    def shingles(words: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
        each = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(words) > 0, F.sort_array(each)).otherwise(F.array().cast("array<bigint>"))

    step = step.select(*keep, *[shingles(F.col(f"_words_{n}")).alias(f"_sorted_{n}") for n in names])

    def smallest(hashes: Column) -> Column:
        new_bin = lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1)))
        return F.filter(hashes, new_bin)

    step = step.select(*keep, *[smallest(F.col(f"_sorted_{n}")).alias(f"_full_{n}") for n in names])
    step = step.select("*", *[F.transform(f"_full_{n}", lambda h: _bin(h)).alias(f"_bins_{n}") for n in names])

    def digits(full: Column, bins: Column) -> Column:
        held = lambda b: F.get(full, (F.array_position(bins, b) - 1).cast("int"))

        def value(b: Column) -> Column:
            probes = [held(F.xxhash64(b, F.lit(k)).bitwiseAND(F.lit(BINS - 1))) for k in range(PROBES)]
            order = lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("o"), h.alias("h"))
            return F.coalesce(held(b), *probes, F.array_min(F.transform(full, order))["h"])

        all_bins = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))
        text = F.array_join(F.transform(all_bins, lambda b: F.hex(value(b).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)))), "")
        return F.when(F.size(full) > 0, text).otherwise(F.lit(""))

    return step.select(*keep, *[digits(F.col(f"_full_{n}"), F.col(f"_bins_{n}")).alias(n) for n in names])


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the shingle sets behind two fingerprints.

    Two empty fingerprints are alike, an empty and a full one are not.
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1))))
    chance = 2.0**-DIGIT_BITS
    corrected = F.greatest((same / F.lit(float(BINS)) - chance) / (1 - chance), F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(corrected)
