"""The mix of sources: its permutation, its closeness to the targets, and repeated rows, on rows made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from payline.llm import mixing


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 13, 101, 4096, 50_001])
def test_permutation(spark, n):
    placed = spark.range(n).select("id", mixing._permuted(F.col("id"), F.lit(n), F.lit(3), F.lit("key")).alias("place"))
    got = [r.place for r in placed.orderBy("id").collect()]
    assert sorted(got) == list(range(n))
    if n > 100:  # neighbours part
        assert sum(abs(a - b) < 10 for a, b in zip(got, got[1:])) < n / 4


def test_taken_words_come_near_targets(spark):
    words = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(i, "big" if i % 3 else "small", words(i, 100 + i)) for i in range(600)] + [(1000, None, words(0, 3000)), (1001, "tiny", "one two"), (1002, "small", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = mixing.taken_words(docs).collect()
    assert {r.doc_id: r.size for r in taken} == {i: len((t or "").split()) for i, _, t in rows}
    assert all(r.taken <= 3 * r.size for r in taken)
    source = {i: s for i, s, _ in rows}
    sums, targets = Counter(), {}
    for r in taken:
        sums[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in taken))
    for name, target in targets.items():
        assert abs(sums[name] - target) <= 0.02 * target + mixing.BLOCK_WORDS


def test_repeated_rows_share_what_is_drawn(spark):
    text = " ".join(f"w{k}" for k in range(500))
    docs = spark.createDataFrame([(1, "a", text, 7)] * 3 + [(2, "b", text + " end", 7), (None, "b", text, 7)], "doc_id long, source string, text string, passes int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    drawn, taken = Counter(), Counter()
    for r in mixed.collect():
        drawn[r.doc_id] += len(r.text.split())
    for r in mixing.taken_words(docs).collect():
        taken[r.doc_id] += r.taken
    assert drawn == taken
