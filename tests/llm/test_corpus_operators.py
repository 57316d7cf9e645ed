"""The corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from payline.llm import bpe, chat, fingerprints, hidden_markov, language, licenses, mixing, neighbours, repeats, shingle_join

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORDS = [f"w{i * 7919 % 1000}" for i in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a periodic text, odd white space, empty and null texts, and a clashing column."""
    base = " ".join(WORDS[:60])
    texts = [
        base, base, base.replace("w0 ", "other ", 1), " ".join(WORDS[100:160]), "x" + " ".join(WORDS[100:130]), "ab " * 90, "\tone  two\n",
        "", None, "é", "123 !!", "All rights reserved. CC BY all rights reserved; GNU General Public License v3.0", "word " * 3000,
    ]
    rows = [(i, t, "en" if i % 2 else "fr", None if i % 5 == 0 else f"s{i % 3}", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("blocks", [{}, {"block_sets": 2, "block_shingles": 50}])
def test_similar_documents(docs, blocks):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, **blocks).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_copies_meet_in_blocks(spark):
    # 300 texts made up for the test, each with one word of its own.
    texts = [(i, " ".join([*WORDS[: i + 50], f"own{i}", *WORDS[i + 50 :]])) for i in range(300)]
    sketched = spark.createDataFrame(texts, "doc_id long, text string").mapInArrow(shingle_join._sketches, "doc_id long, n_shingles long, node long, sketch binary")
    met = shingle_join.meetings(sketched, block_sets=50)
    assert met.groupBy("cell").count().agg({"count": "max"}).first()[0] < 150
    assert met.select("node").distinct().count() == 300


@pytest.fixture(scope="module")
def common_line(spark):
    """Texts made up for the test: one line between different texts, some of them whole copies or with a longer common part."""
    random = np.random.default_rng(2)
    letters = lambda n: "".join(random.choice(list("abcdefghij "), n))
    line, passage = letters(70), letters(400)
    texts = [letters(150) + (passage if i % 5 == 0 else line) + letters(150) for i in range(300)]
    return spark.createDataFrame([(i * 7919 % 1000, texts[i - i % 50 if i % 10 == 3 else i]) for i in range(300)], "doc_id long, text string")


def test_stretches_around_a_common_line_are_dealt(common_line):
    once = common_line.selectExpr("doc_id", "doc_id as doc_key", "text")
    cells = repeats.compared_stretches(once, 20)[1].groupBy("cell").count()
    assert cells.agg({"count": "max"}).first()[0] <= 40


@pytest.mark.parametrize("table, cells", [("docs", {}), ("docs", {"cell_stretches": 1}), ("common_line", {}), ("common_line", {"cell_stretches": 20})])
def test_repeated_passages(request, table, cells):
    docs = request.getfixturevalue(table)
    seen, expected = set(), {}
    for r in docs.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[r.doc_id] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.repeat_digests(docs, **cells).collect()}
    assert got == expected


def test_license_labels(docs):
    row = licenses.license_labels(docs).where("doc_id = 11").first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (14, 4, 0, 9)
    assert row.base_labels == "cc-by,gpl,reserved" and "gpl-3.0" in row.labels.split(",")


def test_mix_meets_targets(docs):
    rows = mixing.taken_words(docs).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    assert sorted(rows) == sorted(mixing.taken_words(docs).collect())
    assert all(r.target <= 3 * r.source_size for r in rows)


def test_fingerprints(docs):
    marked = fingerprints.with_fingerprints(docs, {"text": "mark"})
    of = {r.doc_id: r.mark for r in marked.collect()}
    assert of[0] == of[1] and of[7] == of[8] == "" and len(of[9]) == 128
    a, b = marked.where("doc_id = 0").select(marked.mark.alias("a")), marked.where("doc_id in (2, 3)").select("doc_id", marked.mark.alias("b"))
    near = {r.doc_id: r.n for r in b.join(a).select("doc_id", fingerprints.likeness(a.a, b.b).alias("n")).collect()}
    assert near[2] > 0.75 and near[3] < 0.2


def test_chat_round_trip(spark):
    # Turns made up for the test, with control strings inside texts and roles.
    turns = [("user", "<|end|> <\\|x|> \\"), ("assistant", "one<"), ("assistant", "|two"), ("a|%7C", None), (None, "<|and|>")]
    df = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df)
    row = out.select(chat.parse_turns(out.text).alias("turns"), chat.trained_text(out.segments).alias("loss")).first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in turns]
    assert row.loss == "one<|two"


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = language.predicted_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_language_without_letters_or_labels(docs):
    found = {r.doc_id: r.lang_pred for r in language.predicted_languages(docs).collect()}
    assert found[7] == found[8] == found[10] == "und" and found[9] in ("en", "fr")
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.where("false"))).collect()} == {"und"}


def test_forward_recursion_sums_over_all_paths():
    model = hidden_markov.Model(np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]]), np.array([[0.5, 0.5], [0.1, 0.9]]))
    seen = [0, 1, 1]
    total = sum(
        model.start[a] * model.emit[a, 0] * model.move[a, b] * model.emit[b, 1] * model.move[b, c] * model.emit[c, 1]
        for a in (0, 1) for b in (0, 1) for c in (0, 1)
    )
    assert np.isclose(hidden_markov.log_likelihood(model, np.array(seen), np.array([0, 3]))[0], np.log(total))


def test_bpe_matches_reference_library(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.Tokenizer(ranks).ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        assert r.ids == other.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_nearest_neighbours(spark):
    random = np.random.default_rng(1)
    points = random.normal(size=(900, 8)).astype(np.float32)
    points[1] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (1000, [0.0] * 8), (1001, [float("nan")] + [1.0] * 7)]
    found = neighbours.hundredth_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == 90
    hits = 0
    for q in range(0, 900, 100):
        far = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(far, kind="stable")[:10].tolist()))
    assert hits >= 81


def test_copies_add_no_centroids(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(3000, 8)).astype(np.float32)
    points[::3] = points[0]
    centroids = neighbours.fit_centroids(points, 60)
    assert len(np.unique(centroids.points, axis=0)) == len(centroids.points) == 60
    assert (((centroids.points - points[0]) ** 2).sum(axis=1) < 1e-6).sum() <= 1
    sample, distinct = neighbours.distinct_sample(spark.createDataFrame([(p.tolist(),) for p in points], "embedding array<float>"), 1000)
    assert len(np.unique(sample, axis=0)) == len(sample) == 1000 and 1800 < distinct < 2200


@pytest.mark.parametrize("run", [
    shingle_join.similar_documents, repeats.repeat_digests, licenses.license_labels, mixing.taken_words,
    language.predicted_languages, hidden_markov.document_scores, mixing.mixed_documents,
])
def test_empty_table(docs, run):
    assert run(docs.where("false")).count() == 0
