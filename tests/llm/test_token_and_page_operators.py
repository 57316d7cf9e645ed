"""Tokenizer alignment, fill-in-the-middle cuts and page texts against brute force, on rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from payline.llm import alignment, fill_middle, page_text

TEXTS = [
    "Plain words, and some more of them.", "Plain words, and some more of them.", "", None, " ", "\t two  blanks \n\n", "é", "naïve café – 東京 🎉 ok",
    "x" * 300, "word " * 4000, "<|endoftext|> is plain text", "ends with <M>", "<P", "a b c", "0123456789" * 20, "\x00\x01 odd", "don't I'll we've",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, -1, "kept") for i, t in enumerate([*TEXTS, "a row that comes twice"])] + [(len(TEXTS), "a row that comes twice", -1, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_units int, row string").repartition(3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def overlapping(a, b):
    """Groups and links of two token lists over the same bytes, by comparing every pair of byte ranges."""
    spans = []
    for tokens in (a, b):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        spans.append(list(zip([0, *ends], ends, (i for i, _ in tokens))))
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
    cuts = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    groups = [[[str(i) for s, e, i in side if low <= s and e <= high] for side in spans] for low, high in zip([0, *cuts], cuts)]
    return "; ".join(",".join(x) + "|" + ",".join(y) for x, y in groups).replace("; ", ";"), len(groups), links


def test_alignment_statistics(docs):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment.byte_letters()
    rows, counts = [], Counter()
    for row in docs.where("length(text) < 1000 or text is null").collect():
        text = row.text or ""
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        names = [(i, second.id_to_piece(i)) for i in second.encode(text)]
        b = [(i, bytes([int(t[3:5], 16)]) if second.is_byte(i) else t.replace("▁", " ").encode()) for i, t in names]
        if not text or b"".join(t for _, t in b) != (" " + text).encode():
            a = b = []
        groups, n, links = overlapping(a, b)
        counts.update(links)
        rows.append((row.doc_id, len(a), len(b), n, links, digest(groups) if n else ""))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = [
        (i, a, b, n, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups) for i, a, b, n, links, groups in rows
    ]
    got = alignment.alignment_statistics(docs.where("length(text) < 1000 or text is null"), folder).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert sum(r.n_a > 0 for r in got) > 8
    assert alignment.alignment_statistics(docs.where("doc_id < 0"), folder).count() == 0


def test_gallop_finds_first_end_that_reaches():
    random = np.random.default_rng(3)
    for size in (1, 5, 1000):
        ends = np.unique(random.integers(1, 5000, size))
        wanted = np.unique(np.append(random.choice(ends, size), random.integers(1, ends[-1] + 1, 50)))
        assert (alignment.gallop(wanted, ends, np.zeros(len(wanted), np.int64)) == np.searchsorted(ends, wanted)).all()


def test_rearranged(docs):
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    forms = Counter()
    for seed in ("42", "7"):
        made = fill_middle.rearranged(docs, seed=seed, percent=80, suffix_first=50)
        assert made.columns == ["doc_id", "text", "row", "n_units", "form", "prefix_chars", "middle_chars", "output"]
        for r in made.withColumn("back", fill_middle.restored(made.output, made.form)).collect():
            text = r.text or ""
            units = unit.findall(text)
            draw = [int(digest(f"{seed}:{r.doc_id}")[8 * i : 8 * i + 8], 16) for i in range(4)]
            plain = not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 80
            cuts = sorted(d % (len(units) + 1) for d in draw[:2])
            prefix, middle, suffix = "".join(units[: cuts[0]]), "".join(units[cuts[0] : cuts[1]]), "".join(units[cuts[1] :])
            form = "plain" if plain else "spm" if draw[3] % 100 < 50 else "psm"
            output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
            assert (r.row, r.n_units, r.form, r.output, r.back) == ("kept", len(units), form, output, text)
            assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
            forms[form] += 1
    assert set(forms) == {"plain", "psm", "spm"}
    assert fill_middle.rearranged_digests(docs.where("doc_id < 0")).count() == 0


def test_wavelet_matrix_ranks():
    classes = np.random.default_rng(4).integers(0, 5, 1000).astype(np.uint8)
    matrix = fill_middle.WaveletMatrix(classes, 3)
    for which in range(5):
        assert (matrix.rank(which, np.arange(1001)) == np.concatenate([[0], np.cumsum(classes == which)])).all()


# Pages made up for the test; each comes with the text that a reader would call its article.
ARTICLE = "<p>The first paragraph says something at length, with a <a href=1>link</a> in it.<p>The second one\n goes  on &amp; on for a while&hellip;"
ARTICLE_TEXT = "The first paragraph says something at length, with a link in it.\n\nThe second one goes on & on for a while…"
PAGES = [
    (f"<body><nav><a href=2>Home</a></nav><article><h1>Title</h1>{ARTICLE}</article><footer>&copy; us</footer>", "Title\n\n" + ARTICLE_TEXT),
    (f"<body class=has-sidebar><div><a href=2>Home</a> <a href=3>News</a> <a href=3>Other things</a></div><div>{ARTICLE}</div></body>", ARTICLE_TEXT),
    (f"<header>Site</header><main>{ARTICLE}<ul><li>one<li>two</ul></main><div id='comments'><p>A long comment by a reader who has a lot to say on this.</div>", ARTICLE_TEXT + "\n\none\n\ntwo"),
    (f"<article>{ARTICLE}<form>Your mail<input></form><script>var a='</p><p>';</script><div class='ad'>Buy this now</div><!-- <p>gone --></article>", ARTICLE_TEXT),
    (f"<div class='cookie-notice'>We use cookies to make this site better for all of its readers.</div><div>{ARTICLE}<br>Last line</div>", ARTICLE_TEXT + " Last line"),
    ("no markup at all", "no markup at all"), ("a < b &lt; c", "a < b < c"), ("", ""), (None, ""), ("<p></p><div>", ""), ("</div></p>stray <b>ends", "stray ends"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"), ("<article><p>" + "long " * 50_000 + "</article>", ("long " * 50_000).strip()),
]


def test_page_texts(spark):
    pages = spark.createDataFrame([(i, None, html, "old") for i, (html, _) in enumerate(PAGES)], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(pages).collect()}
    assert got == {i: (text, len(text)) for i, (_, text) in enumerate(PAGES)}
    assert page_text.page_texts(pages.where("page_id < 0")).columns == ["page_id", "url", "text", "n_chars"]
