"""The corpus pipeline from documents to token ids, on rows made up for the test."""

import os

import corpus_pipeline
import tiktoken

from payline.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, doc_key string, passes int"


def words(i, n):
    return " ".join(f"{'abcdefghij'[(i + k) % 10]}{'klmnop'[k * k % 6]}{i}word{k}" for k in range(n))


def test_pipeline(spark, tmp_path):
    passage = "This sentence stands in two documents, word for word, and is long enough to be found there by its bytes alone. "
    texts = {
        1: words(1, 90), 2: words(1, 90), 3: words(1, 90) + " more", 4: None, 5: "", 6: "123 456", 7: words(7, 80) + ". " + passage,
        8: passage + words(8, 80), 9: words(9, 3000),
    }
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 2}", len(t or ""), 5, "mine", i) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[-1:], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        seen.append({r.doc_id: r for r in docs.collect()})
        if name != "token_ids":
            assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
            assert all((r.score, r.doc_key, r.passes) == (5, "mine", i) for i, r in seen[-1].items())
    assert [sorted(s) for s in seen[:3]] == [[1, 2, 3, 7, 8, 9], [1, 7, 8, 9], [1, 7, 8, 9]]
    assert passage.strip() in seen[2][7].text and passage[:100] not in seen[2][8].text
    assert seen[2][9].text == texts[9] and all(r.n_chars == len(r.text) for r in seen[3].values())
    ranks = bpe.tokenizer(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.RANKS))).ranks
    known = tiktoken.Encoding("test", pat_str=bpe.split_pattern().pattern, mergeable_ranks=ranks, special_tokens={})
    mixed = {tuple(known.encode_ordinary(r.text)) for r in seen[3].values()}
    assert mixed == {tuple(r.ids) for r in seen[4].values()}


def test_pipeline_of_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
