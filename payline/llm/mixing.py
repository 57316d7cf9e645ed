"""Mixing sources to target weights: packed blocks drawn by a seeded schedule.

The words of each source's documents, laid end to end, are packed into blocks of
fixed length. The mix is a list of slots, dealt over output shards. Each shard
draws how many slots every source gets; the slots of a source then walk through
a pseudorandom permutation of its block numbers, one permutation per pass, and
join the blocks by number. Everything is a function of the rows and the seed, so a
rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payline.operators.relational import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
SPANS = 1024
#: Times that a number outside a permutation's range is moved on; two nearly always do.
WALKS = 16


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space."""
    spaced = F.regexp_replace(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " +", " ")
    gaps = F.length(F.trim(spaced)) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(F.trim(spaced) == "", F.lit(0)).otherwise(gaps + 1).cast("long")


def lay_out(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Each document's key, source, size in words, and first word in its source.

    A source is laid out in pseudorandom order. It is cut into spans by hash, so
    running sums never need a whole source in one task.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", "source", count_words(text).alias("size"),
        F.xxhash64("doc_id", text, F.lit(seed)).alias("doc_key"),
    )
    sized = materialize(sized.withColumn("span", F.pmod("doc_key", F.lit(SPANS))))
    spans = sized.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    before = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("source").alias("_source"), F.col("span").alias("_span"),
        F.coalesce(F.sum("span_size").over(before), F.lit(0)).alias("span_start"),
    )
    within = Window.partitionBy("source", "span").orderBy("doc_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(spans, F.col("source").eqNullSafe(F.col("_source")) & (F.col("span") == F.col("_span")))
    return placed.select("doc_id", "doc_key", "source", "size", (F.col("start") + F.col("span_start")).alias("start"))


def source_targets(laid: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per source: its size, its target in words, its blocks and its share of the slots.

    Sources in code point order, null last, weigh 1, 2, 3, repeating. Together the
    targets are as large as the table. None is above three times its source; the
    excess is shared out again by weight.
    """
    per = laid.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    per = per.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", weight)
    most = F.col("source_size") * MAX_PASSES
    by_room = Window.orderBy(most / F.col("weight"), "source_no")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # Water level at which all sources with less room than this one are full.
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(earlier), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    per = per.withColumn("full", most / F.col("weight") <= level)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(F.when(F.col("full"), most)).over(whole), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole)
    per = per.withColumn("target", F.when(F.col("full"), most.cast("double")).otherwise(left * F.col("weight") / open_weight))
    per = per.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    draws = F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(F.lit(0.0))
    return per.select("source", "source_no", "source_size", "target", "blocks", draws.alias("draws"))


def _uniform(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / F.lit(float(1 << 30))


def draw_slots(targets: DataFrame, seed: int = 0, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """One row per slot of the mix: shard, slot, source_no and block.

    A shard's multinomial source counts are drawn systematically: evenly spaced
    points behind one random offset fall into the sources' shares. Counts have the
    expectation of independent draws and differ from it by less than one slot. A
    slot beyond a source's third pass stays empty.
    """
    names = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("draws").over(Window.partitionBy())
    slots = F.round(total).cast("long")
    shares = targets.where("draws > 0").select(
        "source_no", "blocks", slots.alias("slots"),
        (F.sum("draws").over(names) / total).alias("high"), (F.col("draws") / total).alias("share"),
    )
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
    last = F.greatest(F.ceil(F.col("slots") / shard_slots) - 1, F.lit(0))
    shards = shares.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    n = F.least(F.lit(shard_slots), F.col("slots") - F.col("shard") * shard_slots)
    offset = _uniform(F.col("shard"), F.lit(seed))
    upto = lambda share: F.ceil(n * share - offset)
    counts = shards.select(
        "shard", "source_no", "blocks", n.alias("n"), upto(F.col("low")).alias("first"), (upto(F.col("high")) - upto(F.col("low"))).alias("count")
    ).where("count > 0")
    passed = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("drawn", F.coalesce(F.sum("count").over(passed), F.lit(0)))
    # Slots are made shard by shard, not source by source: one source may have most of them.
    each = counts.repartition("shard").withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)))
    k = F.col("drawn") + F.col("i")
    each = each.select(
        "shard", _permuted(F.col("first") + F.col("i"), F.col("n"), F.col("shard"), F.lit(seed)).alias("slot"), "source_no",
        "blocks", F.floor(k / F.col("blocks")).alias("pass"), F.pmod(k, F.col("blocks")).alias("k"),
    ).where(F.col("pass") < MAX_PASSES)
    block = _permuted(F.col("k"), F.col("blocks"), F.col("source_no"), F.col("pass"), F.lit(seed))
    return each.select("shard", "slot", "source_no", "pass", block.alias("block"))


def _permuted(i: Column, n: Column, *keys: Column) -> Column:
    """Place of ``i`` in a pseudorandom permutation of 0 to n - 1 chosen by ``keys``.

    A Feistel network shuffles a grid that is less than one row larger than ``n``. Numbers
    that land beyond ``n`` walk on until they are inside, which keeps it a permutation.
    """
    rows = F.ceil(F.sqrt(n.cast("double")))
    columns = F.ceil(n / rows)

    def shuffled(x: Column) -> Column:
        row, column = F.floor(x / columns), F.pmod(x, columns)
        for turn in (0, 1):
            row = F.pmod(row + F.pmod(F.xxhash64(column, F.lit(turn), *keys), rows), rows)
            column = F.pmod(column + F.pmod(F.xxhash64(row, F.lit(turn), *keys), columns), columns)
        return row * columns + column

    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), shuffled(i), lambda x, _: F.when(x < n, x).otherwise(shuffled(x)))
    return F.when(shuffled(i) < n, shuffled(i)).otherwise(walk)


def mix(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, source, text), and its documents with sizes and targets.

    The mix has a row for each part of a document in a slot: shard, slot, part_start
    (the place in the block), source_no, pass, doc_id, doc_key, source, first_word and
    n_words. A null text has no words. A null source is a source. A repeated row counts
    as a document of its own. An empty table gives an empty mix.
    """
    laid = materialize(lay_out(docs, seed))
    targets = materialize(source_targets(laid, block_words))
    slots = draw_slots(targets, seed)
    numbered = targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    laid = laid.join(numbered, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    end = F.col("start") + F.col("size")
    parts = laid.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    )
    first = F.greatest("start", F.col("block") * block_words)
    parts = parts.select(
        "source_no", "block", "doc_id", "doc_key", "source", F.col("start").alias("doc_start"),
        (first - F.col("block") * block_words).alias("part_start"), (first - F.col("start")).alias("first_word"),
        (F.least(end, (F.col("block") + 1) * block_words) - first).alias("n_words"),
    )
    # Slots grow with the table, though the plan can't see it before they are made: no broadcast.
    return slots.join(parts.hint("merge"), ["source_no", "block"]), laid


def taken_words(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and taken, the words the mix takes of it."""
    mixed, laid = mix(docs, seed)
    taken = mixed.groupBy(F.col("source_no").alias("_no"), F.col("doc_start").alias("_start")).agg(F.sum("n_words").alias("taken"))
    same = (F.col("source_no") == F.col("_no")) & (F.col("start") == F.col("_start")) & (F.col("size") > 0)
    return laid.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents: per document and pass, the words drawn, in the columns of ``docs``.

    A document comes up to three times, once for each pass over its source that drew
    from it. Its drawn blocks stand in order with the white space behind each word.
    Rows that share doc_id and text are documents of their own, each with what was drawn of
    it; they take their other columns from one of them.
    """
    mixed, _ = mix(docs, seed)
    same_id = F.coalesce("doc_id", F.lit(0))
    drawn = mixed.groupBy(same_id.alias("_id"), F.col("doc_key").alias("_key"), "doc_start", "pass").agg(
        F.sort_array(F.collect_set(F.struct("first_word", "n_words"))).alias("_parts")
    )
    drawn = drawn.groupBy("_id", "_key").agg(F.collect_list("_parts").alias("_passes"))
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", text, F.lit(seed))).withColumn("_id", same_id)
    kept = keyed.join(drawn, ["_id", "_key"]).dropDuplicates(["_id", "_key"])
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    kept = kept.withColumn("_words", words).withColumn("_parts", F.explode("_passes"))
    cut = lambda p: F.array_join(F.slice("_words", (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "")
    kept = kept.withColumn("text", F.array_join(F.transform("_parts", cut), ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)
