"""License scan: ordered signature rules with keyword prefilter and containment suppression.

A text is reduced to its words. The keywords it holds choose the rules to try, each
a regular expression (``license_rules``). Of overlapping detections, one that lies
inside another of at least its priority is suppressed. All of it happens within a
row, in Spark expressions, so the scan reads its table once and never shuffles.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.license_rules import BASE, RULES, as_regex

PRIORITIES = 4
#: ASCII characters that don't belong to words.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
_HIT = "struct<start:bigint,end:bigint,priority:int,label:string,base:boolean>"


def _words_in(piece: Column) -> Column:
    """Words in a piece of spaced text, where every word has two spaces of its own."""
    return ((F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))) / 2).cast("long")


def _places(spaced: Column, rule: Column) -> Column:
    """Where a rule matches, in words: an array of detections."""
    between = F.split(spaced, rule["regex"], -1)
    found = F.regexp_extract_all(spaced, rule["regex"], F.lit(0))
    steps = F.zip_with(between, found, lambda b, m: F.struct(_words_in(b).alias("skip"), _words_in(m).alias("long")))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_HIT}>").alias("hits"))

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["skip"]
        end = start + step["long"]
        hit = F.struct(
            start.alias("start"), end.alias("end"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["base"].alias("base"),
        )
        return F.struct(end.alias("at"), F.concat(acc["hits"], F.array(hit.cast(_HIT))).alias("hits"))

    return F.aggregate(F.filter(steps, lambda s: s["long"].isNotNull()), begin, add, lambda acc: acc["hits"])


def _unsuppressed(hits: Column) -> Column:
    """Detections that no other of at least their priority contains; of equal ones, the first label stays.

    In order of their start, longest first, a detection is contained if one before it
    reaches as far. So one pass that remembers the furthest end by priority is enough.
    """
    order = F.transform(hits, lambda h: F.struct(h["start"], -h["end"], -h["priority"], h["label"], h.alias("hit")))
    begin = F.struct(
        F.array_repeat(F.lit(-1).cast("long"), PRIORITIES).alias("ends"), F.array().cast(f"array<{_HIT}>").alias("kept")
    )

    def step(acc: Column, x: Column) -> Column:
        h = x["hit"]
        reach = lambda e, i: F.when(i < h["priority"], F.greatest(e, h["end"])).otherwise(e)
        kept = F.when(F.get(acc["ends"], h["priority"] - 1) < h["end"], F.concat(acc["kept"], F.array(h))).otherwise(acc["kept"])
        return F.struct(F.transform(acc["ends"], reach).alias("ends"), kept.alias("kept"))

    return F.aggregate(F.array_sort(order), begin, step, lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``detections`` and ``base_detections`` to ``docs``.

    Detections are arrays of (start, end, priority, label, base), places counted in
    words from 0. ``detections`` are what suppression leaves; ``base_detections`` are all
    places of the three base phrases. A null text has no words; texts without a
    detection have empty arrays.
    """
    base = {(label, as_regex(words)) for label, _, _, words in BASE}
    table = [{"label": l, "priority": p, "keyword": k, "regex": r, "base": (l, r) in base} for l, p, k, r in RULES]
    rules = F.from_json(F.lit(json.dumps(table)), "array<struct<label:string,priority:int,keyword:string,regex:string,base:boolean>>")
    keywords = sorted({k for _, _, k, _ in RULES})

    # One space for what isn't a word, lower case for A-Z; then every word gets a space
    # of its own on either side: " all  rights  reserved ".
    plain = F.translate(
        F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + " " * len(SEPARATORS)
    )
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.trim(plain), " +", "  "), F.lit(" "))
    keep = list(docs.columns)
    out = docs.select(*keep, spaced.alias("_spaced"))
    words = F.when(F.col("_spaced") == "  ", F.lit(0).cast("long")).otherwise(_words_in(F.col("_spaced")))
    # Grouped by first letter, so that most words are passed over after one comparison each.
    letters = [f"{a}(?:{'|'.join(k[1:] for k in keywords if k[0] == a)})" for a in sorted({k[0] for k in keywords})]
    any_keyword = F.col("_spaced").rlike(f" (?:{'|'.join(letters)}) ")
    held = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains("_spaced", F.concat(F.lit(" "), k, F.lit(" "))))
    out = out.select("*", words.alias("n_words"), F.when(any_keyword, held).otherwise(F.array().cast("array<string>")).alias("_held"))
    tried = F.filter(rules, lambda r: F.array_contains("_held", r["keyword"]))
    hits = F.flatten(F.transform(tried, lambda r: _places(F.col("_spaced"), r)))
    none = F.array().cast(f"array<{_HIT}>")
    out = out.select(*keep, "n_words", F.when(F.size("_held") > 0, hits).otherwise(none).alias("_hits"))
    return out.select(
        *keep, "n_words",
        F.when(F.size("_hits") > 0, _unsuppressed(F.col("_hits"))).otherwise(none).alias("detections"),
        F.filter("_hits", lambda h: h["base"]).alias("base_detections"),
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document: where base phrases stand, all labels found, and a score.

    The score is the highest priority among the detections, as a share of the
    highest there is; 0 without any.
    """
    found = scan_licenses(docs.select("doc_id", "text"))
    starts = F.transform("base_detections", lambda h: h["start"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.col("base_detections.label")
    best = F.array_max(F.transform("detections", lambda h: h["priority"]))
    return found.select(
        "doc_id", "n_words", F.size("base_detections").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.col("detections.label"))).alias("labels"),
        F.coalesce(best / F.lit(float(PRIORITIES)), F.lit(0.0)).alias("score"),
    )
