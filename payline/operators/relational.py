"""Keyed relational building blocks shared by the staging, scoring and reconciliation jobs.

"First" always means the row with the lowest order value (``row_no``), never
whatever row a shuffle happens to deliver first. All "first row per key" rules
are aggregations rather than windows: Spark combines them map-side before the
shuffle, so a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (default ``row_no``).

    Optionally adds the number of rows sharing the key as ``count_as``. Rows are
    reduced with a partial aggregate, so hot keys are combined before the shuffle.
    """
    order = list(order) if order is not None else [F.col("row_no")]
    payload = [c for c in df.columns if c not in keys]
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordered, F.struct(*payload).alias("_row"))).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_best._row.*", *([count_as] if count_as else []))


def first_values(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[tuple[str, Column, Column | None, bool]],
    order: str = "row_no",
) -> DataFrame:
    """Several "first value" lookups in one aggregation.

    Each spec is ``(name, value, condition, skip_nulls)``: the value of the row
    with the lowest ``order`` among rows meeting ``condition``; with
    ``skip_nulls`` the rows whose value is null are passed over.
    """
    aggs = []
    for name, value, cond, skip_nulls in specs:
        eligible = F.lit(True) if cond is None else cond
        if skip_nulls:
            eligible = eligible & value.isNotNull()
        aggs.append(F.min_by(value, F.when(eligible, F.col(order))).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def with_tier(
    df: DataFrame,
    name: str,
    total: str,
    ladder: DataFrame,
    threshold: str = "FaixaDe",
    payout: str = "EscalaAtingida",
    order: str = "row_no",
) -> DataFrame:
    """Add ``name`` by a backward as-of lookup: payout of the greatest threshold <= total.

    Upper bounds of tiers are ignored, so a total in a gap or above the last
    tier takes the tier below. Null totals and totals below the first tier get
    null. For equal thresholds the later ladder row wins. The plan computes the
    ladder once, as one sorted array that every row searches.
    """
    tiers = ladder.where(F.col(threshold).isNotNull()).select(
        F.struct(
            F.col(threshold).cast("double").alias("from"), F.col(order).alias("row"), F.col(payout).cast("double").alias("payout")
        ).alias("tier")
    )
    tiers = tiers.agg(F.sort_array(F.collect_list("tier")).alias("tiers")).scalar()
    reached = F.filter("_tiers", lambda t: t["from"] <= F.col(total))
    found = df.withColumn("_tiers", tiers).withColumn("_reached", reached)
    return found.withColumn(name, F.get("_reached", F.size("_reached") - 1)["payout"]).drop("_tiers", "_reached")


def presence_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Full outer join on ``key`` tagged ``_merge`` = both, left_only or right_only."""
    lm = left.withColumn("_in_left", F.lit(True))
    rm = right.withColumn("_in_right", F.lit(True))
    joined = lm.join(rm, on=key, how="full")
    merge = (
        F.when(F.col("_in_left") & F.col("_in_right"), F.lit("both"))
        .when(F.col("_in_left").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return joined.withColumn("_merge", merge).drop("_in_left", "_in_right")


def numeric_verdict(ours: Column, theirs: Column, tolerance: float, zero_equivalent: bool) -> Column:
    """Agreement verdict of two optional numbers."""
    v = F.when(ours.isNull() & theirs.isNull(), F.lit("OK"))
    if zero_equivalent:
        v = v.when(
            (ours.isNull() & (F.abs(theirs) <= tolerance)) | (theirs.isNull() & (F.abs(ours) <= tolerance)),
            F.lit("OK_EQUIVALENTE_ZERO"),
        )
    return (
        v.when(ours.isNull() | theirs.isNull(), F.lit("DIVERGENTE_NULO_NUMERO"))
        .when(F.abs(ours - theirs) <= tolerance, F.lit("OK"))
        .otherwise(F.lit("DIVERGENTE"))
    )


def metric_rows(df: DataFrame, metrics: Sequence[tuple[str, Column]], value_type: str = "long") -> DataFrame:
    """One global aggregation turned into (Metrica, Categoria, Valor) rows with null Categoria."""
    agg = df.agg(*[expr.alias(f"_m{i}") for i, (_, expr) in enumerate(metrics)])
    rows = [
        F.struct(
            F.lit(name).alias("Metrica"),
            F.lit(None).cast("string").alias("Categoria"),
            F.col(f"_m{i}").cast(value_type).alias("Valor"),
        )
        for i, (name, _) in enumerate(metrics)
    ]
    return agg.select(F.inline(F.array(*rows)))


def distribution_rows(
    df: DataFrame, column: str | Column, metric: str, value: Column | None = None, value_type: str = "long"
) -> DataFrame:
    """Rows (metric, each distinct value, its row count or ``value``); null is a group of its own."""
    c = F.col(column) if isinstance(column, str) else column
    v = F.count(F.lit(1)) if value is None else value
    return (
        df.groupBy(c.cast("string").alias("Categoria"))
        .agg(v.cast(value_type).alias("Valor"))
        .select(F.lit(metric).alias("Metrica"), "Categoria", "Valor")
    )


def tagged_union(parts: Sequence[tuple[str, DataFrame]], tag: str = "FonteResumo") -> DataFrame:
    """Union by name of unlike tables, each tagged with its source name."""
    out = None
    for name, df in parts:
        t = df.select(F.lit(name).alias(tag), *df.columns)
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def key_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Counts of distinct non-null keys in both, only in ``a`` and only in ``b``."""
    ka = a.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_a", F.lit(True))
    kb = b.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_b", F.lit(True))
    j = ka.join(kb, on=key, how="full")
    counts = j.agg(
        F.count_if(F.col("_a") & F.col("_b")).alias("comum"),
        F.count_if(F.col("_a") & F.col("_b").isNull()).alias("so_a"),
        F.count_if(F.col("_b") & F.col("_a").isNull()).alias("so_b"),
    )
    return counts


def map_lookup(df: DataFrame, key: str, value: str, order: str = "row_no"):
    """Look up the value of the first row (lowest ``order``) with a key.

    Returns ``(value_of, contains)``: functions of a key Column giving that value, and
    whether any row has the key. The plan computes the table once, as one map.
    """
    first = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(F.col(value).cast("double"), order).alias("value"))
    mapping = first.agg(F.map_from_entries(F.collect_list(F.struct(key, "value"))).alias("m")).scalar()
    return (lambda k: F.try_element_at(mapping, k)), (lambda k: F.coalesce(F.map_contains_key(mapping, k), F.lit(False)))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="run-")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate reused several times: write it once, read it back.

    The table is written as Parquet under :func:`scratch_root` and read back, so it is
    computed exactly once and survives the loss of executors; an RDD checkpoint of an
    unpersisted plan would compute it twice.
    """
    path = f"{scratch_root(df.sparkSession)}/materialized-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of ``df`` from 1 without gaps in the given total order.

    Spark sorts the table in ranges, spread over its tasks. The sorted table is written
    once, as another sort might cut other ranges; then the rows of each range are counted
    and a row's number is its place in its range plus the rows of the ranges before it.
    """
    ranked = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    in_range = F.shiftright("_id", 33)  # the upper bits of the id name the range, the lower ones count within it
    counts = ranked.groupBy(in_range.alias("_range")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))  # one row a range
    offsets = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1) + F.col("_before") + 1
    numbered = ranked.withColumn("_range", in_range).join(offsets, "_range")
    return numbered.select(place.alias(name), *df.columns)
