"""Rows beside their successors, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Bounds the list of range starts, which is part of the plan.
MAX_RANGES = 10_000
ROWS_PER_RANGE = 2_000


def in_ranges(df: DataFrame, key: str) -> tuple[DataFrame, WindowSpec]:
    """``df`` cut into ranges of ``key`` (long), and the window in which a row's successor follows it.

    Ranges hold about equally many rows, however the keys are spread. Each also receives
    the first row of the range after it (the last range: the very first row), marked
    ``_extra``; so whole rows are read and shuffled once. Null keys come first, rows with
    equal keys follow one another in any order. An empty table stays empty.
    """
    ranges = min(MAX_RANGES, -(-df.count() // ROWS_PER_RANGE)) or 1
    part = F.spark_partition_id().alias("_part")
    starts = df.select(key).repartitionByRange(ranges, key).select(part, key).groupBy("_part").agg(F.min(key).alias("start"))
    found = sorted({r.start for r in starts.collect() if r.start is not None}) or [0]
    array = F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")
    # Binary search for the last start that isn't above the key.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(found).bit_length()))])
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(array, at + step) <= F.col(key), at + step).otherwise(at))
    rows = df.withColumn("_range", place)
    own = F.struct("_range", F.lit(False).alias("_extra"))
    before = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(found))).alias("_range"), F.lit(True).alias("_extra"))
    places = F.when(F.get(array, F.col("_range")) == F.col(key), F.array(own, before)).otherwise(F.array(own))
    return rows.select(*df.columns, F.inline(places)), Window.partitionBy("_range").orderBy("_extra", key)
