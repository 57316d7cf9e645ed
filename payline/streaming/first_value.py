"""Streaming first-value table of KPI actuals.

Actuals imports land as Parquet files in a folder. A Structured Streaming
query stages each new file like the batch staging job, keeps only rows with an
actual, and keeps per route and KPI the row with the lowest ``row_no`` of each
micro-batch. Because "lowest row_no" is a minimum, the first rows of all batches
give the first of all, without any state kept between batches: a late re-import
can never replace the first value, files may arrive in any order, and the
result equals a batch run over everything received.

Each micro-batch's first rows are written to ``<sink>/batch=<id>``,
overwriting that folder, so a batch replayed after a failure rewrites the same
files. The checkpoint records the committed position; restarting with the same
checkpoint resumes after the last committed batch. The current table is the
minimum per key over the written batches (:func:`first_value_table`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from payline.staging.tables import stage_actuals

FIRST_VALUE_COLUMNS = ("ChaveIndicador", "ChaveCentroRota", "KPI", "Realizado", "row_no")
KEYS = ["ChaveIndicador", "ChaveCentroRota", "KPI"]


def _first_by_key(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("REALIZADO").isNotNull())
    best = F.min(F.struct(F.col("row_no"), F.col("REALIZADO").alias("Realizado"))).alias("_first")
    return rows.groupBy(*KEYS).agg(best).select(*KEYS, "_first.Realizado", "_first.row_no")


def first_value_batch(actuals_raw: DataFrame) -> DataFrame:
    """The first-value table computed in one batch over raw actuals."""
    return _first_by_key(stage_actuals(actuals_raw)).select(*FIRST_VALUE_COLUMNS)


def start_first_value_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming query from the raw actuals files in ``source_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    staged = stage_actuals(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _first_by_key(batch).select(*FIRST_VALUE_COLUMNS).write.mode("overwrite").parquet(
            os.path.join(sink_dir, f"batch={batch_id}")
        )

    writer = staged.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def first_value_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current first-value table: the lowest ``row_no`` row per key over all written batches."""
    written = spark.read.parquet(sink_dir).drop("batch")
    best = F.min(F.struct(F.col("row_no"), F.col("Realizado"))).alias("_first")
    return written.groupBy(*KEYS).agg(best).select(*KEYS, "_first.Realizado", "_first.row_no")


def run_first_value_stream(
    spark: SparkSession, source_dir: str, schema: StructType, sink_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Process every file landed so far (resuming from the checkpoint) and return the table."""
    query = start_first_value_stream(spark, source_dir, schema, sink_dir, checkpoint_dir)
    query.awaitTermination()
    return first_value_table(spark, sink_dir)
