"""Streaming first-value table: resumes after a stop and equals the batch result."""

import os

from payline.streaming.first_value import first_value_batch, run_first_value_stream

from raw_tables import RAW_SCHEMAS, actual_row


def land(spark, folder, rows):
    """Append one import file to the landing folder."""
    spark.createDataFrame(rows, RAW_SCHEMAS["kpi_actuals"]).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_and_keeps_first_non_null(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # Made-up imports: route A's first RED row has no value; a later re-import changes it.
    first = [actual_row(1, "RED", "A", "PA1", None), actual_row(2, "RED", "A", "PA1", "0,90"),
             actual_row(3, " rpt", "A", "PA1", "5%"), actual_row(4, "RED", None, "PA2", "1")]
    later = [actual_row(5, "RED", "A", "PA1", "0.95"), actual_row(6, "RED", "B", "PA3", "0.7"),
             actual_row(7, "RPT", "A", "PA1", None)]
    land(spark, landing, first)
    schema = spark.read.parquet(landing).schema
    after_first = run_first_value_stream(spark, landing, schema, sink, ckpt)
    assert {(r.ChaveIndicador, r.Realizado, r.row_no) for r in after_first.collect()} == {
        ("APA1RED", 0.9, 2), ("APA1RPT", 0.05, 3)}

    land(spark, landing, later)
    resumed = run_first_value_stream(spark, landing, schema, sink, ckpt)
    expected = first_value_batch(spark.read.parquet(landing))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, expected.collect()))
    assert {(r.ChaveIndicador, r.row_no) for r in resumed.collect()} == {
        ("APA1RED", 2), ("APA1RPT", 3), ("BPA3RED", 6)}
    # The second run only processed the new file.
    assert len([d for d in os.listdir(sink) if d.startswith("batch=")]) == 2


def test_no_state_is_kept_between_batches(spark, tmp_path):
    # Made-up imports.
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    land(spark, landing, [actual_row(2, "RED", "A", "PA1", "0.9"), actual_row(1, "RED", "A", "PA1", "0.8")])
    schema = spark.read.parquet(landing).schema
    (row,) = run_first_value_stream(spark, landing, schema, str(tmp_path / "sink"), ckpt).collect()
    assert (row.Realizado, row.row_no) == (0.8, 1)
    assert "commits" in os.listdir(ckpt) and "state" not in os.listdir(ckpt)
