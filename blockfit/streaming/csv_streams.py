"""Continuous ingest of labeled CSV lines.

Lines arrive in ``line_id`` order, so a file's later lines are not known when
its first ones are parsed: the width of a file is fixed by its all-numeric
line with the smallest ``line_no``, remembered across batches in a small
width table.  Each batch adds its good rows and its rejected lines (with
reasons) under its batch id; of a batch that ran twice only the last attempt
counts, so every line is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.sources import csv_lines
from blockfit.streaming.common import StreamRun, read_stream


def streaming_csv_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse and validate labeled CSV lines as they arrive; with the folder ``out`` of an earlier run it goes on from there."""
    run = StreamRun(spark, "streaming_csv_ingest", out)

    def ingest(batch: DataFrame, batch_id: int):
        parsed = csv_lines.parse_lines(batch)
        known = batch.sparkSession.createDataFrame([], "source string, width int")
        if batch_id:
            known = run.batches("widths").where(F.col("batch") < batch_id).select("source", "width")
        first = parsed.where("numeric").groupBy("source").agg(F.min_by("n_fields", "line_no").alias("width"))
        run.write_batch(first.join(known, "source", "left_anti"), "widths", batch_id)
        widths = run.batches("widths").where(F.col("batch") <= batch_id).select("source", "width")
        j = parsed.join(widths, "source", "left")
        good = F.coalesce(F.col("numeric") & (F.col("n_fields") == F.col("width")) & (F.col("n_fields") >= 2),
                          F.lit(False))
        tagged = j.withColumn("good", good).persist()
        vals = F.transform("fields", lambda f: f.cast("double"))
        good_rows = tagged.where("good").select(
            "source", "line_no", F.slice(vals, 1, F.size(vals) - 1).alias("features"), F.element_at(vals, -1).alias("label"))
        run.write_batch(good_rows, "rows", batch_id)
        reason = F.when(F.col("blank"), "blank").when(~F.col("numeric"), "non_numeric").otherwise("wrong_width")
        rejected = tagged.where(~F.col("good")).select("line_id", "source", "line_no", "text", reason.alias("reason"))
        run.write_batch(rejected, "quarantine", batch_id)
        tagged.unpersist()

    src = csv_lines.labeled_csv_lines(read_stream(spark, data_dir, "matrix_text"))
    run.each_batch(src, "ingest", ingest)
    return run.batches("rows").drop("batch", "attempt")
