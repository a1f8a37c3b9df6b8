"""Validation and deduplication of landed design rows.

A landed row is kept when its feature vector holds exactly the expected number
of non-null finite values and its label is null or finite.  Rows that share a
``row_id`` are exact copies (replays), so one copy is kept.  Nothing is
imputed, clipped or rescaled, and late or backfilled rows are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.functions.vectors import all_finite, is_finite

DESIGN_WIDTH = 12

DESIGN_COLUMNS = ["row_id", "source", "line_no", "features", "label", "observed_at", "loaded_at"]


def design_reject_reason(width: int = DESIGN_WIDTH, features: str = "features", label: str = "label") -> Column:
    """The first validation rule a row breaks, or null for a good row."""
    f = F.col(features)
    b = F.col(label)
    return (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != width, F.lit("wrong_width"))
        .when(~all_finite(f), F.lit("bad_value"))
        .when(b.isNotNull() & ~is_finite(b), F.lit("bad_label"))
    )


def clean_design_rows(rows: DataFrame, width: int = DESIGN_WIDTH) -> DataFrame:
    """Good rows, one per ``row_id``, with every input column unchanged.

    Deduplication shuffles on ``row_id`` only once; validation runs before it
    so that rejected rows never travel.
    """
    good = rows.where(design_reject_reason(width).isNull())
    return good.dropDuplicates(["row_id"])


def clean_labeled_rows(rows: DataFrame, width: int = DESIGN_WIDTH) -> DataFrame:
    """Clean rows with a label: the rows every design fit uses."""
    return clean_design_rows(rows.where(F.col("label").isNotNull()), width)


def clean_unlabeled_rows(rows: DataFrame, width: int = DESIGN_WIDTH) -> DataFrame:
    return clean_design_rows(rows.where(F.col("label").isNull()), width)


def design_row_quarantine(rows: DataFrame, width: int = DESIGN_WIDTH) -> DataFrame:
    """One row per rejected ``row_id``: source, number of copies that arrived, and reason."""
    bad = rows.select("row_id", "source", design_reject_reason(width).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return bad.groupBy("row_id").agg(
        F.min("source").alias("source"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min("reason").alias("reason"),
    )
