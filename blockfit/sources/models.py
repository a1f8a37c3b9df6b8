"""Saved coefficient vectors: which models are usable for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfit.functions.vectors import valid_vector


def valid_models(models: DataFrame, width: int) -> DataFrame:
    """Models declared ``width`` wide whose coefficients hold exactly ``width`` finite values.

    A null intercept counts as 0 (``intercept0``).
    """
    return models.where((F.col("n_features") == width) & valid_vector("coefficients", width)).withColumn(
        "intercept0", F.coalesce(F.col("intercept"), F.lit(0.0))
    )


def first_valid_model_id(models: DataFrame, width: int) -> int | None:
    """The smallest id among valid models of a width (a small, bounded lookup)."""
    row = valid_models(models, width).agg(F.min("model_id").alias("m")).first()
    return None if row is None else row["m"]


def model_vector(models: DataFrame, model_id: int, width: int):
    """(coefficients, intercept) of one valid model, or None when it is not valid."""
    row = (
        valid_models(models, width)
        .where(F.col("model_id") == F.lit(model_id))
        .select("coefficients", "intercept0")
        .first()
    )
    if row is None:
        return None
    return [float(v) for v in row["coefficients"]], float(row["intercept0"])
