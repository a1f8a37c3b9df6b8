"""Pieces shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockfit.session import new_output_dir
from blockfit.sources.design import clean_design_rows, clean_labeled_rows
from blockfit.sources.tables import read_table


def write_and_read(spark: SparkSession, df: DataFrame, job: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder for ``job`` and return it as read back."""
    path = f"{new_output_dir(spark, job)}/{name}"
    df.write.format(fmt).save(path)
    return spark.read.format(fmt).load(path)


def design(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "design_rows")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_design_rows(design(spark, data_dir))


def labeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labeled_rows(design(spark, data_dir))
