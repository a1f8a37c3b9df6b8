"""Pieces that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfit.session import new_output_dir

#: ASCII white space, which separates words and pads lines.
SPACE = " \t\n\x0b\x0c\r"


def text_bytes(column: str) -> Column:
    """The text as UTF-8 bytes; null is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, so that later steps read it once computed."""
    path = f"{new_output_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_best(docs: DataFrame, decisions: DataFrame, doc_id: str, kept: Column) -> DataFrame:
    """``docs`` without those that ``decisions`` rejects in every row with their id; rows without an id stay."""
    rejected = decisions.groupBy(doc_id).agg(F.max(kept).alias("_kept")).where(~F.col("_kept")).select(doc_id)
    return docs.join(rejected, doc_id, "left_anti").select(*docs.columns)
