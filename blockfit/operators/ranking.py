"""Ranks and running totals within a group, without hot-group tasks.

A window partitioned by the group would sort a hot group (one file holding a
third of the rows) in a single task.  Instead the rows are range-partitioned on
``(group, order...)``, which splits a hot group over many tasks.  Positions and
sums are taken within each ``(range, group)`` piece; a small table with one row
per piece gives every piece the offset at which it starts.

Range bounds come from sampling, which can differ between two evaluations of
the same plan; the ranged rows are therefore stored as a Parquet table in the
shared folder, so that the pieces and the rows they offset come from one and
the same partitioning.  Each use reads only the columns it needs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfit.session import default_parallelism, new_output_dir


def _ranged(df: DataFrame, group: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    """The rows sorted by ``(group, order...)`` over many ranges, with their range and sorted position, stored."""
    if partitions is None:
        # as many ranges as the session's shuffle partitions (sized to the data on a cluster)
        conf = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "0") or 0)
        partitions = max(conf, default_parallelism(df.sparkSession))
    ranged = df.repartitionByRange(max(1, partitions), group, *order).sortWithinPartitions(group, *order)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    path = f"{new_output_dir(df.sparkSession, 'ranking')}/rows"
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def _with_offsets(rows: DataFrame, pieces: DataFrame, group: str) -> DataFrame:
    """Join each row with its piece's ``_off``: the sum of ``_n`` over the group's earlier pieces."""
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    same = (rows["_part"] == pieces["_p"]) & rows[group].eqNullSafe(pieces["_g"])
    return rows.join(pieces, same)


def rank_within(df: DataFrame, group: str, order: Sequence[str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` plus column ``out``: the row's 0-based position in its group by ``order``."""
    rows = _ranged(df, group, list(order), partitions)
    pieces = rows.groupBy(F.col("_part").alias("_p"), F.col(group).alias("_g")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    ranked = _with_offsets(rows, pieces, group)
    return ranked.select(*df.columns, (F.col("_off") + F.col("_id") - F.col("_first")).alias(out))


def running_total(df: DataFrame, group: str, order: Sequence[str], value: str, out: str = "total",
                  partitions: int | None = None) -> DataFrame:
    """``df`` plus column ``out``: the sum of ``value`` over the rows before this one in its group by ``order``."""
    rows = _ranged(df, group, list(order), partitions)
    pieces = rows.groupBy(F.col("_part").alias("_p"), F.col(group).alias("_g")).agg(F.sum(value).alias("_n"))
    before = Window.partitionBy("_part", group).orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_sum", F.coalesce(F.sum(value).over(before), F.lit(0)))
    return _with_offsets(rows, pieces, group).select(*df.columns, (F.col("_off") + F.col("_sum")).alias(out))
