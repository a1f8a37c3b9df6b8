"""Stream plumbing shared by the streaming jobs."""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.session import new_output_dir

# Bytes of files read per micro-batch, so large landings arrive in steps and small files together.
BATCH_BYTES = 4 << 30


def read_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the landed files of table ``name`` (its schema taken from the files).

    The glob matches the table whether it is stored as one file or as a folder
    of part files, and picks up files landing beside it under the same name.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(path + "*")


class StreamRun:
    """Output and checkpoint folders of one streaming job.

    They lie in ``base``, by default a new folder below the shared one.  A job
    that gets the folder of an earlier run goes on where that run stopped.
    """

    def __init__(self, spark: SparkSession, job: str, base: str | None = None):
        self.spark = spark
        self.base = base or new_output_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"

    def to_files(self, df: DataFrame, name: str, fmt: str = "parquet"):
        """Append a stream to a file table with exactly-once commits; run what is available."""
        q = (
            df.writeStream.format(fmt)
            .option("path", self.path(name))
            .option("checkpointLocation", self.checkpoint(name))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q

    def each_batch(self, df: DataFrame, name: str, fn: Callable[[DataFrame, int], None], mode: str = "append"):
        """Run ``fn(batch, batch_id)`` per micro-batch; ``fn`` writes with :meth:`write_batch`."""
        q = (
            df.writeStream.foreachBatch(fn)
            .option("checkpointLocation", self.checkpoint(name))
            .outputMode(mode)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return q

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.path(name))

    def write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch's rows to a new folder; a batch that runs again after a failure gets another one."""
        df.write.parquet(f"{self.path(name)}/batch={batch_id:08d}/attempt={time.time_ns()}")

    def batches(self, name: str) -> DataFrame:
        """Rows of every batch with their ``batch`` and ``attempt``; only the last attempt of each batch counts."""
        rows = self.spark.read.parquet(self.path(name))
        last = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return rows.join(last, ["batch", "attempt"], "left_semi")

    def latest(self, name: str, key: str) -> DataFrame:
        """The row that was written last for each ``key``."""
        rows = self.spark.read.parquet(self.path(name))
        values = [c for c in rows.columns if c not in (key, "batch", "attempt")]
        return rows.groupBy(key).agg(F.max_by(F.struct(*values), F.struct("batch", "attempt")).alias("v")).select(key, "v.*")
