"""Session helpers: where jobs put the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every table a job writes (outputs, lineage cuts, stream checkpoints) goes
    below it, so it must be a folder all executors can reach.  Local sessions
    without the setting get one under the system temporary folder; a cluster
    session without it is an error, since a machine-local folder would lose data
    when an executor goes away.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        base = tempfile.mkdtemp(prefix="blockfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/blockfit/{job}/{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, int(spark.sparkContext.defaultParallelism))


def remove_output_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_output_dir` named and this run has written."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
