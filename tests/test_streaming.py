"""Streams give the same final tables as the batch jobs."""

import numpy as np

import pytest

from blockfit.jobs import csv_jobs, design_jobs, model_jobs
from blockfit.streaming import csv_streams, design_streams
from helpers import close_rows


def test_stream_clean_equals_batch(spark, sf):
    s = sorted(tuple(r) for r in design_streams.streaming_design_clean(spark, sf).collect())
    b = sorted(tuple(r) for r in design_jobs.clean_design_rows(spark, sf).collect())
    assert s == b


def test_stream_stats_equal_batch(spark, sf):
    s = [tuple(r) for r in design_streams.streaming_sufficient_stats(spark, sf).collect()]
    b = [tuple(r) for r in design_jobs.sufficient_statistics(spark, sf).collect()]
    close_rows(b, s, rel=1e-9, abs_=1e-9)


def test_stream_refit_equals_batch(spark, sf):
    s = sorted(design_streams.streaming_refit_lasso(spark, sf).collect(), key=lambda r: r["feature_idx"])
    b = sorted(design_jobs.fit_lasso(spark, sf).collect(), key=lambda r: r["feature_idx"])
    np.testing.assert_allclose([r["coef"] for r in s], [r["coef"] for r in b], rtol=1e-9, atol=1e-12)


def test_stream_csv_equals_batch(spark, sf):
    s = sorted(tuple(r) for r in csv_streams.streaming_csv_ingest(spark, sf).collect())
    b = sorted(tuple(r) for r in csv_jobs.read_labeled_csv(spark, sf).collect())
    assert s == b


def test_stream_scores_equal_batch(spark, sf):
    s = sorted(tuple(r) for r in design_streams.streaming_scoring(spark, sf).collect())
    b = sorted(tuple(r) for r in model_jobs.predict(spark, sf).collect())
    close_rows(b, s, rel=1e-12, abs_=1e-12)


@pytest.fixture()
def landing(spark, sf, tmp_path):
    """Lands a part of the tables: files with the even rows first, then the odd ones and some that came before."""
    from pyspark.sql import functions as F

    def land(step):
        for table, key in (("design_rows", "line_no"), ("matrix_text", "line_no")):
            rows = spark.read.parquet(f"{sf}/{table}.parquet")
            part = rows.where(F.col(key) % 2 == step)
            if step and table == "design_rows":
                part = part.union(rows.where("line_no % 10 = 0"))
            part.coalesce(2).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return land


def test_streams_go_on_in_the_same_folder(spark, landing, tmp_path):
    streams = {
        design_streams.streaming_design_clean: design_jobs.clean_design_rows,
        design_streams.streaming_sufficient_stats: design_jobs.sufficient_statistics,
        csv_streams.streaming_csv_ingest: csv_jobs.read_labeled_csv,
    }
    for step in (0, 1):
        folder = landing(step)
        for stream, job in streams.items():
            got = [tuple(r) for r in stream(spark, folder, out=f"{tmp_path}/out/{stream.__name__}").collect()]
            want = [tuple(r) for r in job(spark, folder).collect()]
            if stream is design_streams.streaming_sufficient_stats:
                close_rows(want, got, rel=1e-9, abs_=1e-9)
            else:
                assert sorted(got) == sorted(want), (stream.__name__, step)
        rejects = design_streams.stream_quarantine(spark, f"{tmp_path}/out/streaming_design_clean")
        want = design_jobs.design_row_quarantine(spark, folder)
        assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, want.collect()))
