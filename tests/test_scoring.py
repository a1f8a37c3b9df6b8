"""Error sums of saved models against direct computation."""

import numpy as np

from blockfit.jobs import model_jobs, svm_jobs
from blockfit.operators.scoring import LocalModel, score_matrix, squared_errors
from blockfit.streaming import design_streams
from helpers import plan_of


def test_any_number_of_models_in_one_pass(spark):
    rnd = np.random.default_rng(0)
    a, b = rnd.standard_normal((90, 3)), rnd.standard_normal(90)
    rows = spark.createDataFrame([(f"s{i % 4}", a[i].tolist(), float(b[i])) for i in range(90)],
                                 "source string, features array<double>, label double").repartition(3)
    w = rnd.standard_normal((600, 4))
    models = [LocalModel(i, tuple(x[:3]), float(x[3])) for i, x in enumerate(w)]
    error = (a @ w[:, :3].T + w[:, 3] - b[:, None]) ** 2
    got = squared_errors(rows, models).collect()
    assert len(got) == 600 and all(r["n_rows"] == 90 for r in got)
    assert np.allclose([r["sse"] for r in sorted(got)], error.sum(axis=0))
    for r in squared_errors(rows, models, by="source").collect():
        own = np.arange(90) % 4 == int(r["source"][1:])
        assert r["n_rows"] == own.sum() and np.isclose(r["sse"], error[own, r["model_id"]].sum())
    assert squared_errors(rows, []).collect() == [] == squared_errors(rows, [], by="source").collect()


def test_no_valid_model_gives_empty_tables(spark, sf, tmp_path):
    for table in ("design_rows", "class_rows", "models"):
        spark.read.parquet(f"{sf}/{table}.parquet").limit(0 if table == "models" else 20).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (model_jobs.planted_recovery, svm_jobs.threshold_labels, svm_jobs.hinge_loss_values, svm_jobs.svm_threshold_fit,
                design_streams.streaming_scoring, design_streams.hourly_error_monitor):
        assert job(spark, str(tmp_path)).collect() == []


def test_ten_thousand_models_in_one_pass(spark):
    rnd = np.random.default_rng(6)
    features, weights = rnd.standard_normal((50, 3)), rnd.standard_normal((10_000, 3))
    rows = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(features)], "row_id long, features array<double>")
    models = [LocalModel(7 * i, tuple(w), 1.0) for i, w in enumerate(weights)]
    scored = score_matrix(rows, "row_id", models, 3)
    got = {r["row_id"]: r for r in scored.collect()}
    assert got[0]["model_ids"] == [m.model_id for m in models]
    np.testing.assert_allclose([got[i]["scores"] for i in range(50)], features @ weights.T, atol=1e-12)
    few = score_matrix(rows, "row_id", models[:1], 3)
    assert len(plan_of(scored)) == len(plan_of(few))
    assert [r["scores"] for r in score_matrix(rows, "row_id", [], 3).collect()] == [[]] * 50
