"""Linear classification jobs: margin rows, thresholded labels, hinge-loss
scores of saved classifiers, support vector machine fits and class probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.operators.scoring import chunks, local_models, score
from blockfit.plans.hinge import fit_hinge, fit_hinge_many, margin_rows as fold_margins
from blockfit.plans.logistic import fit_logistic
from blockfit.sources.examples import CLASS_WIDTH, embedding_examples, labeled_examples, valid_examples
from blockfit.sources.models import first_valid_model_id
from blockfit.sources.requests import hinge_requests
from blockfit.sources.tables import read_table

# L2 weight of the classifier fits and scores; the embedding classifier's weight.
SVM_GAMMA = 0.05
EMBEDDING_GAMMA = 1.0
EMBEDDING_WIDTH = 64
# L1 weight of the logistic regression.
LOGISTIC_LAMBDA = 0.5


def _examples(spark, data_dir):
    return read_table(spark, data_dir, "class_rows")


def _class_models(spark, data_dir):
    return local_models(read_table(spark, data_dir, "models"), CLASS_WIDTH)


def margin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labeled example folded into ``-label * [features, 1]``."""
    return fold_margins(labeled_examples(_examples(spark, data_dir)))


def threshold_scores(examples: DataFrame, weights) -> DataFrame:
    """Score ``features . w`` and class +1 when at least the mean score, else -1."""
    from blockfit.operators.scoring import LocalModel

    m = LocalModel(-1, tuple(weights), 0.0)
    scored = examples.select("example_id", "features", score("features", m, intercept=False).alias("score"))
    mean = scored.agg(F.avg("score")).first()[0]
    return scored.withColumn("class", F.when(F.col("score") >= F.lit(mean), 1.0).otherwise(-1.0))


def default_class_model(spark, data_dir) -> int | None:
    """The classifier used when none is named: the valid class model with the smallest id."""
    return first_valid_model_id(read_table(spark, data_dir, "models"), CLASS_WIDTH)


def threshold_labels(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Label every valid example by whether a saved classifier's score reaches the mean score; empty without a valid model."""
    model_id = model_id if model_id is not None else default_class_model(spark, data_dir)
    model = next((m for m in _class_models(spark, data_dir) if m.model_id == model_id), None)
    if model is None:
        return spark.createDataFrame([], "example_id bigint, score double, class double")
    return threshold_scores(valid_examples(_examples(spark, data_dir)), model.weights).select(
        "example_id", "score", "class"
    )


def hinge_loss_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge loss, regularised objective and error count of every valid saved classifier."""
    rows = labeled_examples(_examples(spark, data_dir))
    models = _class_models(spark, data_dir)
    out = spark.createDataFrame([], "model_id bigint, n_rows bigint, hinge double, objective double, misclassified bigint")
    for part in chunks(models):
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i, m in enumerate(part):
            t = F.col("label") * score("features", m)
            aggs += [F.sum(F.greatest(F.lit(0.0), 1 - t)).alias(f"h{i}"),
                     F.sum(F.when(t <= 0, 1).otherwise(0)).alias(f"e{i}")]
        a = rows.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(m.model_id).alias("model_id"), F.coalesce(F.col(f"h{i}"), F.lit(0.0)).alias("hinge"),
                     F.lit(0.5 * SVM_GAMMA * float(np.dot(m.weights, m.weights))).alias("reg"),
                     F.coalesce(F.col(f"e{i}"), F.lit(0)).cast("long").alias("misclassified"))
            for i, m in enumerate(part)
        ]))
        res = a.select("n_rows", stack.alias("t")).select(
            "t.model_id", "n_rows", "t.hinge", (F.col("t.hinge") + F.col("t.reg")).alias("objective"),
            "t.misclassified",
        )
        out = out.unionByName(res)
    return out


SVM_SCHEMA = T.StructType(
    [
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("objective", T.DoubleType()),
    ]
)


def _svm_frame(spark, w, c, f) -> DataFrame:
    return spark.createDataFrame([(j, float(v), float(c), float(f)) for j, v in enumerate(w)], SVM_SCHEMA)


def fit_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (gamma 0.05, free intercept) over all labeled examples; writes the coefficients."""
    from blockfit.jobs.common import write_and_read

    w, c, f = fit_hinge(fold_margins(labeled_examples(_examples(spark, data_dir))), SVM_GAMMA, CLASS_WIDTH)
    return write_and_read(spark, _svm_frame(spark, w, c, f), "fit_svm", "coefficients")


def embedding_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM separating labels below 5 from the rest over the stored embeddings."""
    ex = embedding_examples(read_table(spark, data_dir, "embeddings"), EMBEDDING_WIDTH)
    w, c, f = fit_hinge(fold_margins(ex), EMBEDDING_GAMMA, EMBEDDING_WIDTH)
    return _svm_frame(spark, w, c, f).select("feature_idx", "coef", "objective")


def svm_threshold_fit(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Label examples by a saved classifier's mean-score threshold, then fit a linear SVM to those labels; empty without a valid model."""
    model_id = model_id if model_id is not None else default_class_model(spark, data_dir)
    model = next((m for m in _class_models(spark, data_dir) if m.model_id == model_id), None)
    if model is None:
        return spark.createDataFrame([], SVM_SCHEMA)
    planted = threshold_scores(valid_examples(_examples(spark, data_dir)), model.weights).select(
        "example_id", "features", F.col("class").alias("label")
    )
    w, c, f = fit_hinge(fold_margins(planted), SVM_GAMMA, CLASS_WIDTH)
    return _svm_frame(spark, w, c, f)


def classify_unlabeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM on labeled examples and classify every valid unlabeled one."""
    ex = _examples(spark, data_dir)
    w, c, _ = fit_hinge(fold_margins(labeled_examples(ex)), SVM_GAMMA, CLASS_WIDTH)
    from blockfit.operators.scoring import LocalModel

    m = LocalModel(-1, tuple(float(v) for v in w), float(c))
    s = score("features", m)
    return valid_examples(ex).where(F.col("label").isNull()).select(
        "example_id", F.when(s >= 0, 1.0).otherwise(-1.0).alias("predicted"), s.alias("score")
    )


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of class +1 for every valid example, by sparse logistic regression on the labeled ones.

    The result is empty if the labeled examples lack one of the classes.
    """
    from blockfit.jobs.common import write_and_read
    from blockfit.operators.scoring import LocalModel

    examples = _examples(spark, data_dir)
    labeled = labeled_examples(examples)
    if labeled.agg(F.countDistinct("label")).first()[0] < 2:
        return spark.createDataFrame([], "example_id bigint, probability double")
    w, c = fit_logistic(fold_margins(labeled), LOGISTIC_LAMBDA, CLASS_WIDTH)
    model = [(j, float(v), c) for j, v in enumerate(w)]
    write_and_read(spark, spark.createDataFrame(model, "feature_idx int, coef double, intercept double"), "class_probabilities", "coefficients")
    s = score("features", LocalModel(-1, tuple(w), c))
    return valid_examples(examples).select("example_id", (1 / (1 + F.exp(-s))).alias("probability"))


SVM_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("converged", T.BooleanType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("objective", T.DoubleType()),
    ]
)


def run_svm_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate classifier requests and fit a linear SVM for each valid one."""
    reqs = hinge_requests(read_table(spark, data_dir, "fit_requests")).collect()
    margins = fold_margins(labeled_examples(_examples(spark, data_dir)))
    fitted = [r for r in reqs if r["status"] == "fitted"]
    fits = dict(zip((int(r["run_id"]) for r in fitted),
                    fit_hinge_many(margins, [float(r["gamma"]) for r in fitted], CLASS_WIDTH))) if fitted else {}
    data = []
    for r in reqs:
        if r["status"] != "fitted":
            data.append((int(r["run_id"]), r["status"], r["reason"], None, None, None))
            continue
        w, c, f, exact = fits[int(r["run_id"])]
        data.append((int(r["run_id"]), "fitted", None, exact, [float(v) for v in w], float(f)))
    return spark.createDataFrame(data, SVM_RUN_SCHEMA)


_VALID = """
(SELECT example_id, label, list_transform(features, lambda v: coalesce(v, 0.0)) AS features
 FROM class_rows WHERE features IS NOT NULL AND len(features) = 8
   AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))))
"""
_CLASS_MODELS = """
(SELECT model_id, coefficients AS w, coalesce(intercept, 0) AS c0 FROM models
 WHERE n_features = 8 AND coefficients IS NOT NULL AND len(coefficients) = 8
   AND list_bool_and(list_transform(coefficients, lambda v: v IS NOT NULL AND isfinite(v))))
"""

MARGIN_ROWS_SQL = f"""
SELECT example_id, list_transform(list_concat(features, [1.0]), lambda v: -label * v) AS margin
FROM {_VALID} WHERE label IN (1.0, -1.0)
"""

THRESHOLD_LABELS_SQL = f"""
WITH m AS (SELECT * FROM {_CLASS_MODELS} ORDER BY model_id LIMIT 1),
s AS (SELECT example_id, list_dot_product(features, m.w) AS score FROM {_VALID}, m)
SELECT example_id, score, CASE WHEN score >= (SELECT avg(score) FROM s) THEN 1.0::DOUBLE ELSE -1.0::DOUBLE END AS class FROM s
"""

HINGE_LOSS_VALUES_SQL = f"""
WITH r AS (SELECT * FROM {_VALID} WHERE label IN (1.0, -1.0)), m AS {_CLASS_MODELS}
SELECT m.model_id, count(*) AS n_rows,
       sum(greatest(0, 1 - r.label * (list_dot_product(r.features, m.w) + m.c0))) AS hinge,
       sum(greatest(0, 1 - r.label * (list_dot_product(r.features, m.w) + m.c0)))
         + 0.025 * any_value(list_dot_product(m.w, m.w)) AS objective,
       count(*) FILTER (WHERE r.label * (list_dot_product(r.features, m.w) + m.c0) <= 0) AS misclassified
FROM m, r GROUP BY m.model_id
"""
