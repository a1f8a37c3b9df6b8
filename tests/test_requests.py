"""Request-driven fits, grouped ridge and run resumption, checked against direct recomputation."""

import numpy as np
import pytest

from blockfit.jobs import svm_jobs
from blockfit.jobs.csv_jobs import labeled_csv

STATUS_SQL = """
SELECT run_id,
  CASE WHEN lower(trim(penalty)) IS NULL OR lower(trim(penalty)) NOT IN ('l1', 'elastic_net', 'geq', 'zero')
         THEN 'unknown_penalty'
       WHEN coalesce("lambda", 0.5) < 0 OR coalesce(gamma, 0) < 0 OR coalesce(rho, 0.1) <= 0
            OR coalesce(max_iter, 300) < 1 THEN 'invalid_parameter' END AS reason,
  lower(trim(penalty)) AS penalty, coalesce("lambda", 0.5) AS lam, coalesce(gamma, 0.0) AS gam,
  coalesce(bound, 0.5) AS bnd
FROM fit_requests WHERE trim(input) = '{input}'
"""


def test_svm_request_validation(spark, sf, duck):
    rows = {r["run_id"]: r for r in svm_jobs.run_svm_requests(spark, sf).collect()}
    want = duck.sql("""SELECT run_id,
        CASE WHEN NOT coalesce(lower(trim(loss)) = 'hinge' AND lower(trim(penalty)) = 'l2', false) THEN 'unknown_penalty'
             WHEN coalesce(gamma, 0.05) <= 0 OR coalesce(rho, 0.1) <= 0 OR coalesce(max_iter, 300) < 1
             THEN 'invalid_parameter' END
        FROM fit_requests WHERE trim(input) = 'class_rows'""").fetchall()
    assert {r[0]: r[1] for r in want} == {k: v["reason"] for k, v in rows.items()}


def _state(duck):
    return duck.sql("""SELECT run_id, block_key, iteration, arg_min(rho, state_id) AS rho,
        arg_min(x, state_id) AS x, arg_min(u, state_id) AS u FROM fit_state GROUP BY ALL""").df()
