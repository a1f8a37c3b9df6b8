"""CSV line parsing on hand-made lines, including odd ones, and exact round trips."""

import struct

import numpy as np
from pyspark.sql import functions as F

from blockfit.sources import csv_lines

SRC = "csv/labeled/test/odd.csv"


def lines_df(spark, texts, source=SRC):
    rows = [(i + 1, source, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, source string, line_no long, text string")


def test_odd_lines_are_classified(spark):
    # lines made up for the test, covering the odd forms a landed file can hold
    texts = [
        "﻿x1,x2,y",          # header after a byte-order mark
        "1,2,3",
        " 0.5 , 4.5123E-01 ,7,",   # spaces and a trailing comma
        "1.0E-4,2.,.5\r",
        "",
        "   ",
        "n/a,1,2",
        "1.2.3,1,2",
        "0x1F,1,2",
        "NaN,1,2",
        "Infinity,1,2",
        "1,,2",
        "1,2",
        "1,2,3,4",
        "-3,+4,5e2",
    ]
    df = lines_df(spark, texts)
    good = {r["line_no"]: (r["features"], r["label"]) for r in csv_lines.read_labeled(df).collect()}
    assert good == {
        2: ([1.0, 2.0], 3.0),
        3: ([0.5, 0.45123], 7.0),
        4: ([1.0e-4, 2.0], 0.5),
        15: ([-3.0, 4.0], 500.0),
    }
    bad = {r["line_no"]: r["reason"] for r in csv_lines.quarantine(df).collect()}
    assert bad == {1: "non_numeric", 5: "blank", 6: "blank", 7: "non_numeric", 8: "non_numeric",
                   9: "non_numeric", 10: "non_numeric", 11: "non_numeric", 12: "non_numeric",
                   13: "wrong_width", 14: "wrong_width"}
    texts_by_no = {r["line_no"]: r["text"] for r in csv_lines.quarantine(df).collect()}
    assert texts_by_no[1] == texts[0]


def test_width_ties_take_the_larger(spark):
    df = lines_df(spark, ["1,2", "3,4", "1,2,3", "4,5,6"])
    assert {r["line_no"] for r in csv_lines.read_matrix(df).collect()} == {3, 4}


def test_write_then_read_is_exact(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.random(30) * 10.0 ** rng.integers(-8, 8, 30)) + [1e-300, 5e-324, 1.7976931348623157e308,
                                                                     0.1, 1 / 3, -2.5e-7, 0.0]
    rows = [(i, [float(v), -float(v)], float(v) / 3) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label double")
    text = df.select("row_id", csv_lines.to_csv_text().alias("text"))
    back = csv_lines.read_labeled(
        text.select("row_id", F.lit(SRC).alias("source"), F.col("row_id").alias("line_no"),
                    F.col("text"), F.col("row_id").alias("line_id"))
    )
    got = {r["line_no"]: (r["features"], r["label"]) for r in back.collect()}
    for i, f, b in rows:
        gf, gb = got[i]
        assert [struct.pack("<d", x) for x in gf] == [struct.pack("<d", x) for x in f]
        assert struct.pack("<d", gb) == struct.pack("<d", b)


def test_csv_file_fits_are_optimal(spark, sf, duck):
    from blockfit.jobs import csv_jobs

    rows = csv_jobs.labeled_csv(spark, sf).collect()
    fits = csv_jobs.csv_lasso_fit(spark, sf).collect()
    bounded = csv_jobs.csv_bounded_fit(spark, sf).collect()
    by_src = {}
    for r in rows:
        by_src.setdefault(r["source"], []).append((r["features"], r["label"]))
    for s, data in by_src.items():
        A = np.array([d[0] for d in data])
        b = np.array([d[1] for d in data])
        x = np.zeros(A.shape[1])
        for r in fits:
            if r["source"] == s:
                x[r["feature_idx"]] = r["coef"]
        d = A.T @ (A @ x - b)
        v = np.where(x != 0, np.abs(d + 0.05 * np.sign(x)), np.maximum(np.abs(d) - 0.05, 0))
        assert v.max() <= 1e-6 * max(1.0, np.abs(A.T @ b).max())
        xb = np.zeros(A.shape[1])
        sse = None
        for r in bounded:
            if r["source"] == s:
                xb[r["feature_idx"]] = r["coef"]
                sse = r["sse"]
        assert np.all(xb >= 0.5)
        g = A.T @ (A @ xb - b)
        held = xb == 0.5
        scale = max(1.0, np.abs(A.T @ b).max())
        assert np.all(g[held] >= -1e-6 * scale) and np.all(np.abs(g[~held]) <= 1e-6 * scale)
        assert sse == np.float64(np.sum((A @ xb - b) ** 2)) or abs(sse - np.sum((A @ xb - b) ** 2)) <= 1e-7 * sse


def test_line_terminators_and_overflow_are_never_numbers(spark):
    from blockfit.sources.csv_lines import classify_lines

    good = ["1,2,3", " 4 ,5,6\r", "7,8,9,", "1e300,2,3"]
    bad = ["1\r,2,3", "1,2 ,3", "1,2,3\u0085", "1,2,3 ", "1\n,2,3", "1,2,3\n", "1e999,2,3", "1,-1e999,3"]
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(good + bad)], "line_id long, source string, line_no long, text string")
    got = {r["line_id"]: (r["good"], r["reason"]) for r in classify_lines(lines).collect()}
    assert [got[i] for i in range(len(good))] == [(True, None)] * len(good)
    assert [got[len(good) + i] for i in range(len(bad))] == [(False, "non_numeric")] * len(bad)
