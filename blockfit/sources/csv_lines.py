"""Headerless numeric CSV, read from a table of raw lines (one row per line).

Line cleaning: drop one leading U+FEFF, then white space (space, tab, CR) at
both ends, then one trailing comma; split on commas and trim spaces and tabs
around each field.  A field is numeric when it is a finite decimal: an optional
sign, digits with at most one point and at least one digit, and an optional
exponent.  ``NaN``, ``Infinity``, hexadecimal and empty fields are not, nor are
numbers too large for a double, such as ``1e999``.

A file's width is the most frequent field count among its all-numeric lines
(ties: the larger).  A good line is all-numeric with its file's width.  Every
other line is rejected with the first reason that applies: ``blank``,
``non_numeric`` or ``wrong_width``.  Parsing is exact: each value is the double
nearest its decimal text.

Everything here is SQL on the executors; the only grouping is a per-file
count of field counts (partially aggregated), joined back by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A finite decimal number: sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _finite_number(field: Column) -> Column:
    return field.rlike(NUMBER_PATTERN) & F.coalesce(F.abs(field.try_cast("double")) < float("inf"), F.lit(False))


def parse_lines(lines: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``blank``, ``fields`` (trimmed strings), ``n_fields`` and ``numeric`` to each line."""
    t = F.regexp_replace(F.col(text), "^\ufeff", "")
    t = F.regexp_replace(t, r"^[ \t\r]+|[ \t\r]+\z", "")
    stripped = F.regexp_replace(t, r",\z", "")
    fields = F.transform(F.split(stripped, ",", -1), lambda f: F.regexp_replace(f, r"^[ \t]+|[ \t]+\z", ""))
    return (
        lines.withColumn("_t", t)
        .withColumn("blank", F.col("_t") == F.lit(""))
        .withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields"))
        .withColumn("numeric", ~F.col("blank") & F.forall("fields", _finite_number))
        .drop("_t")
    )


def file_widths(parsed: DataFrame, source: str = "source") -> DataFrame:
    """Per file: the most frequent field count among all-numeric lines (ties: the larger)."""
    counts = parsed.where("numeric").groupBy(source, "n_fields").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(source).orderBy(F.desc("c"), F.desc("n_fields"))
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        source, F.col("n_fields").alias("width")
    )


def classify_lines(lines: DataFrame, source: str = "source", min_fields: int = 1) -> DataFrame:
    """Each line with ``values`` (doubles, good lines only) and ``reason`` (rejected lines only)."""
    parsed = parse_lines(lines)
    widths = file_widths(parsed, source)
    j = parsed.join(widths, source, "left")
    good = F.col("numeric") & (F.col("n_fields") == F.col("width")) & (F.col("n_fields") >= min_fields)
    reason = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(~F.col("numeric"), F.lit("non_numeric"))
        .when(~good, F.lit("wrong_width"))
    )
    values = F.when(good, F.transform("fields", lambda f: f.try_cast("double")))
    return j.withColumn("good", F.coalesce(good, F.lit(False))).withColumn("reason", reason).withColumn(
        "values", values
    )


def read_matrix(lines: DataFrame) -> DataFrame:
    """Good lines as ``(source, line_no, features)``: every field is a feature."""
    c = classify_lines(lines, min_fields=1)
    return c.where("good").select("source", "line_no", F.col("values").alias("features"))


def read_labeled(lines: DataFrame) -> DataFrame:
    """Good lines as ``(source, line_no, features, label)``: the last field is the label."""
    return labeled_from_classified(classify_lines(lines, min_fields=2))


def labeled_from_classified(c: DataFrame) -> DataFrame:
    """Good lines of at least two fields, split into features and the label."""
    return c.where(F.col("good") & (F.col("n_fields") >= 2)).select(
        "source",
        "line_no",
        F.slice("values", 1, F.size("values") - 1).alias("features"),
        F.element_at("values", -1).alias("label"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every line :func:`read_matrix` rejects, with its text unchanged and the reason."""
    c = classify_lines(lines, min_fields=1)
    return c.where(~F.col("good")).select("line_id", "source", "line_no", "text", "reason")


def to_csv_text(features: str = "features", label: str | None = "label"):
    """A CSV line of the values (label last) that reads back to the same doubles."""
    vals = F.col(features) if label is None else F.concat(F.col(features), F.array(F.col(label)))
    return F.array_join(vals.cast("array<string>"), ",")


def labeled_csv_lines(table: DataFrame, prefix: str = "csv/labeled/") -> DataFrame:
    return table.where(F.col("source").startswith(prefix))


def csv_lines(table: DataFrame, prefix: str = "csv/") -> DataFrame:
    return table.where(F.col("source").startswith(prefix))
