"""Jobs over raw CSV lines: parsing, quarantine, export and per-file fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.jobs.common import labeled_rows, write_and_read
from blockfit.operators.stats import gram_statistics
from blockfit.plans.grouped import solve_groups
from blockfit.session import new_output_dir
from blockfit.sources import csv_lines
from blockfit.sources.tables import read_table

# Per-file lasso weight, and the lower bound of the per-file bounded fit.
CSV_LASSO_LAMBDA = 0.05
CSV_BOUND = 0.5


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "matrix_text")


def labeled_csv(spark, data_dir) -> DataFrame:
    return csv_lines.read_labeled(csv_lines.labeled_csv_lines(_lines(spark, data_dir)))


def read_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse labeled CSV lines, write good rows as a table and rejected lines as a quarantine."""
    lines = csv_lines.labeled_csv_lines(_lines(spark, data_dir))
    out = new_output_dir(spark, "read_labeled_csv")
    classified = csv_lines.classify_lines(lines, min_fields=1).persist()
    classified.where(~F.col("good")).select("line_id", "source", "line_no", "text", "reason").write.parquet(
        f"{out}/quarantine")
    csv_lines.labeled_from_classified(classified).write.parquet(f"{out}/rows")
    classified.unpersist()
    return spark.read.parquet(f"{out}/rows")


def read_matrix_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV file, labeled or not, into one feature array per good line."""
    return csv_lines.read_matrix(csv_lines.csv_lines(_lines(spark, data_dir)))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV line the readers reject, with the reason."""
    return csv_lines.quarantine(csv_lines.csv_lines(_lines(spark, data_dir)))


def write_matrix_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean labeled design rows as headerless CSV text that reads back exactly."""
    rows = labeled_rows(spark, data_dir).select("row_id", csv_lines.to_csv_text().alias("text")).persist()
    out = new_output_dir(spark, "write_matrix_csv")
    rows.select("text").write.text(f"{out}/csv")
    result = write_and_read(spark, rows, "write_matrix_csv", "lines")
    rows.unpersist()
    return result


def _file_stats(spark, data_dir) -> DataFrame:
    return gram_statistics(labeled_csv(spark, data_dir), ["source"], width=None)


def csv_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lasso (lambda 0.05) per labeled CSV file; writes the coefficient table."""
    coef = solve_groups(_file_stats(spark, data_dir), ["source"], lambda r: (CSV_LASSO_LAMBDA, 0.0, None))
    return write_and_read(spark, coef, "csv_lasso_fit", "coefficients")


def csv_bounded_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with coefficients >= 0.5 per labeled CSV file, with the squared error at the fit."""
    coef = solve_groups(_file_stats(spark, data_dir), ["source"], lambda r: (0.0, 0.0, CSV_BOUND), with_sse=True)
    return write_and_read(spark, coef, "csv_bounded_fit", "coefficients")


_CLEANED = r"""
(SELECT line_id, source, line_no, text,
        regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t
 FROM matrix_text WHERE starts_with(source, '{prefix}'))
"""

_PARSED = r"""
(SELECT *, t = '' AS blank,
        list_transform(string_split(regexp_replace(t, ',$', ''), ','),
                       lambda f: regexp_replace(f, '^[ \t]+|[ \t]+$', '', 'g')) AS fields
 FROM {cleaned})
"""


def _csv_sql(prefix: str, min_fields: int, select: str, where: str) -> str:
    cleaned = _CLEANED.format(prefix=prefix)
    parsed = _PARSED.format(cleaned=cleaned)
    return f"""
WITH p AS (SELECT *, len(fields) AS n_fields,
                  NOT blank AND list_bool_and(list_transform(fields,
                      lambda f: regexp_full_match(f, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numeric
           FROM {parsed}),
c AS (SELECT source, n_fields, count(*) AS c FROM p WHERE numeric GROUP BY ALL),
w AS (SELECT source, arg_max(n_fields, (c, n_fields)) AS width FROM c GROUP BY source),
g AS (SELECT p.*, coalesce(numeric AND n_fields = width AND n_fields >= {min_fields}, false) AS good
      FROM p LEFT JOIN w USING (source))
SELECT {select} FROM g WHERE {where}
"""


READ_LABELED_CSV_SQL = _csv_sql(
    "csv/labeled/", 2,
    "source, line_no, list_transform(fields[1:-2], lambda f: f::DOUBLE) AS features, fields[-1]::DOUBLE AS label",
    "good",
)

READ_MATRIX_CSV_SQL = _csv_sql(
    "csv/", 1, "source, line_no, list_transform(fields, lambda f: f::DOUBLE) AS features", "good"
)

CSV_LINE_QUARANTINE_SQL = _csv_sql(
    "csv/", 1,
    "line_id, source, line_no, text, CASE WHEN blank THEN 'blank' WHEN NOT numeric THEN 'non_numeric' "
    "ELSE 'wrong_width' END AS reason",
    "NOT good",
)
