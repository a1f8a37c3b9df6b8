"""Fits over orders and their line items.

The charge fit asks which line-item attributes explain the amount charged.
Features are the extended price, discount, tax and quantity rescaled to
comparable units; the label is the charge ``price * (1 - discount) * (1 + tax)``.
A lasso with ``lambda = 0.001 * rows`` keeps the attributes that matter and
sets the others exactly to zero.  The price fit estimates what one unit of each
brand costs from order totals alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfit.functions.penalties import L1, LowerBound
from blockfit.functions.vectors import is_finite
from blockfit.jobs.common import write_and_read
from blockfit.operators.stats import gram_statistics
from blockfit.plans.exact import solve_penalty
from blockfit.plans.fits import block_statistics, collect_total
from blockfit.sources.tables import read_table

# Feature names in order, and the lasso weight per row.
CHARGE_FEATURES = ["price", "discount", "tax", "quantity"]
CHARGE_LAMBDA_PER_ROW = 0.001
# Rows are blocked by order key modulo this count.
CHARGE_BLOCKS = 8


def charge_rows(lineitem: DataFrame) -> DataFrame:
    """Scaled features and the charge label for every line item with finite inputs."""
    q, p, d, t = (F.col(c) for c in ("l_quantity", "l_extendedprice", "l_discount", "l_tax"))
    ok = is_finite(q) & is_finite(p) & is_finite(d) & is_finite(t)
    return lineitem.where(ok).select(
        F.pmod(F.col("l_orderkey"), F.lit(CHARGE_BLOCKS)).alias("block_id"),
        F.array(p / 1e5, d * 10.0, t * 10.0, q / 50.0).alias("features"),
        (p * (1 - d) * (1 + t) / 1e5).alias("label"),
    )


def lineitem_charge_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso coefficients of the charge on price, discount, tax and quantity."""
    rows = charge_rows(read_table(spark, data_dir, "lineitem"))
    stats = block_statistics(rows, "block_id", len(CHARGE_FEATURES))
    m, G, c, _ = collect_total(stats, len(CHARGE_FEATURES))
    coef = solve_penalty(G, c, L1(CHARGE_LAMBDA_PER_ROW * m))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("coef", T.DoubleType())])
    return spark.createDataFrame([(n, float(v)) for n, v in zip(CHARGE_FEATURES, coef)], schema)


def brand_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of one unit per brand: non-negative least squares of order totals on the quantities ordered.

    Lines without a finite quantity, a known order with a finite total or a
    part with a brand are left out.
    """
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", F.col("o_totalprice").cast("double").alias("total"))
    parts = read_table(spark, data_dir, "part").where("p_brand IS NOT NULL").select("p_partkey", "p_brand")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", F.col("l_quantity").cast("double").alias("quantity"))
    lines = lines.where(is_finite(F.col("quantity"))).join(parts, F.col("l_partkey") == F.col("p_partkey"))
    ordered = lines.groupBy("l_orderkey", "p_brand").agg(F.sum("quantity").alias("quantity"))
    ordered = ordered.join(orders.where(is_finite(F.col("total"))), F.col("l_orderkey") == F.col("o_orderkey"))
    ordered = write_and_read(spark, ordered.drop("o_orderkey"), "brand_unit_prices", "quantities")
    # one row per column of the model
    brands = ordered.groupBy("p_brand").agg(F.count(F.lit(1)).alias("n_orders")).orderBy("p_brand").collect()
    bought = F.map_from_entries(F.collect_list(F.struct("p_brand", "quantity")))
    names = F.lit([r["p_brand"] for r in brands]).cast("array<string>")
    rows = ordered.groupBy("l_orderkey").agg(F.first("total").alias("label"), bought.alias("bought")).select(
        F.lit(0).alias("all"), "label", F.transform(names, lambda b: F.coalesce(F.try_element_at("bought", b), F.lit(0.0))).alias("features"))
    _, G, c, _ = collect_total(gram_statistics(rows, ["all"]), None)
    prices = solve_penalty(G, c, LowerBound(0.0))
    table = spark.createDataFrame([(r["p_brand"], float(v), r["n_orders"]) for r, v in zip(brands, prices)],
                                  "p_brand string, unit_price double, n_orders bigint")
    return write_and_read(spark, table, "brand_unit_prices", "prices")
