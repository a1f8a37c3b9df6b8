"""Forecasts of what customers will spend, from what they bought by brand and month."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.functions.penalties import L1
from blockfit.functions.vectors import is_finite
from blockfit.jobs.common import write_and_read
from blockfit.operators.stats import gram_statistics
from blockfit.plans.exact import solve_penalty
from blockfit.plans.fits import collect_total
from blockfit.sources.tables import read_table

# First month after the purchases that the model is trained on, and that it forecasts from, as (year, month).
TRAINED_AT, FORECAST_AT = (2001, 1), (2001, 7)
# Months of purchases that a forecast sees, and months that it covers.
SEEN, AHEAD = 12, 6
# Lasso weight as a share of the one that leaves no brand and month in the model.
WEIGHT_SHARE = 0.1


def month_number(year: int | Column, month: int | Column) -> int | Column:
    return year * 12 + month


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per known customer, brand and month (see :func:`month_number`) over all months that a fit or forecast needs."""
    when = F.col("o_orderdate")
    month = month_number(F.year(when), F.month(when)).alias("month")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", month)
    orders = orders.where(F.col("month").between(month_number(*TRAINED_AT) - SEEN, max(month_number(*FORECAST_AT), month_number(*TRAINED_AT) + AHEAD) - 1))
    parts = read_table(spark, data_dir, "part").where("p_brand IS NOT NULL").select("p_partkey", "p_brand")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", F.col("l_extendedprice").cast("double").alias("price"))
    lines = lines.where(is_finite(F.col("price"))).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    lines = lines.join(parts, F.col("l_partkey") == F.col("p_partkey"))
    spend = lines.groupBy(F.col("o_custkey").alias("c_custkey"), "p_brand", "month").agg(F.sum("price").alias("spend"))
    return spend.join(read_table(spark, data_dir, "customer").select("c_custkey"), "c_custkey", "left_semi")


def before(spend: DataFrame, at: tuple[int, int]) -> DataFrame:
    """The purchases that a forecast from ``at`` sees, with how many months before it they were made."""
    ago = F.lit(month_number(*at)) - F.col("month")
    return spend.withColumn("months_before", ago).where(F.col("months_before").between(1, SEEN))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's expected spend in the next six months, by a lasso on their last twelve by brand and month.

    The non-zero coefficients are written.  Customers without purchases count in
    the fit and get its intercept as their forecast.
    """
    customers = read_table(spark, data_dir, "customer").select("c_custkey")
    spend = write_and_read(spark, monthly_spend(spark, data_dir), "customer_spend_forecast", "spend")
    past = before(spend, TRAINED_AT)
    # one row per column of the model
    columns = [tuple(r) for r in past.select("p_brand", "months_before").distinct().orderBy("p_brand", "months_before").collect()]
    trained = month_number(*TRAINED_AT)
    later = spend.where(F.col("month").between(trained, trained + AHEAD - 1)).groupBy("c_custkey").agg(F.sum("spend").alias("label"))
    bought = F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "months_before", "p_brand"), "spend")))
    seen = past.groupBy("c_custkey").agg(bought.alias("bought")).join(later, "c_custkey", "full")
    places = F.lit([f"{k} {brand}" for brand, k in columns]).cast("array<string>")
    features = F.transform(places, lambda c: F.coalesce(F.try_element_at("bought", c), F.lit(0.0)))
    rows = seen.select(
        F.lit(0).alias("all"), F.concat(features, F.array(F.lit(1.0))).alias("features"), F.coalesce("label", F.lit(0.0)).alias("label"))
    _, G, c, _ = collect_total(gram_statistics(rows, ["all"]), None)
    n, coef, intercept = customers.count(), np.zeros(len(columns)), 0.0
    if n and len(c):
        # customers without purchases add nothing to the sums but count in the means
        sums, total = G[-1, :-1], c[-1]
        G, c = G[:-1, :-1] - np.outer(sums, sums) / n, c[:-1] - sums * total / n
        coef = solve_penalty(G, c, L1(WEIGHT_SHARE * float(np.abs(c).max(initial=0.0))))
        intercept = float(total - sums @ coef) / n
    table = [(brand, k, float(v)) for (brand, k), v in zip(columns, coef) if v]
    model = write_and_read(spark, spark.createDataFrame(table, "p_brand string, months_before int, coef double"),
                           "customer_spend_forecast", "coefficients")
    known = before(spend, FORECAST_AT).join(model, ["p_brand", "months_before"])
    known = known.groupBy("c_custkey").agg(F.sum(F.col("spend") * F.col("coef")).alias("known"))
    return customers.join(known, "c_custkey", "left").select("c_custkey", (F.coalesce("known", F.lit(0.0)) + intercept).alias("forecast"))
