"""Purchase jobs: exact spend per customer, its printed report and ranking, and
revenue per item. Money is summed as decimals, never as binary floats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.numbers import money_text
from countwise.operators.lookup import enrich
from countwise.operators.positions import sorted_position
from countwise.sources.tables import read_table

SPEND_HEADING = "CustomerId:TotalAmountSpent"
SPEND_RULE = "-" * 27


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Exact decimal total of non-null amounts per customer; largest first."""
    out = purchases.groupBy("customer_id").agg(F.sum("amount").alias("total_spent"))
    return out.orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id"))


CUSTOMER_SPEND_SQL = """
SELECT customer_id, sum(amount) AS total_spent FROM purchases GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id
"""


def customer_spend_report(purchases: DataFrame) -> DataFrame:
    """The spend report as numbered lines: heading, a rule of 27 hyphens, then
    ``<customer_id>:<total>`` largest first (NULL totals last, printed ``null``).
    Line numbers come from a distributed sort, not from one task."""
    totals = purchases.groupBy("customer_id").agg(F.sum("amount").alias("total_spent"))
    body = totals.select(
        "customer_id",
        "total_spent",
        F.concat(
            F.col("customer_id").cast("string"),
            F.lit(":"),
            F.coalesce(money_text("total_spent"), F.lit("null")),
        ).alias("line"),
    )
    order = [F.desc_nulls_last("total_spent"), F.asc("customer_id")]
    numbered = sorted_position(body, order, "line_no", start=2).select("line_no", "line")
    spark = purchases.sparkSession
    head = spark.createDataFrame([(0, SPEND_HEADING), (1, SPEND_RULE)], "line_no bigint, line string")
    return head.unionByName(numbered).orderBy("line_no")


CUSTOMER_SPEND_REPORT_SQL = f"""
WITH t AS ({CUSTOMER_SPEND_SQL})
SELECT 0::BIGINT AS line_no, 'CustomerId:TotalAmountSpent' AS line
UNION ALL SELECT 1, repeat('-', 27)
UNION ALL SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) + 1,
       customer_id || ':' || coalesce(printf('%.2f', total_spent), 'null') FROM t
ORDER BY line_no
"""


def customer_spend_rank(purchases: DataFrame) -> DataFrame:
    """Customers with a total: competition rank by total (equal totals share a
    rank) and share of the sum of all totals."""
    totals = purchases.groupBy("customer_id").agg(F.sum("amount").alias("total_spent")).where(
        F.col("total_spent").isNotNull()
    )
    # Rank = 1 + customers with a strictly larger total = 1 + the position of the
    # first customer holding that total in a distributed sort by total.
    placed = sorted_position(totals, [F.desc("total_spent"), F.asc("customer_id")], "_pos")
    first = placed.groupBy("total_spent").agg((F.min("_pos") + 1).cast("int").alias("spend_rank"))
    # The grand total is one number; it travels through the driver as a literal.
    grand = totals.agg(F.sum("total_spent").cast("double").alias("g")).first()["g"]
    share = F.col("total_spent").cast("double") / F.lit(grand) if grand else F.lit(None).cast("double")
    # Many customers may share one total: the lookup splits such heavy keys out.
    out = enrich(placed, first, "total_spent", "inner")
    return out.select("customer_id", "total_spent", "spend_rank", share.alias("share"))


CUSTOMER_SPEND_RANK_SQL = """
WITH t AS (SELECT customer_id, sum(amount) AS total_spent FROM purchases GROUP BY customer_id HAVING sum(amount) IS NOT NULL)
SELECT customer_id, total_spent, CAST(rank() OVER (ORDER BY total_spent DESC) AS INTEGER) AS spend_rank,
       CAST(total_spent AS DOUBLE) / CAST(sum(total_spent) OVER () AS DOUBLE) AS share
FROM t
"""


def item_revenue(purchases: DataFrame) -> DataFrame:
    """Per item: rows, distinct buyers, exact revenue (refunds subtract) and refunds."""
    return purchases.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.sum("amount").alias("revenue"),
        F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("refunds"),
    )


ITEM_REVENUE_SQL = """
SELECT item_id, count(*) AS n, count(DISTINCT customer_id) AS n_customers, sum(amount) AS revenue,
       count(CASE WHEN amount < 0 THEN 1 END) AS refunds
FROM purchases GROUP BY item_id
"""


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(read_table(spark, data_dir, "purchases"))


def customer_spend_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_report(read_table(spark, data_dir, "purchases"))


def customer_spend_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_rank(read_table(spark, data_dir, "purchases"))


def item_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_revenue(read_table(spark, data_dir, "purchases"))
