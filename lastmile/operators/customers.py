"""Customers as registered, and the deliveries and sales that belong to them.

Deliveries carry only a name. It belongs to the registered customer whose name
is equal but for case and outer spaces; where several share it, to the one with
the smallest id; otherwise to the unknown customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import schemas as S
from lastmile.operators.dimensions import UNKNOWN_KEY
from lastmile.operators.keys import assign_keys
from lastmile.operators.kpis import KPI_WIDE_SQL


def name_key(name: Column) -> Column:
    return F.lower(F.trim(name))


def name_owners(register: DataFrame) -> DataFrame:
    """``(name_key, owner)``: the customer that a name belongs to, with its type and segment."""
    return (register.groupBy(name_key(F.col("customer_name")).alias("name_key"))
            .agg(F.min(F.struct("customer_id", "customer_type", "segment")).alias("owner")))


def customer_dimension(register: DataFrame, extract: DataFrame) -> DataFrame:
    """Every registered customer and the unknown one, with main city, first delivery and delivery count.

    Deliveries are counted by name and city before they meet the register, so
    a customer with a large share of them is one row for each city by then.
    """
    counted = (extract.groupBy(name_key(F.col("customer_name")).alias("name_key"), "destination_city")
               .agg(F.count(F.lit(1)).alias("n"), F.min("delivered_datetime").alias("first")))
    by_city = (counted.join(name_owners(register), "name_key", "left")
               .groupBy(F.coalesce("owner.customer_id", F.lit(UNKNOWN_KEY)).alias("customer_id"), "destination_city")
               .agg(F.sum("n").alias("n"), F.min("first").alias("first")))
    busiest = F.min(F.when(F.col("destination_city").isNotNull(), F.struct(-F.col("n"), F.col("destination_city").alias("city"))))
    totals = by_city.groupBy("customer_id").agg(
        F.sum("n").alias("total_deliveries"), F.to_date(F.min("first")).alias("first_delivery_date"),
        busiest["city"].alias("city"))
    keyed = assign_keys(register.select("customer_id", "customer_name", "customer_type",
                                        F.col("segment").alias("customer_category")), ["customer_id"], "customer_key")
    unknown = register.sparkSession.range(1).select(
        F.lit(UNKNOWN_KEY).alias("customer_key"), F.lit(UNKNOWN_KEY).alias("customer_id"))
    members = keyed.unionByName(unknown, allowMissingColumns=True).join(totals, "customer_id", "left")
    members = members.withColumn("total_deliveries", F.coalesce("total_deliveries", F.lit(0)))
    return members.select(*[F.col(f.name).cast(f.dataType) for f in S.DIM_CUSTOMER.fields])


def segment_sales_monthly(facts: DataFrame, dim_customer: DataFrame, register: DataFrame) -> DataFrame:
    """Customers, deliveries, revenue and punctuality by month, customer type and segment.

    Facts of unknown, untyped and government customers are left out.
    """
    day = F.col("date_key")
    month = F.when(day > 0, F.make_date((day / 10000).cast("int"), (day / 100).cast("int") % 100, F.lit(1)))
    by_name = facts.groupBy("customer_key", month.alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("revenue_per_delivery").alias("revenue"),
        F.count_if("is_on_time").alias("on_time"))
    by_customer = (by_name.join(dim_customer.select("customer_key", name_key(F.col("customer_name")).alias("name_key")),
                                "customer_key")
                   .join(name_owners(register), "name_key").where("owner.customer_type <> 'Gobierno'")
                   .groupBy("month", "owner").agg(*[F.sum(c).alias(c) for c in ("deliveries", "revenue", "on_time")]))
    return (by_customer.groupBy("month", "owner.customer_type", "owner.segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("deliveries").alias("deliveries"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 (F.sum("on_time") / F.sum("deliveries")).alias("on_time_share")))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
# Customer keys may come in any order, so it leaves them out.
_OWNERS_SQL = """,
owners AS (SELECT lower(trim(customer_name, ' ')) AS name_key, min(customer_id) AS customer_id FROM customers GROUP BY 1)
"""

CUSTOMER_DIMENSION_SQL = "WITH " + KPI_WIDE_SQL + _OWNERS_SQL + """,
x AS (
  SELECT coalesce(o.customer_id, -1) AS customer_id, e.destination_city, e.delivered_datetime
  FROM e LEFT JOIN owners o ON o.name_key = lower(trim(e.customer_name, ' '))
),
city AS (
  SELECT customer_id, destination_city FROM x GROUP BY customer_id, destination_city
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, destination_city) = 1
),
total AS (SELECT customer_id, CAST(min(delivered_datetime) AS DATE) AS first_day, count(*) AS n FROM x GROUP BY 1),
members AS (
  SELECT customer_id, customer_name, customer_type, segment FROM customers
  UNION ALL SELECT -1, NULL, NULL, NULL
)
SELECT CAST(NULL AS BIGINT) AS customer_key, m.customer_id, m.customer_name, m.customer_type,
       city.destination_city AS city, t.first_day AS first_delivery_date,
       CAST(coalesce(t.n, 0) AS INTEGER) AS total_deliveries, m.segment AS customer_category
FROM members m LEFT JOIN total t USING (customer_id) LEFT JOIN city USING (customer_id)
"""

SEGMENT_SALES_MONTHLY_SQL = "WITH " + KPI_WIDE_SQL + _OWNERS_SQL + """
SELECT CAST(date_trunc('month', k.scheduled_datetime) AS DATE) AS month, c.customer_type, c.segment,
       count(DISTINCT c.customer_id) AS customers, count(*) AS deliveries,
       CAST(sum(CAST(k.revenue_per_delivery AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE k.is_on_time) / count(*) AS on_time_share
FROM kept k JOIN owners o ON o.name_key = lower(trim(k.customer_name, ' ')) JOIN customers c USING (customer_id)
WHERE c.customer_type <> 'Gobierno'
GROUP BY ALL
"""
