"""Reports over time: whether buyers come back, and how stock got where it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchflow.operators.customers import merge_customers
from merchflow.operators.reports import MONEY_SUM, sales_lines
from merchflow.sources.tables import ShopTables


def returning_customers(t: ShopTables) -> DataFrame:
    """Buyers and sales of each month by the month in which the buyers first bought.

    Picked-up orders count. Customers with one identity are one buyer; an order whose customer is
    missing has a buyer of its own number.
    """
    identities = merge_customers(t).select(F.col("id").alias("customer_id"), "kept_id")
    orders = (
        sales_lines(t, order_columns=("id", "customer_id"))
        .groupBy("id", "customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
        .join(identities, "customer_id", "left")
        .withColumn("buyer", F.coalesce("kept_id", "customer_id"))
    )
    monthly = orders.groupBy("buyer", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")
    )
    first = F.min("month").over(Window.partitionBy("buyer"))  # a buyer has a row a month at most
    return (
        monthly.select("*", first.alias("first_month"))
        .groupBy("first_month", "month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("profit").cast(MONEY_SUM).alias("profit"),
        )
    )


def stock_history(t: ShopTables) -> DataFrame:
    """Each variant's stock at the end of every day on which it was sold or restocked.

    Counted back from the current stock, which holds after the last movement. A negative stock shows
    that the restock log misses something.
    """
    days = t.shop_orders.select(F.col("id").alias("order_id"), F.col("order_date").alias("day"))
    sold = t.order_items.join(days, "order_id").select(
        F.col("variant_id").alias("id"), "day", F.col("quantity").cast("bigint").alias("sold"), F.lit(0).cast("bigint").alias("restocked")
    )
    restocked = t.restock_log.select(
        F.col("variant_id").alias("id"), F.col("restocked_at").alias("day"), F.lit(0).cast("bigint"), F.col("quantity_added").cast("bigint")
    )
    daily = sold.union(restocked).groupBy("id", "day").agg(
        F.sum("sold").alias("units_sold"), F.sum("restocked").alias("units_restocked")
    )
    later = Window.partitionBy("id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)  # a row a day at most
    since = F.coalesce(F.sum(F.col("units_sold") - F.col("units_restocked")).over(later), F.lit(0))
    variants = t.product_variants.select("id", "variant_id", "current_stock")
    return daily.select("*", since.alias("since")).join(variants, "id").select(
        "id", "day", "variant_id", "units_sold", "units_restocked", (F.col("current_stock") + F.col("since")).alias("stock_end")
    )
