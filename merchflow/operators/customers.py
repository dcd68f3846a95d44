"""Merging customers that are one person: their handles normalize to the same identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.functions import text
from merchflow.sources.tables import ShopTables


def merge_customers(t: ShopTables) -> DataFrame:
    """Each customer with the one that stays for its identity, and how many of its orders move.

    The smallest id stays. A customer whose handle can't be an identity merges with nobody.
    """
    handle, error = text.handle_rule(F.col("insta_handle"))
    known = t.customers.select("id", "insta_handle", F.when(error.isNull(), handle).alias("identity"))
    stays = known.filter(F.col("identity").isNotNull()).groupBy("identity").agg(F.min("id").alias("kept_id"))
    orders = t.shop_orders.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("orders"))
    rows = known.join(stays, "identity", "left").join(orders, "id", "left")
    kept = F.coalesce("kept_id", "id")
    return rows.select(
        "id",
        kept.alias("kept_id"),
        F.coalesce("identity", "insta_handle").alias("insta_handle"),
        F.when(kept != F.col("id"), F.coalesce("orders", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("orders_moved"),
    )


def tables_after(t: ShopTables, merged: DataFrame) -> ShopTables:
    """Customers without those merged away, and orders with the customers that stay."""
    stays = merged.filter("id = kept_id").select("id", F.col("insta_handle").alias("_identity"))
    customers = t.customers.join(stays, "id").withColumn("insta_handle", F.col("_identity")).select(*t.customers.columns)
    moved = merged.filter("id != kept_id").select(F.col("id").alias("customer_id"), "kept_id")
    orders = t.shop_orders.join(moved, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    return t.replace(customers=customers, shop_orders=orders.select(*t.shop_orders.columns))
