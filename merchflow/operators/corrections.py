"""What is wrong in the staging table, for staff to correct: unknown codes, and lines that don't match stored orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions.text import py_strip
from merchflow.operators.cleansing import select_queue
from merchflow.sources.tables import ShopTables


def _letters_and_numbers(code: Column) -> Column:
    return F.lower(F.regexp_replace(code, r"[^\p{L}\p{N}]", ""))


def _with_one_left_out(key: Column) -> Column:
    """The text itself, and the text without each of its characters in turn."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(key), F.lit(1))),
        lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))),
    )
    return F.array_distinct(F.concat(F.array(key), shorter))


def suggest_codes(t: ShopTables) -> DataFrame:
    """Catalog codes that differ from an unknown queued code by one letter or number at most.

    Two texts are that near only if they are equal once each has lost one character or none, so the
    codes are joined on such forms and the pairs found are measured.
    """
    queued = select_queue(t.order_entry).groupBy(py_strip(F.col("variant_id")).alias("code")).agg(F.count(F.lit(1)).alias("lines"))
    catalog = t.product_variants.select(F.col("variant_id").alias("suggestion")).distinct()
    unknown = queued.join(catalog, F.col("code") == F.col("suggestion"), "left_anti").withColumn("key", _letters_and_numbers(F.col("code")))
    catalog = catalog.withColumn("catalog_key", _letters_and_numbers(F.col("suggestion")))
    longest = catalog.select(F.max(F.length("catalog_key"))).scalar()
    forms = unknown.where(F.length("key") <= longest + 1).select("code", "key", F.explode(_with_one_left_out(F.col("key"))).alias("form"))
    known = catalog.select("suggestion", "catalog_key", F.explode(_with_one_left_out(F.col("catalog_key"))).alias("form"))
    near = (
        forms.join(known, "form")
        .select("code", "suggestion", F.levenshtein("key", "catalog_key").alias("distance"))
        .where("distance <= 1")
        .distinct()
    )
    nearest = near.groupBy("code").agg(F.min("distance").alias("distance"))
    return unknown.select("code", "lines").join(near.join(nearest, ["code", "distance"]), "code", "left").select(
        "code", "suggestion", "distance", "lines"
    )


def reconcile_staging(t: ShopTables) -> DataFrame:
    """Combinations of reference, code, quantity and price with more or fewer processed lines than stored items.

    References that were never staged are left out.
    """
    key = ["paypal_reference", "variant_code", "quantity", "unit_price"]
    none = F.lit(0)
    lines = t.order_entry.select(
        py_strip(F.col("paypal_reference")).alias(key[0]), py_strip(F.col("variant_id")).alias(key[1]), "quantity", "unit_price",
        F.when(F.col("processed"), 1).otherwise(0).alias("processed"), F.when(F.col("processed"), 0).otherwise(1).alias("open"), none.alias("stored"),
    )
    orders = t.shop_orders.select(F.col("id").alias("order_id"), py_strip(F.col("paypal_reference")).alias(key[0]))
    codes = t.product_variants.select(F.col("id").alias("variant_id"), py_strip(F.col("variant_id")).alias(key[1]))
    items = (
        t.order_items.join(orders.join(lines.select(key[0]).distinct(), key[0], "left_semi"), "order_id")
        .join(codes, "variant_id", "left")
        .select(*key, none.alias("processed"), none.alias("open"), F.lit(1).alias("stored"))
    )
    counted = lines.unionByName(items).groupBy(*key).agg(
        F.sum("processed").alias("processed_lines"), F.sum("open").alias("open_lines"), F.sum("stored").alias("stored_items")
    )
    return counted.where("processed_lines != stored_items")
