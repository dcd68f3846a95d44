"""Moving from the spreadsheet to the tables: sales handled there become orders, open rows join the queue."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.functions.distributed import dense_index, materialize
from merchflow.operators.promotion import catalog_codes, existing_references, unknown_variant_message
from merchflow.operators.sheet_cleaning import sheet_row_rules
from merchflow.sources import sheet
from merchflow.sources.tables import ShopTables


@dataclasses.dataclass(frozen=True)
class Migration:
    """What a migration adds to the tables, and the outcome of every sheet row."""

    outcomes: DataFrame  # position, outcome, error, order_number, insta_handle
    customers: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    order_entry: DataFrame


def _judged(sheet_rows: DataFrame, t: ShopTables) -> DataFrame:
    """Every sheet row with its cleaned cells, its variant and its error."""
    parsed = materialize(sheet.parse_sheet_rows(sheet_rows.dropDuplicates(["position"])))
    rows = sheet_row_rules(parsed).withColumn("done", sheet.processed_flag())
    rows = rows.join(catalog_codes(t.product_variants), F.col("c_variant_code") == F.col("code"), "left")
    error = (
        F.when(~F.col("parsed"), F.lit("unparsable payload"))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("done") & F.col("variant_key").isNull(), unknown_variant_message(F.col("c_variant_code")))
    )
    cells = [F.col(c) for c in rows.columns if c.startswith("c_")]
    return materialize(rows.select("position", "exported_at", "done", "variant_key", *cells, error.alias("error")))


def migrate_sheet(sheet_rows: DataFrame, t: ShopTables) -> Migration:
    """Take over all rows of the sheet. Stock stays as it is: what the sheet sold has left it already."""
    rows = _judged(sheet_rows, t)
    good = rows.where("error is null")

    header = F.min_by(F.struct("c_insta_handle", "c_customer_name", "c_order_date", "c_status"), "position")
    orders = good.where("done").groupBy(F.col("c_paypal_reference").alias("group_ref")).agg(header.alias("h"))
    new = orders.join(existing_references(t.shop_orders), "group_ref", "left_anti")
    last_number = t.shop_orders.select(F.coalesce(F.max("order_id"), F.lit(1000))).scalar()
    last_order = t.shop_orders.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = materialize(dense_index(new, ["group_ref"], "step").select("*", (last_number + F.col("step")).alias("order_number")))

    known = t.customers.groupBy(F.col("insta_handle").alias("handle")).agg(F.min("id").alias("customer_id"))
    unseen = (
        numbered.select(F.col("h.c_insta_handle").alias("handle"), F.col("h.c_customer_name").alias("customer_name"), "step")
        .join(known, "handle", "left_anti")
        .groupBy("handle")
        .agg(F.min_by(F.struct("customer_name"), "step").alias("first"), F.min("step").alias("step"))
    )
    last_customer = t.customers.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    customers = materialize(
        dense_index(unseen, ["step"], "id", start=last_customer + 1).select(
            "id", F.col("first.customer_name").alias("customer_name"), F.col("handle").alias("insta_handle")
        )
    )
    everyone = known.unionByName(customers.select(F.col("insta_handle").alias("handle"), F.col("id").alias("customer_id")))
    shop_orders = numbered.join(everyone, F.col("h.c_insta_handle") == F.col("handle")).select(
        (last_order + F.col("step")).alias("id"),
        F.col("order_number").alias("order_id"),
        "customer_id",
        F.col("h.c_order_date").alias("order_date"),
        F.col("h.c_status").alias("status"),
        F.col("group_ref").alias("paypal_reference"),
    )

    placed = good.join(numbered.select(F.col("group_ref").alias("c_paypal_reference"), "order_number", "step"), "c_paypal_reference", "left")
    placed = materialize(placed.withColumn("order_number", F.when(F.col("done"), F.col("order_number"))))
    last_item = t.order_items.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    order_items = dense_index(placed.where("order_number is not null"), ["position"], "id", start=last_item + 1).select(
        "id", (last_order + F.col("step")).alias("order_id"), F.col("variant_key").alias("variant_id"),
        F.col("c_quantity").alias("quantity"), F.col("c_unit_price").alias("unit_price"),
    )
    last_entry = t.order_entry.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    order_entry = dense_index(good.where("not done"), ["position"], "id", start=last_entry + 1).select(
        "id", F.col("c_customer_name").alias("customer_name"), F.col("c_insta_handle").alias("insta_handle"),
        F.col("c_order_date").alias("order_date"), F.col("c_paypal_reference").alias("paypal_reference"),
        F.col("c_variant_code").alias("variant_id"), F.col("c_quantity").alias("quantity"), F.col("c_unit_price").alias("unit_price"),
        F.col("c_status").alias("status"), F.lit(False).alias("processed"), F.lit(None).cast("string").alias("error_note"),
        F.col("exported_at").alias("created_at"),
    )

    outcome = F.when(~F.col("done"), "queued").when(F.col("order_number").isNotNull(), "order").otherwise("known")
    bad = rows.where("error is not null").select(
        "position", F.lit("quarantined").alias("outcome"), "error",
        F.lit(None).cast("bigint").alias("order_number"), F.lit(None).cast("string").alias("insta_handle"),
    )
    fine = placed.select(
        "position", outcome.alias("outcome"), F.lit(None).cast("string").alias("error"), "order_number", F.col("c_insta_handle").alias("insta_handle")
    )
    return Migration(fine.unionByName(bad), customers, shop_orders, order_items, order_entry)
