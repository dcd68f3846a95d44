"""Dashboard documents: the JSON the shop's status page reads, run summaries, and stock to come.

The documents are single values by nature (one JSON text), built from aggregates: the monthly
report has one element per month, the metadata document one per queued row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.functions.distributed import dense_index, exclusive_prefix_sums
from merchflow.operators import allocation, promotion, reports
from merchflow.operators.cleansing import select_queue
from merchflow.sources.tables import ShopTables

JSON_OPTIONS = {"ignoreNullFields": "false"}

QUEUE_FIELDS = (
    "id", "customer_name", "insta_handle", "paypal_reference", "variant_id", "quantity", "unit_price", "error_note",
)


def monthly_paid_json(t: ShopTables) -> DataFrame:
    """One row, ``doc``: the paid monthly report as a JSON array in month order ('[]' if empty)."""
    months = reports.monthly_revenue_paid(t)
    element = F.struct(
        F.col("month").alias("sort_key"),
        F.struct(F.col("month_label").alias("month"), "revenue", "cost", "profit").alias("o"),
    )
    ordered = months.agg(F.sort_array(F.collect_list(element)).alias("a"))
    return ordered.select(F.to_json(F.transform("a", lambda x: x["o"]), JSON_OPTIONS).alias("doc"))


def metadata_json(t: ShopTables, rows_per_piece: int = 4096) -> DataFrame:
    """One row, ``doc``: {counts: {...}, queue: [...]} with the queue by reference then id.

    The queued rows become text where they are read, and pieces of text in order. The task that makes the
    whole document only puts the pieces together, so it needs a few times the document's size.
    """
    counts = F.struct(
        F.col("pending").alias("order_entry_pending"),
        F.col("failed").alias("order_entry_failed"),
        F.col("customers").alias("customers"),
        F.col("orders").alias("orders"),
        F.col("items").alias("order_items"),
    )
    head = F.concat(F.lit('{"counts":'), F.to_json(counts, JSON_OPTIONS), F.lit(',"queue":['))
    queue = select_queue(t.order_entry).select(*QUEUE_FIELDS)
    placed = dense_index(queue, ["paypal_reference", "id", F.struct(*QUEUE_FIELDS)], "place", start=0)
    comma = F.when(F.col("place") == 0, "").otherwise(",")
    rows = placed.select("place", F.concat(comma, F.to_json(F.struct(*QUEUE_FIELDS), JSON_OPTIONS)).alias("text"))
    pieces = rows.groupBy(F.floor(F.col("place") / rows_per_piece).alias("piece")).agg(
        F.expr("listagg(text) within group (order by place)").alias("text")
    )
    ends = reports.dashboard_counts(t).select(F.lit(-1).cast("bigint").alias("piece"), head.alias("text")).unionByName(
        t.order_entry.sparkSession.range(1).select(F.lit(2**62).alias("piece"), F.lit("]}").alias("text"))
    )
    return pieces.unionByName(ends).agg(F.expr("listagg(text) within group (order by piece)").alias("doc"))


def capped_summary(cap: int) -> str:
    return f"Storage cap reached ({cap} orders). Reset to seed state first."


def run_summary(t: ShopTables, limit: int | None = None, cap: int | None = None) -> DataFrame:
    """Summary of one stored-function promotion run (``sql`` profile, limit ``limit``).

    With a cap, a shop already holding ``cap`` orders runs nothing; the guard is checked once
    before the run, so a run it allows may overshoot the cap.
    """
    spark = t.shop_orders.sparkSession
    if cap is not None and t.shop_orders.count() >= cap:
        return spark.createDataFrame(
            [(0, 0, [], capped_summary(cap))],
            "processed int, failed int, errors array<struct<ref:string,error:string>>, message string",
        )
    run = promotion.promote_entries(t, "sql", limit)
    return promotion.run_summary(run)


def limited_runs(t: ShopTables, per_run: int) -> DataFrame:
    """Each queued reference's outcome, and whether runs of ``per_run`` references ever reach it.

    A failed reference stays queued and takes its place in every later run, so ``per_run`` of them
    block all references that follow.
    """
    orders = promotion.promote_entries(t, "sql").orders.select(
        "orank", "group_ref", "accepted", "message", F.lit(0).alias("queue")
    )
    failures = {"failed_before": F.when(F.col("accepted"), 0).otherwise(1)}
    counted = exclusive_prefix_sums(orders, ["queue"], "orank", failures, allocation.DEFAULT_CHUNK)
    return counted.select(
        F.col("group_ref").alias("paypal_reference"),
        F.col("accepted").alias("processed"),
        F.col("message").alias("error"),
        "failed_before",
        (F.col("failed_before") < per_run).alias("reached"),
    )


def restock_needs(t: ShopTables) -> DataFrame:
    """Variants that the queue wants more of than there are, with the units and money missing.

    Only orders that stock alone can stop count. With the missing units added, all of them fit.
    """
    run = promotion.promote_entries(t, "script")
    orders = run.orders.filter("eligible").select("orank", "accepted")
    per_order = run.line_facts.join(orders, "orank").groupBy("variant_key", "orank", "accepted").agg(
        F.sum("quantity").alias("units")
    )
    demand = per_order.groupBy(F.col("variant_key").alias("id")).agg(
        F.sum("units").alias("demand"), F.count_if(~F.col("accepted")).alias("orders_waiting")
    )
    restocked = t.restock_log.groupBy(F.col("variant_id").alias("id")).agg(F.max("restocked_at").alias("last_restocked"))
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "procurement_price")
    missing = F.col("demand") - F.col("current_stock")
    return (
        t.product_variants.join(demand, "id")
        .filter(missing > 0)
        .join(products, "product_id", "left")
        .join(restocked, "id", "left")
        .select(
            "id",
            "variant_id",
            "product_name",
            "current_stock",
            "demand",
            missing.alias("units_missing"),
            "orders_waiting",
            (missing * F.col("procurement_price")).cast("decimal(38,2)").alias("restock_cost"),
            "last_restocked",
        )
    )


def stock_after_promotion(t: ShopTables, profile: str = "script") -> DataFrame:
    """Stock per variant before and after promoting the queue under a profile's rules, with the band after."""
    run = promotion.promote_entries(t, profile)
    after = run.stock.select("id", F.col("current_stock").alias("stock_after"))
    names = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    rows = t.product_variants.join(after, "id").join(names, "product_id", "left")
    return rows.select(
        "id",
        "variant_id",
        "product_name",
        F.col("current_stock").alias("stock_before"),
        "stock_after",
        (F.col("current_stock") - F.col("stock_after")).cast("int").alias("units_sold"),
        reports.stock_band(F.col("stock_after")).alias("band_after"),
    )
