"""Integrity audits: the declared constraints, checked as jobs over file tables.

Parquet cannot refuse a bad write, so each rule is a query returning its violations. Every
audit reads each table once and reports ``(table_name, rule, row_id, ...)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchflow.functions.distributed import materialize
from merchflow.sources import schemas
from merchflow.sources.tables import ShopTables

# CHECK rules per table: declared text and the condition a row must meet.
CHECKS: dict[str, list[tuple[str, str]]] = {
    "products": [("base_price >= 0", "base_price >= 0"), ("procurement_price >= 0", "procurement_price >= 0")],
    "product_variants": [("current_stock >= 0", "current_stock >= 0")],
    "profit_splits": [
        ("ratio > 0 and ratio <= 1", "ratio > 0 and ratio <= 1"),
        ("effective_to > effective_from", "effective_to > effective_from"),
    ],
    "shop_orders": [("status in enum", "status in ('pending', 'paid', 'picked_up')")],
    "order_items": [("quantity > 0", "quantity > 0"), ("unit_price >= 0", "unit_price >= 0")],
    "restock_log": [("quantity_added > 0", "quantity_added > 0")],
    "order_entry": [("quantity > 0", "quantity > 0"), ("unit_price >= 0", "unit_price >= 0")],
}

# Columns that must be unique besides each table's id.
UNIQUE_COLUMNS = (
    ("stakeholders", "email"),
    ("product_categories", "name"),
    ("customers", "insta_handle"),
    ("product_variants", "variant_id"),
    ("shop_orders", "order_id"),
    ("shop_orders", "paypal_reference"),
)

# Declared foreign keys: child table, column, parent table (parent key is always id).
FOREIGN_KEYS = (
    ("products", "category_id", "product_categories"),
    ("product_variants", "product_id", "products"),
    ("profit_splits", "stakeholder_id", "stakeholders"),
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "variant_id", "product_variants"),
    ("restock_log", "variant_id", "product_variants"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_values(t: ShopTables) -> DataFrame:
    """Rows breaking NOT NULL, the status enum or a CHECK rule (a NULL passes a CHECK)."""
    frames = []
    for name, df in t.as_dict().items():
        rules = [F.when(F.col(c).isNull(), F.lit(f"not null: {c}")) for c in schemas.NOT_NULL[name]]
        rules += [F.when(~F.expr(cond), F.lit(text)) for text, cond in CHECKS.get(name, [])]
        broken = df.select(
            F.col("id").alias("row_id"), F.explode(F.array_compact(F.array(*rules))).alias("rule")
        )
        frames.append(broken.select(F.lit(name).alias("table_name"), "rule", "row_id"))
    return _union(frames)


def value_block(value: Column, kind: T.DataType) -> tuple[Column, Column]:
    """A value's block and its bit there: 64 whole numbers in a row share one block, a text has its own."""
    if isinstance(kind, T.IntegralType):
        return F.shiftright(value, 6), F.expr("shiftleft(1L, cast(_v & 63 as int))")
    return F.xxhash64(value), F.lit(1).cast("bigint")


def audit_unique(t: ShopTables) -> DataFrame:
    """Rows whose non-NULL value of a unique column occurs more than once in its table.

    Blocks of values that have more rows than distinct bits are found first. Ids mostly follow one another, so
    there are far fewer blocks than rows. Only the rows of those blocks are then counted value by value.
    """
    tables = t.as_dict()
    rules = [(name, "id") for name in schemas.SHOP_TABLES] + list(UNIQUE_COLUMNS)
    filled = []
    for name, column in rules:
        rows = tables[name].select(F.col("id").alias("row_id"), F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
        block, bit = value_block(F.col("_v"), rows.schema["_v"].dataType)
        filled.append(rows.select("*", block.alias("_block"), bit.alias("_bit")))
    crowded = [
        rows.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.bit_or("_bit").alias("_bits"))
        .filter(F.col("_n") > F.bit_count("_bits")).select(F.lit(place).alias("_rule"), "_block")
        for place, rows in enumerate(filled)
    ]
    blocks = materialize(_union(crowded))  # its true size decides how it is joined
    frames = []
    for place, ((name, column), rows) in enumerate(zip(rules, filled, strict=True)):
        near = rows.join(blocks.filter(F.col("_rule") == place).select("_block"), "_block", "left_semi").select("row_id", "_v")
        clashes = near.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_v")
        frames.append(
            near.join(clashes, "_v", "left_semi").select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("rule"),
                "row_id",
                F.col("_v").cast("string").alias("value"),
            )
        )
    return _union(frames)


def audit_foreign_keys(t: ShopTables) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id."""
    tables = t.as_dict()
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        keys = tables[parent].select(F.col("id").alias("_k")).distinct()
        rows = tables[child].select(F.col("id").alias("row_id"), F.col(column).alias("_k")).filter(F.col("_k").isNotNull())
        orphans = rows.join(keys, "_k", "left_anti")
        frames.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(f"{child}.{column}").alias("rule"),
                "row_id",
                F.col("_k").alias("missing_key"),
            )
        )
    return _union(frames)


def audit_split_ratios(t: ShopTables) -> DataFrame:
    """Open-ended split ratios must add up to exactly one."""
    open_rules = t.profit_splits.filter(F.col("effective_to").isNull())
    total = F.coalesce(F.sum("ratio"), F.lit(0)).cast("decimal(38,4)")
    return open_rules.agg(F.count(F.lit(1)).alias("open_rules"), total.alias("open_total")).select(
        F.col("open_rules").cast("bigint"), "open_total", (F.col("open_total") == 1).alias("ok")
    )
