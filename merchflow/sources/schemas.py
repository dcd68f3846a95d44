"""Declared schemas of the shop's tables and raw inputs.

Keys are ``bigint``, money ``decimal(10,2)``, ratios ``decimal(5,4)``. Schemas are declared,
never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATIO = T.DecimalType(5, 4)

# Order statuses, in the order the shop moves an order through them.
ORDER_STATUSES = ("pending", "paid", "picked_up")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STAKEHOLDERS = _schema(("id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()))

PRODUCT_CATEGORIES = _schema(("id", T.LongType()), ("name", T.StringType()))

CUSTOMERS = _schema(
    ("id", T.LongType()), ("customer_name", T.StringType()), ("insta_handle", T.StringType())
)

PRODUCTS = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("category_id", T.LongType()),
    ("description", T.StringType()),
    ("base_price", MONEY),
    ("procurement_price", MONEY),
)

PRODUCT_VARIANTS = _schema(
    ("id", T.LongType()),
    ("variant_id", T.StringType()),
    ("product_id", T.LongType()),
    ("size", T.StringType()),
    ("current_stock", T.IntegerType()),
)

PROFIT_SPLITS = _schema(
    ("id", T.LongType()),
    ("stakeholder_id", T.LongType()),
    ("ratio", RATIO),
    ("effective_from", T.DateType()),
    ("effective_to", T.DateType()),
)

SHOP_ORDERS = _schema(
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_date", T.DateType()),
    ("status", T.StringType()),
    ("paypal_reference", T.StringType()),
)

ORDER_ITEMS = _schema(
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("variant_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
)

RESTOCK_LOG = _schema(
    ("id", T.LongType()),
    ("variant_id", T.LongType()),
    ("restocked_at", T.DateType()),
    ("quantity_added", T.IntegerType()),
    ("notes", T.StringType()),
)

ORDER_ENTRY = _schema(
    ("id", T.LongType()),
    ("customer_name", T.StringType()),
    ("insta_handle", T.StringType()),
    ("order_date", T.DateType()),
    ("paypal_reference", T.StringType()),
    ("variant_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("status", T.StringType()),
    ("processed", T.BooleanType()),
    ("error_note", T.StringType()),
    ("created_at", T.TimestampType()),
)

SHEET_ROWS = _schema(
    ("row_id", T.StringType()),
    ("position", T.LongType()),
    ("exported_at", T.TimestampType()),
    ("payload", T.StringType()),
)

INTAKE_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("submitted_at", T.TimestampType()),
    ("customer_name", T.StringType()),
    ("insta_handle", T.StringType()),
    ("order_date", T.DateType()),
    ("paypal_reference", T.StringType()),
    ("variant_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
)

# The ten stored tables, in the order reports list them.
SHOP_TABLES: dict[str, T.StructType] = {
    "stakeholders": STAKEHOLDERS,
    "product_categories": PRODUCT_CATEGORIES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "product_variants": PRODUCT_VARIANTS,
    "profit_splits": PROFIT_SPLITS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "restock_log": RESTOCK_LOG,
    "order_entry": ORDER_ENTRY,
}

RAW_INPUTS: dict[str, T.StructType] = {
    "sheet_rows": SHEET_ROWS,
    "intake_requests": INTAKE_REQUESTS,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SHOP_TABLES, **RAW_INPUTS}

# Columns that must hold a value, per table (all others may be NULL).
NOT_NULL: dict[str, tuple[str, ...]] = {
    "stakeholders": ("id", "name"),
    "product_categories": ("id", "name"),
    "customers": ("id", "insta_handle"),
    "products": ("id", "name", "category_id", "base_price", "procurement_price"),
    "product_variants": ("id", "variant_id", "product_id", "current_stock"),
    "profit_splits": ("id", "stakeholder_id", "ratio", "effective_from"),
    "shop_orders": ("id", "order_id", "customer_id", "order_date", "status"),
    "order_items": ("id", "order_id", "variant_id", "quantity", "unit_price"),
    "restock_log": ("id", "variant_id", "restocked_at", "quantity_added"),
    "order_entry": (
        "id",
        "insta_handle",
        "order_date",
        "paypal_reference",
        "variant_id",
        "quantity",
        "unit_price",
        "status",
        "processed",
        "created_at",
    ),
}
