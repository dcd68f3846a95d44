"""Cleansing of the staging queue (``order_entry``).

Every rule is a column expression; a bad value never raises, it yields a message. Rows are
split into clean and quarantined by one projection, so cleansing is a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions import text

QUEUE_STATUS = "paid"

QUARANTINE_COLUMNS = (
    "entry_id",
    "ok",
    "error",
    "customer_name",
    "insta_handle",
    "order_date",
    "paypal_reference",
    "variant_code",
    "quantity",
    "unit_price",
    "status",
)


def is_queued() -> Column:
    """Whether a staging row waits for promotion; null where that isn't known."""
    return (F.col("status") == QUEUE_STATUS) & (F.col("processed") == F.lit(False))


def select_queue(order_entry: DataFrame) -> DataFrame:
    """Unprocessed rows whose status is exactly 'paid'; earlier failures are retried.

    Both predicates reach the Parquet scan as pushed filters.
    """
    return order_entry.filter(is_queued())


def clean_text(order_entry: DataFrame) -> DataFrame:
    """Free-text fields with surrounding white space removed (Python ``str.strip`` rules)."""
    return order_entry.select(
        "id",
        text.py_strip(F.col("customer_name")).alias("customer_name"),
        text.py_strip(F.col("paypal_reference")).alias("paypal_reference"),
        text.py_strip(F.col("variant_id")).alias("variant_id"),
    )


def screen_text(order_entry: DataFrame) -> DataFrame:
    """The first of name, handle and reference that looks like SQL or HTML injection."""
    errors = [
        text.screen_rule(field, text.py_strip(F.col(field)))
        for field in ("customer_name", "insta_handle", "paypal_reference")
    ]
    return order_entry.select("id", text.first_error(*errors).alias("error"))


def clean_handles(order_entry: DataFrame) -> DataFrame:
    """Handles normalized to the stored customer identity, or the reason they cannot be one."""
    handle, error = text.handle_rule(F.col("insta_handle"))
    return order_entry.select("id", handle.alias("handle"), error.alias("error"))


def entry_rules(df: DataFrame) -> DataFrame:
    """Clean each staged field in order; the first error wins.

    Adds ``ok``, ``error`` and the cleaned columns (``c_*``) to ``df`` without dropping columns. Values that
    several columns need are columns of an earlier step, so each pattern is matched once per row.
    """
    stripped = df.select(
        "*",
        text.py_strip(F.col("insta_handle")).alias("_stripped"),
        F.coalesce(F.lower(text.py_strip(F.col("status"))), F.lit("")).alias("_status"),
    )
    normalized = stripped.select("*", text.bare_handle(F.col("_stripped")).alias("_bare"))
    judged = normalized.select("*", text.handle_error(F.col("_stripped"), F.col("_bare")).alias("_handle_error"))
    date_error = F.when(
        F.col("order_date").isNull(), F.lit("order_date: expected YYYY-MM-DD, got 'None'")
    )
    quantity_error = (
        F.when(F.col("quantity").isNull(), F.lit("quantity: expected integer, got 'None'"))
        .when(F.col("quantity") <= 0, F.lit("quantity: must be greater than 0"))
    )
    price_error = (
        F.when(F.col("unit_price").isNull(), F.lit("unit_price: expected a number, got 'None'"))
        .when(F.col("unit_price") < 0, F.lit("unit_price: price cannot be negative"))
    )
    status, status_error = text.status_rule(F.col("_status"))
    first = text.first_error(F.col("_handle_error"), date_error, quantity_error, price_error, status_error)
    ok = F.col("error").isNull()
    return judged.select("*", first.alias("error")).select(
        *df.columns,
        ok.alias("ok"),
        "error",
        F.when(ok, text.py_strip(F.col("customer_name"))).alias("c_customer_name"),
        F.when(ok, F.col("_bare")).alias("c_insta_handle"),
        F.when(ok, F.col("order_date")).alias("c_order_date"),
        F.when(ok, text.py_strip(F.col("paypal_reference"))).alias("c_paypal_reference"),
        F.when(ok, text.py_strip(F.col("variant_id"))).alias("c_variant_code"),
        F.when(ok, F.col("quantity")).alias("c_quantity"),
        F.when(ok, F.col("unit_price")).alias("c_unit_price"),
        F.when(ok, status).alias("c_status"),
        F.when(F.col("_handle_error").isNull(), F.col("_bare")).alias("normalized_handle"),
    )


def quarantine_entries(order_entry: DataFrame) -> DataFrame:
    """Cleaned queue rows: ok ones with their cleaned values, others with their first error."""
    cleaned = entry_rules(select_queue(order_entry))
    return cleaned.select(
        F.col("id").alias("entry_id"),
        "ok",
        "error",
        F.col("c_customer_name").alias("customer_name"),
        F.col("c_insta_handle").alias("insta_handle"),
        F.col("c_order_date").alias("order_date"),
        F.col("c_paypal_reference").alias("paypal_reference"),
        F.col("c_variant_code").alias("variant_code"),
        F.col("c_quantity").alias("quantity"),
        F.col("c_unit_price").alias("unit_price"),
        F.col("c_status").alias("status"),
    )


def split_quarantine(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows and quarantined rows (with their reason) as two DataFrames."""
    return cleaned.filter(F.col("ok")), cleaned.filter(~F.col("ok"))


# Reference statement in DuckDB SQL for the queue selection.
SELECT_QUEUE_SQL = """
SELECT id, customer_name, insta_handle, order_date, paypal_reference, variant_id, quantity, unit_price,
       status, processed, error_note, created_at
FROM order_entry
WHERE processed = false AND status = 'paid'
"""

REFERENCE_SQL = {"select_queue": SELECT_QUEUE_SQL}
