"""Order-form intake and restock logging.

Form submissions are checked with the stored function's rules (required fields, signs, variant
existence), given list prices when no price was typed, and appended to the staging table
uncleaned: cleansing happens later, at promotion. A double-clicked submission is logged twice
identically, so submissions are first reduced to one row per ``request_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions.distributed import materialize
from merchflow.sources.tables import ShopTables, resolve_as_of

ENTRY_COLUMNS = (
    "customer_name", "insta_handle", "order_date", "paypal_reference", "variant_id", "quantity", "unit_price",
)


def submissions(intake_requests: DataFrame) -> DataFrame:
    """One row per submission; repeated rows of a request are identical copies."""
    return intake_requests.dropDuplicates(["request_id"])


def _codes(variants: DataFrame) -> DataFrame:
    return variants.select(F.col("variant_id").alias("_code")).distinct().withColumn("_known", F.lit(True))


def list_prices(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Variant code -> its product's base price (a repeated code takes its smallest id)."""
    per_code = variants.groupBy(F.col("variant_id").alias("_code")).agg(F.min_by("product_id", "id").alias("_product"))
    return per_code.join(
        products.select(F.col("id").alias("_product"), F.col("base_price").alias("_list_price")), "_product", "left"
    ).select("_code", "_list_price")


def with_prefilled_prices(subs: DataFrame, t: ShopTables) -> DataFrame:
    prices = list_prices(t.product_variants, t.products)
    rows = subs.join(prices, subs["variant_id"] == prices["_code"], "left")
    price = F.coalesce(F.col("unit_price"), F.col("_list_price"), F.lit(0).cast("decimal(10,2)"))
    cols = [price.alias("unit_price") if c == "unit_price" else F.col(c) for c in subs.columns]
    return rows.select(*cols, F.col("unit_price").isNull().alias("prefilled"))


def prefill_prices(intake_requests: DataFrame, t: ShopTables) -> DataFrame:
    """The submitted price, else the variant's list price, else 0.00."""
    return with_prefilled_prices(submissions(intake_requests), t).select("request_id", "unit_price", "prefilled")


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def intake_error(subs: DataFrame, variants: DataFrame) -> DataFrame:
    """Adds ``error``: the first failing check, in the stored function's order."""
    rows = subs.join(_codes(variants), subs["variant_id"] == F.col("_code"), "left")
    error = (
        F.when(_blank(F.col("insta_handle")), F.lit("insta_handle is required"))
        .when(_blank(F.col("paypal_reference")), F.lit("paypal_reference is required"))
        .when(_blank(F.col("variant_id")), F.lit("variant_id is required"))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("quantity must be greater than 0"))
        .when(F.col("unit_price").isNull() | (F.col("unit_price") < 0), F.lit("unit_price cannot be negative"))
        .when(
            F.col("_known").isNull(),
            F.concat(F.lit("variant_id '"), F.col("variant_id"), F.lit("' does not exist")),
        )
    )
    return rows.select(*subs.columns, error.alias("error"))


def validate_intake(intake_requests: DataFrame, t: ShopTables) -> DataFrame:
    checked = intake_error(submissions(intake_requests), t.product_variants)
    return checked.select("request_id", F.col("error").isNull().alias("ok"), "error")


def utc_date(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))


def staged_rows(accepted: DataFrame, order_entry: DataFrame) -> DataFrame:
    """Accepted submissions as new order_entry rows: uncleaned values, defaults, fresh ids.

    A new id is the largest existing id plus the submission's offset from the smallest
    accepted request id, so ids are unique and above every existing one.
    """
    top = order_entry.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    low = accepted.select(F.min("request_id")).scalar()
    return accepted.select(
        "request_id",
        (top + F.col("request_id") - low + 1).alias("id"),
        "customer_name",
        "insta_handle",
        F.coalesce(F.col("order_date"), utc_date(F.col("submitted_at"))).alias("order_date"),
        "paypal_reference",
        "variant_id",
        "quantity",
        "unit_price",
        F.lit("paid").alias("status"),
        F.lit(False).alias("processed"),
        F.lit(None).cast("string").alias("error_note"),
        F.col("submitted_at").alias("created_at"),
    )


def append_entries(intake_requests: DataFrame, t: ShopTables) -> DataFrame:
    """Rows appended for submissions that pass validation (no price prefill)."""
    checked = intake_error(submissions(intake_requests), t.product_variants)
    return staged_rows(checked.filter(F.col("error").isNull()), t.order_entry)


def intake(intake_requests: DataFrame, t: ShopTables) -> tuple[DataFrame, DataFrame]:
    """Prefill prices, validate, and stage: returns (per-request results, new order_entry rows).

    The checked submissions are written once, as both results and every number in the new rows need them.
    """
    prefilled = with_prefilled_prices(submissions(intake_requests), t).drop("prefilled")
    checked = materialize(intake_error(prefilled, t.product_variants))
    results = checked.select("request_id", F.col("error").isNull().alias("accepted"), "error")
    new_rows = staged_rows(checked.filter(F.col("error").isNull()), t.order_entry)
    return results, new_rows


def with_appended(t: ShopTables, new_rows: DataFrame) -> ShopTables:
    return t.replace(order_entry=t.order_entry.unionByName(new_rows.drop("request_id")))


def enforce_row_caps(
    intake_requests: DataFrame, t: ShopTables, intake_cap: int = 50, order_cap: int = 100
) -> DataFrame:
    """Admit valid submissions in (submitted_at, request_id) order while staging is under the cap.

    Only the first ``intake_cap - staged rows`` valid submissions can be admitted, so the
    admitted set is a top-k bounded by the cap.
    """
    checked = intake_error(submissions(intake_requests), t.product_variants)
    staged = t.order_entry.count()
    room = max(0, intake_cap - staged)
    valid = checked.filter(F.col("error").isNull())
    admitted = valid.orderBy("submitted_at", "request_id").limit(room).select(
        "request_id", F.lit(True).alias("_admitted")
    )
    promotion_open = t.shop_orders.select((F.count(F.lit(1)) < order_cap).alias("o")).scalar()
    rows = checked.join(admitted, "request_id", "left")
    is_admitted = F.coalesce(F.col("_admitted"), F.lit(False))
    return rows.select(
        "request_id",
        is_admitted.alias("admitted"),
        F.when(F.col("error").isNotNull(), F.lit("invalid")).when(~is_admitted, F.lit("cap")).alias("reason"),
        promotion_open.alias("promotion_open"),
    )


def append_restocks(restock_log: DataFrame, variants: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Check incoming restock records; logging them never changes stock."""
    day = resolve_as_of(as_of).date()
    known = variants.select(F.col("id").alias("_vid")).distinct().withColumn("_known", F.lit(True))
    rows = restock_log.join(known, restock_log["variant_id"] == F.col("_vid"), "left")
    error = (
        F.when(F.col("variant_id").isNull(), F.lit("variant_id is null"))
        .when(F.col("quantity_added").isNull(), F.lit("quantity_added is null"))
        .when(F.col("quantity_added") <= 0, F.lit("quantity_added <= 0"))
        .when(F.col("_known").isNull(), F.lit("unknown variant"))
    )
    return rows.select(
        "id",
        error.isNull().alias("ok"),
        error.alias("error"),
        F.coalesce(F.col("restocked_at"), F.lit(day)).alias("restocked_at"),
        "variant_id",
        "quantity_added",
        "notes",
    )


def new_restocks(restock_log: DataFrame, checked: DataFrame) -> DataFrame:
    """The accepted incoming records whose ids ``restock_log`` lacks."""
    fresh = checked.filter("ok").join(restock_log.select("id"), "id", "left_anti")
    return fresh.select(*restock_log.columns)


# Reference statement in DuckDB SQL for price prefilling (one row per submission).
PREFILL_PRICES_SQL = """
WITH subs AS (SELECT DISTINCT ON (request_id) request_id, variant_id, unit_price FROM intake_requests)
SELECT s.request_id,
       COALESCE(s.unit_price, p.base_price, CAST(0 AS DECIMAL(10,2))) AS unit_price,
       s.unit_price IS NULL AS prefilled
FROM subs s
LEFT JOIN product_variants v ON v.variant_id = s.variant_id
LEFT JOIN products p ON p.id = v.product_id
"""

REFERENCE_SQL = {"prefill_prices": PREFILL_PRICES_SQL}
