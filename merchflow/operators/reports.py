"""Sales and stock reports over the stored tables.

Revenue uses the price frozen on the order item; cost uses the product's current procurement
price. Money stays in exact decimals throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.operators.cleansing import select_queue
from merchflow.sources.tables import ShopTables

MONEY_SUM = "decimal(38,2)"
SHARE = "decimal(38,6)"


def sales_lines(t: ShopTables, status: str = "picked_up", order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Line facts for items whose order has ``status`` and whose variant and product exist.

    ``order_columns`` of shop_orders come along under their own names.
    The small catalog sides are joined first (AQE turns them into broadcasts when their
    measured size allows); the order side is filtered on status at the scan.
    """
    items = t.order_items.select(
        F.col("id").alias("item_id"),
        F.col("order_id").alias("order_key"),
        F.col("variant_id").alias("variant_key"),
        "quantity",
        "unit_price",
    )
    variants = t.product_variants.select(F.col("id").alias("variant_key"), "product_id")
    products = t.products.select(F.col("id").alias("product_id"), "procurement_price")
    orders = t.shop_orders.filter(F.col("status") == status).select(
        F.col("id").alias("order_key"), F.col("order_id").alias("order_number"), "order_date", *order_columns
    )
    lines = items.join(variants, "variant_key").join(products, "product_id").join(orders, "order_key")
    qty = F.col("quantity")
    return lines.select(
        "item_id",
        "order_number",
        "order_date",
        "variant_key",
        "product_id",
        "quantity",
        "unit_price",
        "procurement_price",
        (qty * F.col("unit_price")).cast(MONEY_SUM).alias("revenue"),
        (qty * F.col("procurement_price")).cast(MONEY_SUM).alias("cost"),
        (qty * (F.col("unit_price") - F.col("procurement_price"))).cast(MONEY_SUM).alias("profit"),
        *order_columns,
    )


def _monthly(t: ShopTables, status: str) -> DataFrame:
    lines = sales_lines(t, status)
    return lines.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("cost").cast(MONEY_SUM).alias("cost"),
        F.sum("profit").cast(MONEY_SUM).alias("profit"),
    )


def monthly_revenue(t: ShopTables) -> DataFrame:
    """Revenue, cost and profit of picked-up orders per calendar month."""
    return _monthly(t, "picked_up").orderBy("month")


def monthly_revenue_paid(t: ShopTables) -> DataFrame:
    """The same measures for paid orders, labelled like 'Mar 2024', in date order."""
    m = _monthly(t, "paid")
    return m.select(
        "month", F.date_format("month", "MMM yyyy").alias("month_label"), "revenue", "cost", "profit"
    ).orderBy("month")


def daily_profit(t: ShopTables, status: str = "picked_up") -> DataFrame:
    """Profit per order date; at most one row per calendar day."""
    return sales_lines(t, status).groupBy("order_date").agg(
        F.sum("profit").cast(MONEY_SUM).alias("day_profit")
    )


def _rule_days(t: ShopTables) -> DataFrame:
    """Each split rule on every day it covers, within the span of order dates.

    Open-ended rules stop at the last order's day, so there are at most rules x days rows.
    """
    first_day, last_day = t.shop_orders.agg(F.min("order_date"), F.max("order_date")).first()
    rules = t.profit_splits.join(
        t.stakeholders.select(F.col("id").alias("stakeholder_id"), F.col("name").alias("stakeholder_name")),
        "stakeholder_id",
    )
    lo = F.greatest(F.col("effective_from"), F.lit(first_day))
    hi = F.least(F.coalesce(F.col("effective_to"), F.lit(last_day)), F.lit(last_day))
    return rules.filter(lo <= hi).select(
        F.col("id").alias("split_id"), "stakeholder_name", "ratio", F.explode(F.sequence(lo, hi)).alias("order_date")
    )


def join_split_rules(t: ShopTables) -> DataFrame:
    """Each day's profit matched to every split rule in force that day (both ends inclusive).

    The range condition becomes an equi-join on the days each rule covers, so the join never
    compares all pairs.
    """
    days, rule_days = daily_profit(t), _rule_days(t)
    joined = days.join(rule_days, "order_date")
    return joined.select(
        "order_date",
        "split_id",
        "stakeholder_name",
        "ratio",
        "day_profit",
        (F.col("day_profit") * F.col("ratio")).cast(SHARE).alias("share"),
    )


def stakeholder_split(t: ShopTables) -> DataFrame:
    """Monthly picked-up profit shared by stakeholder name under the ratios in force."""
    shares = join_split_rules(t)
    return (
        shares.groupBy(F.trunc("order_date", "month").alias("month"), F.col("stakeholder_name").alias("stakeholder"))
        .agg(F.sum("share").cast(SHARE).alias("stakeholder_profit"))
        .orderBy("month", "stakeholder")
    )


def dashboard_counts(t: ShopTables) -> DataFrame:
    """Pending and failed staging rows and the sizes of customers, orders and items.

    Each table is reduced to one partial row and the rows are summed: no cross join.
    """
    zero = F.lit(0).cast("bigint")
    entry = t.order_entry.select(
        F.count_if(
            (F.col("status") == "paid") & (F.col("processed") == F.lit(False)) & F.col("error_note").isNull()
        ).alias("pending"),
        F.count_if((F.col("processed") == F.lit(False)) & F.col("error_note").isNotNull()).alias("failed"),
        zero.alias("customers"), zero.alias("orders"), zero.alias("items"),
    )

    def sized(df: DataFrame, column: str) -> DataFrame:
        counts = {c: zero for c in ("pending", "failed", "customers", "orders", "items")}
        counts[column] = F.count(F.lit(1))
        return df.select(*[v.cast("bigint").alias(k) for k, v in counts.items()])

    parts = entry.unionByName(sized(t.customers, "customers")).unionByName(
        sized(t.shop_orders, "orders")
    ).unionByName(sized(t.order_items, "items"))
    return parts.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("pending", "failed", "customers", "orders", "items")])


def stock_band(stock: F.Column) -> F.Column:
    """Dashboard badge: 0 is out, 1 to 3 is low, above 3 is ok; NULL or negative has none."""
    return F.when(stock == 0, "out").when((stock >= 1) & (stock <= 3), "low").when(stock > 3, "ok")


def stock_levels(t: ShopTables) -> DataFrame:
    v = t.product_variants
    return v.select("id", "variant_id", "current_stock", stock_band(F.col("current_stock")).alias("band"))


def stock_overview(t: ShopTables) -> DataFrame:
    """Stock of every variant whose product exists, by product name then size (NULL last)."""
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    rows = t.product_variants.join(products, "product_id")
    return rows.select("product_name", "size", "current_stock", F.col("id").alias("_id")).orderBy(
        F.col("product_name").asc(), F.col("size").asc_nulls_last(), F.col("_id")
    ).drop("_id")


def product_catalog(t: ShopTables) -> DataFrame:
    categories = t.product_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    rows = t.products.join(categories, "category_id", "left")
    return rows.select("id", "name", "category", "base_price", "procurement_price").orderBy("name", "id")


def variant_options(t: ShopTables) -> DataFrame:
    """Order-form choices: 'name — size (code)', stock and list price."""
    products = t.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "base_price"
    )
    rows = t.product_variants.join(products, "product_id", "left")
    size_part = F.when(
        F.col("size").isNotNull() & (F.col("size") != ""), F.concat(F.lit(" — "), F.col("size"))
    ).otherwise(F.lit(""))
    label = F.concat(
        F.coalesce(F.col("product_name"), F.lit("—")), size_part, F.lit(" ("), F.col("variant_id"), F.lit(")")
    )
    return rows.select(
        "id",
        "variant_id",
        label.alias("label"),
        "current_stock",
        F.coalesce(F.col("base_price"), F.lit(0).cast("decimal(10,2)")).alias("list_price"),
        "product_name",
        "size",
    ).orderBy(
        F.col("product_name").asc_nulls_last(), F.col("size").asc_nulls_last(), F.col("id")
    ).drop("product_name", "size")


def queue_listing(t: ShopTables) -> DataFrame:
    """Queued rows with their state: Failed when a note is present (even empty), else Pending."""
    q = select_queue(t.order_entry)
    return q.select(
        "id",
        "customer_name",
        "insta_handle",
        "paypal_reference",
        "variant_id",
        "quantity",
        "unit_price",
        "error_note",
        F.when(F.col("error_note").isNotNull(), "Failed").otherwise("Pending").alias("state"),
    ).orderBy("paypal_reference", "id")


def embed_lookups(t: ShopTables) -> DataFrame:
    """Orders with their customer nested as an object (NULL when the customer is missing)."""
    customers = t.customers.select(
        F.col("id").alias("customer_id"),
        F.struct("customer_name", "insta_handle").alias("customer"),
    )
    rows = t.shop_orders.join(customers, "customer_id", "left")
    return rows.select("id", "order_id", "order_date", "status", "paypal_reference", "customer")


def link_records(t: ShopTables) -> DataFrame:
    """Every link between two records, readable from both sides.

    Each key gives a row from its holder to the record it names and, if that record exists, the
    same link the other way round. The output has at most two rows per key.
    """

    def links(holder: DataFrame, holder_name: str, key: str, target: DataFrame, target_name: str) -> DataFrame:
        known = target.select(F.col("id").alias("to_id")).distinct().withColumn("found", F.lit(True))
        held = holder.select(F.col("id").alias("from_id"), F.col(key).alias("to_id")).join(known, "to_id", "left")
        found = F.coalesce("found", F.lit(False))

        def side(a: str, a_id: str, b: str, b_id: str) -> F.Column:
            return F.struct(
                F.lit(a).alias("from_table"), F.col(a_id).alias("from_id"),
                F.lit(b).alias("to_table"), F.col(b_id).alias("to_id"), found.alias("found"),
            )

        there, back = side(holder_name, "from_id", target_name, "to_id"), side(target_name, "to_id", holder_name, "from_id")
        return held.select(F.inline(F.when(found, F.array(there, back)).otherwise(F.array(there))))

    return (
        links(t.shop_orders, "shop_orders", "customer_id", t.customers, "customers")
        .unionByName(links(t.order_items, "order_items", "order_id", t.shop_orders, "shop_orders"))
        .unionByName(links(t.order_items, "order_items", "variant_id", t.product_variants, "product_variants"))
    )


def pickup_list(t: ShopTables) -> DataFrame:
    """What staff must hand out: paid orders that aren't picked up yet, with customer and goods.

    Lines of one variant merge. An order without items, and goods whose variant, product or
    customer is missing, stay on the list.
    """
    orders = t.shop_orders.filter(F.col("status") == "paid").select(
        "id", F.col("order_id").alias("order_number"), "order_date", "customer_id"
    )
    items = t.order_items.select(F.col("order_id").alias("id"), F.col("variant_id").alias("variant_key"), "quantity")
    goods = items.join(orders.select("id"), "id", "left_semi").groupBy("id", "variant_key").agg(
        F.sum("quantity").cast("bigint").alias("quantity")
    )
    variants = t.product_variants.select(F.col("id").alias("variant_key"), "variant_id", "product_id", "size")
    products = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    customers = t.customers.select(F.col("id").alias("customer_id"), "insta_handle", "customer_name")
    rows = (
        orders.join(goods, "id", "left")
        .join(variants, "variant_key", "left")
        .join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
    )
    return rows.select(
        "id", "variant_key", "order_number", "order_date", "insta_handle", "customer_name", "product_name", "size",
        "variant_id", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
    )


def product_sales(t: ShopTables) -> DataFrame:
    """What each product sold, earned and has left; unsold products are listed with zeros."""
    sold = sales_lines(t).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.count_distinct("order_number").alias("orders"),
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("revenue", "cost", "profit")],
        F.max("order_date").alias("last_sold"),
    )
    left = t.product_variants.groupBy("product_id").agg(F.sum("current_stock").alias("stock_left"))
    rows = t.products.select(F.col("id").alias("product_id"), "name").join(sold, "product_id", "left").join(left, "product_id", "left")

    def or_zero(name: str, kind: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return rows.select(
        "product_id", "name", or_zero("units_sold", "bigint"), or_zero("orders", "bigint"),
        *[or_zero(c, MONEY_SUM) for c in ("revenue", "cost", "profit")], "last_sold", or_zero("stock_left", "bigint"),
    )


def reconcile_splits(t: ShopTables) -> DataFrame:
    """Days with sales on which the split ratios in force don't add up to one, and the profit unshared."""
    days = daily_profit(t)
    in_force = _rule_days(t).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("rules"), F.sum("ratio").cast("decimal(38,4)").alias("ratio_total")
    )
    total = F.coalesce("ratio_total", F.lit(0).cast("decimal(38,4)"))
    return (
        days.join(in_force, "order_date", "left")
        .select(
            "order_date",
            F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
            total.alias("ratio_total"),
            "day_profit",
            (F.col("day_profit").cast("decimal(20,2)") * (1 - total).cast("decimal(10,4)")).cast(SHARE).alias("unshared"),
        )
        .filter(F.col("ratio_total") != 1)
    )


STOCK_LEVELS_SQL = """
SELECT id, variant_id, current_stock,
       CASE WHEN current_stock = 0 THEN 'out'
            WHEN current_stock BETWEEN 1 AND 3 THEN 'low'
            WHEN current_stock > 3 THEN 'ok' END AS band
FROM product_variants
"""

PRODUCT_CATALOG_SQL = """
SELECT p.id, p.name, c.name AS category, p.base_price, p.procurement_price
FROM products p LEFT JOIN product_categories c ON c.id = p.category_id
ORDER BY p.name
"""

VARIANT_OPTIONS_SQL = """
SELECT v.id, v.variant_id,
       COALESCE(p.name, '—')
         || CASE WHEN v.size IS NOT NULL AND v.size <> '' THEN ' — ' || v.size ELSE '' END
         || ' (' || v.variant_id || ')' AS label,
       v.current_stock,
       COALESCE(p.base_price, CAST(0 AS DECIMAL(10,2))) AS list_price
FROM product_variants v LEFT JOIN products p ON v.product_id = p.id
ORDER BY p.name NULLS LAST, v.size NULLS LAST
"""

QUEUE_LISTING_SQL = """
SELECT id, customer_name, insta_handle, paypal_reference, variant_id, quantity, unit_price, error_note,
       CASE WHEN error_note IS NOT NULL THEN 'Failed' ELSE 'Pending' END AS state
FROM order_entry
WHERE processed = false AND status = 'paid'
ORDER BY paypal_reference, id
"""

EMBED_LOOKUPS_SQL = """
SELECT o.id, o.order_id, o.order_date, o.status, o.paypal_reference,
       CASE WHEN c.id IS NULL THEN NULL
            ELSE {'customer_name': c.customer_name, 'insta_handle': c.insta_handle} END AS customer
FROM shop_orders o LEFT JOIN customers c ON c.id = o.customer_id
"""

REFERENCE_SQL = {
    "stock_levels": STOCK_LEVELS_SQL,
    "product_catalog": PRODUCT_CATALOG_SQL,
    "variant_options": VARIANT_OPTIONS_SQL,
    "queue_listing": QUEUE_LISTING_SQL,
    "embed_lookups": EMBED_LOOKUPS_SQL,
}
