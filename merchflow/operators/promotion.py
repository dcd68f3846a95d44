"""Promotion of queued order lines into customers, orders and items.

Three front ends produce the same normalized *lines* frame:

* ``script`` - the staging table, every row cleaned on its own; a bad row fails alone.
* ``sql``    - the staging table under the stored-function rules: raw values, only the
  header's handle checked, any failure rejects the whole order, optional reference limit.
* ``sheet``  - a spreadsheet export, with screening and link unwrapping.

One back end then groups lines into orders by payment reference, ranks orders in binary
reference order, allocates stock all-or-nothing (``allocation``), explains rejections, numbers
accepted orders without gaps and builds the new table contents. Nothing is updated in place:
the result is a new set of tables plus one outcome row per queued line.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions import text
from merchflow.functions.distributed import dense_index, materialize
from merchflow.operators import allocation
from merchflow.operators.cleansing import entry_rules, is_queued, select_queue
from merchflow.operators.sheet_cleaning import sheet_row_rules
from merchflow.sources import sheet
from merchflow.sources.tables import ShopTables

LINE_COLUMNS = (
    "line_key",
    "ok",
    "error",
    "group_ref",
    "raw_ref",
    "header_sort",
    "handle",
    "customer_name",
    "order_date",
    "status",
    "code",
    "quantity",
    "unit_price",
    "hdr_error",
    "out_handle",
    "old_note",
)


@dataclasses.dataclass(frozen=True)
class Profile:
    """Rules that differ between the three promotion paths."""

    name: str
    shortage_lead: str  # how the shortage message names the variant
    shortage_have: str
    shortage_need: str
    first_order_number: int

    def shortage(self, code: Column, seen: Column, qty: Column) -> Column:
        return F.concat(
            F.lit(f"{self.shortage_lead} '"), code,
            F.lit(f"': insufficient stock ({self.shortage_have} "), seen.cast("string"),
            F.lit(f", {self.shortage_need} "), qty.cast("string"), F.lit(")"),
        )


SCRIPT = Profile("script", "variant", "current:", "requested:", 1001)
SQL = Profile("sql", "variant", "have", "need", 1001)
SHEET = Profile("sheet", "variant_id", "current:", "requested:", 1)
PROFILES = {p.name: p for p in (SCRIPT, SQL, SHEET)}


def unknown_variant_message(code: Column) -> Column:
    return F.concat(F.lit("variant_id '"), code, F.lit("' not found in product_variants"))


def duplicate_message(ref: Column) -> Column:
    return F.concat(F.lit("paypal_reference '"), ref, F.lit("' already has an order"))


# Front ends ------------------------------------------------------------------------------

def limit_order_groups(queue: DataFrame, n: int | None) -> DataFrame:
    """Queue rows of the first ``n`` distinct raw references in binary order (all when None).

    The kept references are a top-n, bounded by ``n``; a reference that always fails stays
    first in line and is taken again on every run.
    """
    if n is None:
        return queue
    refs = queue.select("paypal_reference").distinct().orderBy("paypal_reference").limit(n)
    return queue.join(refs, queue["paypal_reference"].eqNullSafe(refs["paypal_reference"]), "left_semi")


def _queue(order_entry: DataFrame, arrived_by=None) -> DataFrame:
    queue = select_queue(order_entry)
    if arrived_by is not None:
        queue = queue.filter(F.col("created_at") <= F.lit(arrived_by).cast("timestamp"))
    return queue


def script_lines(order_entry: DataFrame, arrived_by=None) -> DataFrame:
    cleaned = entry_rules(_queue(order_entry, arrived_by))
    return cleaned.select(
        F.col("id").alias("line_key"),
        "ok",
        "error",
        F.col("c_paypal_reference").alias("group_ref"),
        F.col("paypal_reference").alias("raw_ref"),
        F.struct(F.col("paypal_reference").alias("ref"), F.col("id").alias("id")).alias("header_sort"),
        F.col("c_insta_handle").alias("handle"),
        F.col("c_customer_name").alias("customer_name"),
        F.col("c_order_date").alias("order_date"),
        F.col("c_status").alias("status"),
        F.col("c_variant_code").alias("code"),
        F.col("c_quantity").alias("quantity"),
        F.col("c_unit_price").alias("unit_price"),
        F.lit(None).cast("string").alias("hdr_error"),
        F.col("normalized_handle").alias("out_handle"),
        F.col("error_note").alias("old_note"),
    )


def sql_lines(order_entry: DataFrame, limit: int | None = None, arrived_by=None) -> DataFrame:
    queue = limit_order_groups(_queue(order_entry, arrived_by), limit)
    handle, handle_error = text.sql_handle_rule(F.col("insta_handle"))
    return queue.select(
        F.col("id").alias("line_key"),
        F.lit(True).alias("ok"),
        F.lit(None).cast("string").alias("error"),
        F.col("paypal_reference").alias("group_ref"),
        F.col("paypal_reference").alias("raw_ref"),
        F.struct(F.col("id").alias("id")).alias("header_sort"),
        handle.alias("handle"),
        "customer_name",
        "order_date",
        "status",
        F.col("variant_id").alias("code"),
        "quantity",
        "unit_price",
        handle_error.alias("hdr_error"),
        handle.alias("out_handle"),
        F.col("error_note").alias("old_note"),
    )


def sheet_lines(sheet_rows: DataFrame) -> DataFrame:
    cleaned = sheet_row_rules(sheet.selected_sheet_rows(sheet_rows))
    return cleaned.select(
        F.col("position").alias("line_key"),
        "ok",
        "error",
        F.col("c_paypal_reference").alias("group_ref"),
        F.col("c_paypal_reference").alias("raw_ref"),
        F.struct(F.col("position").alias("position")).alias("header_sort"),
        F.col("c_insta_handle").alias("handle"),
        F.col("c_customer_name").alias("customer_name"),
        F.col("c_order_date").alias("order_date"),
        F.col("c_status").alias("status"),
        F.col("c_variant_code").alias("code"),
        F.col("c_quantity").alias("quantity"),
        F.col("c_unit_price").alias("unit_price"),
        F.lit(None).cast("string").alias("hdr_error"),
        F.col("normalized_handle").alias("out_handle"),
        F.lit(None).cast("string").alias("old_note"),
    )


# Back end --------------------------------------------------------------------------------

def group_orders(lines: DataFrame) -> DataFrame:
    """One order per cleaned reference; the header is the group's first row."""
    ok = lines.filter(F.col("ok"))
    header = F.min_by(
        F.struct(
            F.col("line_key").alias("first_line"),
            "handle",
            "customer_name",
            "order_date",
            "status",
            "hdr_error",
        ),
        F.col("header_sort"),
    )
    return ok.groupBy("group_ref").agg(header.alias("h"), F.count(F.lit(1)).cast("int").alias("line_count"))


def catalog_codes(variants: DataFrame) -> DataFrame:
    """Variant code -> key and opening stock; a repeated code resolves to its smallest id."""
    return variants.groupBy(F.col("variant_id").alias("code")).agg(
        F.min_by(F.struct(F.col("id").alias("variant_key"), F.col("current_stock").alias("stock")), F.col("id")).alias("v")
    ).select("code", "v.variant_key", "v.stock")


def existing_references(shop_orders: DataFrame) -> DataFrame:
    """Stored payment references with their smallest business order number."""
    return (
        shop_orders.filter(F.col("paypal_reference").isNotNull())
        .groupBy(F.col("paypal_reference").alias("group_ref"))
        .agg(F.min("order_id").alias("existing_order_number"))
    )


@dataclasses.dataclass
class Promotion:
    """One promotion run: what became of each order, and the rows that follow from it.

    The new rows are made at first use, so a report on the orders alone doesn't pay for them.
    """

    profile: Profile
    before: ShopTables      # the tables that the run started from
    lines: DataFrame        # the normalized queue lines
    orders: DataFrame       # one row per order: orank, group_ref, h, verdict, message, order_number
    line_facts: DataFrame   # ok lines with orank and resolved variant
    demand: DataFrame       # units per eligible order and variant
    base_number: Column     # the last order number before the run
    rounds: int

    @functools.cached_property
    def _accepted(self) -> DataFrame:
        return self.orders.filter("accepted").select(
            "orank",
            "group_ref",
            "order_number",
            F.col("h.handle").alias("handle"),
            F.col("h.customer_name").alias("customer_name"),
            F.col("h.order_date").alias("order_date"),
            F.col("h.status").alias("status"),
        )

    @functools.cached_property
    def _known_customers(self) -> DataFrame:
        return self.before.customers.groupBy(F.col("insta_handle").alias("handle")).agg(F.min("id").alias("customer_id"))

    @functools.cached_property
    def new_customers(self) -> DataFrame:
        """Unseen handles of accepted orders; the name comes from the first such order."""
        max_customer = self.before.customers.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
        firsts = self._accepted.join(self._known_customers, "handle", "left_anti").groupBy("handle").agg(
            F.min_by(F.struct("customer_name", "order_number"), F.col("orank")).alias("f")
        )
        named = firsts.select("handle", F.col("f.customer_name").alias("customer_name"), F.col("f.order_number").alias("first_order"))
        return dense_index(named, ["first_order"], "id", start=max_customer + 1).select(
            "id", "customer_name", F.col("handle").alias("insta_handle")
        )

    @functools.cached_property
    def new_orders(self) -> DataFrame:
        """Accepted orders as rows of shop_orders, with handle and rank; written, as items and reports need them."""
        customer_keys = self._known_customers.unionByName(
            self.new_customers.select(F.col("insta_handle").alias("handle"), F.col("id").alias("customer_id"))
        )
        step = F.col("order_number") - self.base_number  # 1, 2, ... over accepted orders
        max_order_row = self.before.shop_orders.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
        return materialize(
            self._accepted.join(customer_keys, "handle", "left").select(
                (max_order_row + step).alias("id"),
                F.col("order_number").alias("order_id"),
                "customer_id",
                "order_date",
                "status",
                F.col("group_ref").alias("paypal_reference"),
                "handle",
                "orank",
            )
        )

    @functools.cached_property
    def new_items(self) -> DataFrame:
        """One item per line of an accepted order, with the line's key."""
        max_item = self.before.order_items.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
        item_lines = self.line_facts.join(
            self.new_orders.select("orank", F.col("id").alias("order_row"), F.col("order_id").alias("order_number")), "orank"
        )
        return dense_index(item_lines, ["line_key"], "id", start=max_item + 1).select(
            "id",
            F.col("order_row").alias("order_id"),
            F.col("variant_key").alias("variant_id"),
            "quantity",
            "unit_price",
            F.col("line_key").alias("entry_key"),
            "order_number",
        )

    @functools.cached_property
    def stock(self) -> DataFrame:
        """product_variants after the run."""
        sold = self.demand.join(self.orders.filter("accepted").select("orank"), "orank", "left_semi").groupBy(
            F.col("variant_key").alias("id")
        ).agg(F.sum("d").alias("sold"))
        return self.before.product_variants.join(sold, "id", "left").select(
            "id", "variant_id", "product_id", "size",
            (F.col("current_stock") - F.coalesce(F.col("sold"), F.lit(0))).cast("int").alias("current_stock"),
        )

    @functools.cached_property
    def outcomes(self) -> DataFrame:
        """line_key, processed, error_note, order_number, insta_handle; written, as several tables need it."""
        per_line = self.lines.join(self.line_facts.select("line_key", "orank"), "line_key", "left").join(
            self.orders.select("orank", "accepted", "message", "order_number", F.col("h.handle").alias("header_handle")),
            "orank",
            "left",
        )
        processed = F.col("ok") & F.coalesce(F.col("accepted"), F.lit(False))
        reported_handle = (
            F.when(processed, F.col("header_handle")) if self.profile.name == "sql" else F.col("out_handle")
        )
        return materialize(
            per_line.select(
                "line_key",
                processed.alias("processed"),
                F.when(~F.col("ok"), F.col("error")).when(~processed, F.col("message")).otherwise(F.col("old_note")).alias("error_note"),
                F.when(processed, F.col("order_number")).alias("order_number"),
                reported_handle.alias("insta_handle"),
                "group_ref",
                "raw_ref",
            )
        )

    @property
    def customers(self) -> DataFrame:
        """customers after the run."""
        return self.before.customers.unionByName(self.new_customers)

    @property
    def shop_orders(self) -> DataFrame:
        return self.before.shop_orders.unionByName(self.new_orders.drop("handle", "orank"))

    @property
    def order_items(self) -> DataFrame:
        return self.before.order_items.unionByName(self.new_items.drop("entry_key", "order_number"))


def promote(
    t: ShopTables,
    lines: DataFrame,
    profile: Profile,
    chunk_size: int = allocation.DEFAULT_CHUNK,
    sequential_rows: int = allocation.SEQUENTIAL_ROWS,
) -> Promotion:
    lines = materialize(lines.select(*LINE_COLUMNS))

    orders = group_orders(lines).join(existing_references(t.shop_orders), "group_ref", "left")
    orders = dense_index(orders, ["group_ref"], "orank")

    ok = lines.filter(F.col("ok")).select("line_key", "group_ref", "code", "quantity", "unit_price")
    keyed = ok.join(
        orders.select(F.col("group_ref").alias("_ref"), "orank"),
        ok["group_ref"].eqNullSafe(F.col("_ref")),
    ).drop("_ref")
    line_facts = materialize(keyed.join(catalog_codes(t.product_variants), "code", "left"))

    all_found = line_facts.groupBy("orank").agg(F.bool_and(F.col("variant_key").isNotNull()).alias("all_found"))
    orders = orders.join(all_found, "orank")
    eligible = F.col("h.hdr_error").isNull() & F.col("existing_order_number").isNull() & F.col("all_found")
    orders = orders.withColumn("eligible", eligible)

    demand = (
        line_facts.join(orders.filter("eligible").select("orank"), "orank", "left_semi")
        .groupBy("orank", "variant_key")
        .agg(F.sum("quantity").cast("bigint").alias("d"), F.first("stock").alias("stock"))
    )
    demand = materialize(demand)
    result = allocation.allocate(demand, chunk_size, sequential_rows)
    orders = orders.join(result.decisions, "orank", "left").withColumn(
        "accepted", F.col("eligible") & F.coalesce(F.col("accepted"), F.lit(True))
    )
    orders = materialize(orders)

    # Reasons for rejected orders: header error, duplicate reference, else first failing line.
    walk_orders = orders.filter(
        ~F.col("accepted") & F.col("h.hdr_error").isNull() & F.col("existing_order_number").isNull()
    ).select("orank")
    accepted_demand = demand.join(orders.filter("accepted").select("orank"), "orank", "left_semi")
    walked = allocation.stock_seen(
        line_facts.join(walk_orders, "orank", "left_semi"), accepted_demand, chunk_size
    )
    line_reasons = allocation.first_failing_line(
        walked,
        unknown_variant_message(F.col("code")),
        profile.shortage(F.col("code"), F.col("seen"), F.col("quantity")),
    )
    orders = orders.join(line_reasons, "orank", "left").withColumn(
        "message",
        F.when(F.col("accepted"), F.lit(None).cast("string"))
        .when(F.col("h.hdr_error").isNotNull(), F.col("h.hdr_error"))
        .when(F.col("existing_order_number").isNotNull(), duplicate_message(F.col("group_ref")))
        .otherwise(F.col("line_message")),
    ).drop("line_message")

    # Gapless business numbers for accepted orders, continuing the stored maximum.
    base_number = t.shop_orders.select(
        F.coalesce(F.max("order_id"), F.lit(profile.first_order_number - 1)).cast("bigint")
    ).scalar()
    numbered = dense_index(orders.filter("accepted").select("orank"), ["orank"], "order_number", start=base_number + 1)
    orders = orders.join(numbered, "orank", "left")
    orders = materialize(orders)

    return Promotion(profile, t, lines, orders, line_facts, demand, base_number, result.rounds)


def split_by_outcome(order_entry: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The staging rows whose id may have an outcome, and all others.

    Only queued rows get outcomes, so the rest of the table needn't be moved to find them. Rows that aren't
    queued but share an id with a line count among the first.
    """
    waiting, others = select_queue(order_entry), order_entry.filter(~F.coalesce(is_queued(), F.lit(False)))
    ids = outcomes.select(F.col("line_key").alias("id"))
    shared = materialize(others.select("id").join(ids, "id", "left_semi").distinct())
    if shared.isEmpty():
        return waiting, others
    return waiting.unionByName(others.join(shared, "id", "left_semi")), others.join(shared, "id", "left_anti")


def changed_entries(order_entry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The staging rows that have an outcome, with it."""
    return _marked(split_by_outcome(order_entry, outcomes)[0], outcomes, "inner")


def mark_outcomes(order_entry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """order_entry after a run: queued rows take their outcome, all other rows stay as they were."""
    rows, others = split_by_outcome(order_entry, outcomes)
    return _marked(rows, outcomes, "left").unionByName(others)


def _marked(order_entry: DataFrame, outcomes: DataFrame, how: str) -> DataFrame:
    o = outcomes.select(
        F.col("line_key").alias("id"),
        F.col("processed").alias("_processed"),
        F.col("error_note").alias("_note"),
        F.lit(True).alias("_touched"),
    )
    rows = order_entry.join(o, "id", how)
    touched = F.coalesce(F.col("_touched"), F.lit(False))
    cols = []
    for name in order_entry.columns:
        if name == "processed":
            cols.append(F.when(touched, F.col("_processed")).otherwise(F.col("processed")).alias("processed"))
        elif name == "error_note":
            cols.append(F.when(touched, F.col("_note")).otherwise(F.col("error_note")).alias("error_note"))
        else:
            cols.append(F.col(name))
    return rows.select(*cols)


def promote_entries(
    t: ShopTables,
    profile: str = "script",
    limit: int | None = None,
    arrived_by=None,
    sequential_rows: int = allocation.SEQUENTIAL_ROWS,
) -> Promotion:
    """Promote the staging queue of ``t`` under the ``script`` or ``sql`` rules.

    ``arrived_by`` (a timestamp) limits the queue to rows created up to that time. ``sequential_rows``
    is how many open rows one task may allocate in order.
    """
    p = PROFILES[profile]
    if p.name == "sql":
        lines = sql_lines(t.order_entry, limit, arrived_by)
    elif p.name == "script":
        lines = script_lines(t.order_entry, arrived_by)
    else:
        raise ValueError("the sheet profile promotes sheet rows; use promote_sheet")
    return promote(t, lines, p, sequential_rows=sequential_rows)


def promote_sheet(t: ShopTables, sheet_rows: DataFrame) -> Promotion:
    return promote(t, sheet_lines(sheet_rows), SHEET)


def tables_after(t: ShopTables, run: Promotion) -> ShopTables:
    """The shop's tables as the run leaves them (staging flags updated for staging runs)."""
    changes = dict(
        customers=run.customers,
        shop_orders=run.shop_orders,
        order_items=run.order_items,
        product_variants=run.stock,
    )
    if run.profile.name != "sheet":
        changes["order_entry"] = mark_outcomes(t.order_entry, run.outcomes)
    return t.replace(**changes)


def run_summary(run: Promotion) -> DataFrame:
    """Orders processed and failed, failures as {ref, error} in reference order, and a message."""
    o = run.orders
    summary = o.agg(
        F.count_if(F.col("accepted")).cast("int").alias("processed"),
        F.count_if(~F.col("accepted")).cast("int").alias("failed"),
        F.sort_array(
            F.collect_list(F.when(~F.col("accepted"), F.struct(F.col("group_ref").alias("ref"), F.col("message").alias("error"))))
        ).alias("errors"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return summary.select(
        "processed",
        "failed",
        "errors",
        F.when(F.col("_orders") == 0, F.lit("No unprocessed entries found.")).alias("message"),
    )


# Steps before allocation ------------------------------------------------------------------

def grouped_orders(lines: DataFrame) -> DataFrame:
    """One row per order: header fields, line count and the ids of its lines ascending."""
    ids = lines.filter("ok").groupBy("group_ref").agg(F.sort_array(F.collect_list("line_key")).alias("entry_ids"))
    return group_orders(lines).join(ids, "group_ref").select(
        F.col("group_ref").alias("paypal_reference"),
        F.col("h.first_line").alias("first_entry_id"),
        F.col("h.handle").alias("insta_handle"),
        F.col("h.customer_name").alias("customer_name"),
        F.col("h.order_date").alias("order_date"),
        F.col("h.status").alias("status"),
        "line_count",
        "entry_ids",
    )


def resolved_variants(lines: DataFrame, product_variants: DataFrame) -> DataFrame:
    """Each clean line's variant key and opening stock."""
    return lines.filter("ok").join(catalog_codes(product_variants), "code", "left").select(
        F.col("line_key").alias("entry_id"),
        F.col("code").alias("variant_code"),
        F.col("variant_key").isNotNull().alias("found"),
        "variant_key",
        F.col("stock").alias("current_stock"),
    )


def duplicate_orders(lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each queued reference, and the stored order that already has it."""
    queued = lines.filter("ok").select("group_ref").distinct()
    return queued.join(existing_references(shop_orders), "group_ref", "left").select(
        F.col("group_ref").alias("paypal_reference"),
        F.col("existing_order_number").isNotNull().alias("duplicate"),
        "existing_order_number",
    )


# Views of one run, one per later step -------------------------------------------------------

def order_verdicts(run: Promotion) -> DataFrame:
    return run.orders.select(F.col("group_ref").alias("paypal_reference"), "accepted")


def rejection_reasons(run: Promotion) -> DataFrame:
    return run.orders.filter(~F.col("accepted")).select(
        F.col("group_ref").alias("paypal_reference"), F.col("message").alias("error_note")
    )


def order_numbers(run: Promotion) -> DataFrame:
    return run.orders.filter("accepted").select(F.col("group_ref").alias("paypal_reference"), "order_number")


def customers_after(t: ShopTables, run: Promotion) -> DataFrame:
    old = t.customers.select("insta_handle", "customer_name", F.lit(False).alias("is_new"))
    new = run.new_customers.select("insta_handle", "customer_name", F.lit(True).alias("is_new"))
    return old.unionByName(new)


def order_headers(run: Promotion) -> DataFrame:
    return run.new_orders.select(
        F.col("order_id").alias("order_number"),
        F.col("handle").alias("insta_handle"),
        "order_date",
        "status",
        "paypal_reference",
    )


def order_item_rows(run: Promotion) -> DataFrame:
    return run.new_items.select(
        F.col("entry_key").alias("entry_id"),
        "order_number",
        F.col("variant_id").alias("variant_key"),
        "quantity",
        "unit_price",
    )


def stock_after(run: Promotion) -> DataFrame:
    return run.stock.select("id", "variant_id", "current_stock")


def entry_flags(t: ShopTables, run: Promotion) -> DataFrame:
    return mark_outcomes(t.order_entry, run.outcomes).select("id", "processed", "error_note")


# Reference statement in DuckDB SQL for the reference limit with no limit set: the whole queue.
LIMIT_ORDER_GROUPS_SQL = """
SELECT id AS entry_id, paypal_reference
FROM order_entry
WHERE processed = false AND status = 'paid'
"""

REFERENCE_SQL = {"limit_order_groups": LIMIT_ORDER_GROUPS_SQL}
