import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from merchflow.operators import promotion
from merchflow.sources import schemas
from merchflow.sources.tables import ShopTables, load_shop_tables

from sequential_model import sequential_promotion


def _script_shortage(code, have, need):
    return f"variant '{code}': insufficient stock (current: {have}, requested: {need})"


def _sql_shortage(code, have, need):
    return f"variant '{code}': insufficient stock (have {have}, need {need})"


def _compare(spark, t, run, shortage, first_number):
    lines = [r.asDict(recursive=True) for r in run.lines.collect()]
    for line in lines:
        line["header_sort"] = tuple(line["header_sort"].values())
    variants = [(r.id, r.variant_id, r.current_stock) for r in t.product_variants.collect()]
    refs = {r.paypal_reference for r in t.shop_orders.collect() if r.paypal_reference is not None}
    stored = [r.order_id for r in t.shop_orders.collect()]
    base = max(stored) if stored else first_number - 1
    expected, remaining = sequential_promotion(lines, variants, refs, base, shortage)
    got = {r.line_key: (r.processed, r.error_note, r.order_number) for r in run.outcomes.collect()}
    assert got == expected
    stock = {r.id: r.current_stock for r in run.stock.collect()}
    assert stock == remaining
    return expected


@pytest.mark.parametrize("scale, sequential_rows", [("sf0.001", 0), ("sf0.001", 50), ("sf0.01", 100_000)])
def test_script_promotion_matches_sequential_model(spark, data_dir, scale, sequential_rows):
    t = load_shop_tables(spark, f"{data_dir}/{scale}")
    run = promotion.promote_entries(t, "script", sequential_rows=sequential_rows)
    expected = _compare(spark, t, run, _script_shortage, 1001)
    assert any(v[0] for v in expected.values())
    assert any(not v[0] for v in expected.values())


def test_sql_promotion_matches_sequential_model(spark, data_dir):
    t = load_shop_tables(spark, f"{data_dir}/sf0.001")
    run = promotion.promote_entries(t, "sql")
    _compare(spark, t, run, _sql_shortage, 1001)


def test_sql_promotion_with_limit_takes_first_references(spark, data_dir):
    t = load_shop_tables(spark, f"{data_dir}/sf0.001")
    run = promotion.promote_entries(t, "sql", limit=5)
    refs = sorted({r.raw_ref for r in run.outcomes.collect()}, key=lambda s: s.encode())
    queue = t.order_entry.filter((F.col("status") == "paid") & ~F.col("processed"))
    all_refs = sorted({r.paypal_reference for r in queue.collect()}, key=lambda s: s.encode())
    assert refs == all_refs[:5]


def _tables(spark, variants, entries, orders=()):
    """Small hand-made shop; every value is made up for the test."""
    def df(name, rows):
        return spark.createDataFrame(rows, schemas.SHOP_TABLES[name])
    products = [(1, "Tee", 1, None, Decimal("10.00"), Decimal("4.00"))]
    created = dt.datetime(2026, 9, 1, 12, 0)
    entry_rows = [
        (i, None, h, dt.date(2026, 9, 1), ref, code, q, Decimal("10.00"), "paid", False, note, created)
        for i, h, ref, code, q, note in entries
    ]
    return ShopTables(
        stakeholders=df("stakeholders", []),
        product_categories=df("product_categories", [(1, "Apparel")]),
        customers=df("customers", [(1, "Old", "known")]),
        products=df("products", products),
        product_variants=df("product_variants", [(i, code, 1, None, s) for i, code, s in variants]),
        profit_splits=df("profit_splits", []),
        shop_orders=df("shop_orders", list(orders)),
        order_items=df("order_items", []),
        restock_log=df("restock_log", []),
        order_entry=df("order_entry", entry_rows),
    )


def _outcome(run):
    return {r.line_key: (r.processed, r.error_note, r.order_number) for r in run.outcomes.collect()}


def test_rejection_frees_stock(spark):
    t = _tables(spark, [(1, "x", 5)], [(1, "a", "R1", "x", 4, None), (2, "b", "R2", "x", 3, None), (3, "c", "R3", "x", 1, None)])
    out = _outcome(promotion.promote_entries(t))
    assert out[1] == (True, None, 1001)
    assert out[2] == (False, "variant 'x': insufficient stock (current: 1, requested: 3)", None)
    assert out[3] == (True, None, 1002)


def test_order_fails_on_another_variant(spark):
    t = _tables(spark, [(1, "x", 1), (2, "y", 0)], [(1, "a", "A", "x", 1, None), (2, "a", "A", "y", 1, None), (3, "b", "B", "x", 1, None)])
    out = _outcome(promotion.promote_entries(t))
    assert out[1][0] is False and out[2][0] is False
    assert out[1][1] == "variant 'y': insufficient stock (current: 0, requested: 1)"
    assert out[3] == (True, None, 1001)


def test_repeated_variant_in_one_order(spark):
    t = _tables(spark, [(1, "x", 3)], [(1, "a", "A", "x", 2, None), (2, "a", "A", "x", 2, None)])
    run = promotion.promote_entries(t)
    out = _outcome(run)
    assert out[1] == (False, "variant 'x': insufficient stock (current: 1, requested: 2)", None)
    assert {r.id: r.current_stock for r in run.stock.collect()} == {1: 3}


def test_chain_of_competing_orders(spark):
    n = 9
    variants = [(i, f"v{i}", 1) for i in range(1, n + 2)]
    entries = []
    for i in range(1, n + 1):
        entries.append((2 * i, f"h{i}", f"R{i:03d}", f"v{i}", 1, None))
        entries.append((2 * i + 1, f"h{i}", f"R{i:03d}", f"v{i + 1}", 1, None))
    run = promotion.promote_entries(_tables(spark, variants, entries), sequential_rows=0)
    accepted = sorted(r.group_ref for r in run.orders.filter("accepted").collect())
    assert accepted == [f"R{i:03d}" for i in range(1, n + 1, 2)]
    assert run.rounds >= 2


def test_shortage_reported_before_later_unknown_code(spark):
    t = _tables(spark, [(1, "x", 0)], [(1, "a", "A", "x", 1, None), (2, "a", "A", "nope", 1, None)])
    out = _outcome(promotion.promote_entries(t))
    assert out[1][1] == "variant 'x': insufficient stock (current: 0, requested: 1)"


def test_duplicate_reference_rejected_and_stock_kept(spark):
    orders = [(10, 1500, 1, dt.date(2026, 1, 1), "paid", "DUP")]
    t = _tables(spark, [(1, "x", 5)], [(1, "a", "DUP", "x", 1, None)], orders)
    run = promotion.promote_entries(t)
    assert _outcome(run)[1] == (False, "paypal_reference 'DUP' already has an order", None)
    assert {r.id: r.current_stock for r in run.stock.collect()} == {1: 5}


def test_new_customer_named_from_first_accepted_order(spark):
    t = _tables(spark, [(1, "x", 1)], [(1, "new", "A", "x", 2, None), (2, "new", "B", "x", 1, None)])
    t = t.replace(order_entry=t.order_entry.withColumn(
        "customer_name", F.when(F.col("id") == 1, "First").otherwise("Second")))
    run = promotion.promote_entries(t)
    rows = {r.insta_handle: r.customer_name for r in run.new_customers.collect()}
    assert rows == {"new": "Second"}


def test_profiles_differ_on_bad_sibling_handle(spark):
    t = _tables(spark, [(1, "x", 5)], [(1, "good", "A", "x", 1, None), (2, "bad handle!", "A", "x", 1, None)])
    script = _outcome(promotion.promote_entries(t, "script"))
    assert script[1] == (True, None, 1001)
    assert script[2] == (False, "insta_handle: invalid characters in 'bad handle!'", None)
    sql = promotion.promote_entries(t, "sql")
    assert _outcome(sql) == {1: (True, None, 1001), 2: (True, None, 1001)}
    assert sql.new_items.count() == 2


def test_success_keeps_old_note_and_first_number_is_1001(spark):
    t = _tables(spark, [(1, "x", 5)], [(1, "a", "A", "x", 1, "old failure")])
    assert _outcome(promotion.promote_entries(t)) == {1: (True, "old failure", 1001)}


def test_rerun_changes_nothing(spark):
    t = _tables(spark, [(1, "x", 2)], [(1, "a", "A", "x", 2, None), (2, "b", "B", "x", 1, None)])
    first = promotion.promote_entries(t)
    after = promotion.tables_after(t, first)
    second = promotion.promote_entries(after)
    assert second.new_orders.count() == 0
    notes_1 = {r.id: (r.processed, r.error_note) for r in promotion.tables_after(after, second).order_entry.collect()}
    notes_0 = {r.id: (r.processed, r.error_note) for r in after.order_entry.collect()}
    assert notes_1 == notes_0


def test_a_report_on_orders_makes_no_new_rows(spark):
    run = promotion.promote_entries(_tables(spark, [(1, "x", 5)], [(1, "a", "R1", "x", 4, None)]))
    assert promotion.run_summary(run).first().processed == 1
    assert not {"new_customers", "new_orders", "new_items"} & vars(run).keys()
