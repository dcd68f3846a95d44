"""Reports over time, corrections and the move from the sheet, against plain Python."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from merchflow.operators import allocation
from merchflow.plans import jobs, publish
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_shop_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Every table's rows, by table name."""
    t = load_shop_tables(spark, folder)
    return {name: df.collect() for name, df in t.as_dict().items()}


def test_returning_customers(spark, folder, rows):
    buyer_of = {r.id: r.kept_id for r in jobs.merge_customers(spark, folder).collect()}
    order_of = {r.id: r for r in rows["shop_orders"] if r.status == "picked_up"}
    product_of = {r.id: r.product_id for r in rows["product_variants"]}
    cost_of = {r.id: r.procurement_price for r in rows["products"]}
    sales = []
    for item in rows["order_items"]:
        order, product = order_of.get(item.order_id), product_of.get(item.variant_id)
        if order is not None and product in cost_of:
            buyer = buyer_of.get(order.customer_id, order.customer_id)
            profit = item.quantity * (item.unit_price - cost_of[product])
            sales.append((buyer, order.order_date.replace(day=1), order.id, item.quantity * item.unit_price, profit))
    first: dict = {}
    for buyer, month, *_ in sales:
        first[buyer] = min(first.get(buyer, month), month)
    expected: dict = defaultdict(lambda: (set(), set(), [], []))
    for buyer, month, order, revenue, profit in sales:
        buyers, orders, revenues, profits = expected[first[buyer], month]
        buyers.add(buyer)
        orders.add(order)
        revenues.append(revenue)
        profits.append(profit)
    found = {(r.first_month, r.month): (r.buyers, r.orders, r.revenue, r.profit) for r in jobs.returning_customers(spark, folder).collect()}
    assert found == {k: (len(b), len(o), sum(r), sum(p)) for k, (b, o, r, p) in expected.items()}


def test_stock_history(spark, folder, rows):
    day_of = {r.id: r.order_date for r in rows["shop_orders"]}
    moved: dict = defaultdict(lambda: [0, 0])
    for r in rows["order_items"]:
        if r.order_id in day_of:
            moved[r.variant_id, day_of[r.order_id]][0] += r.quantity
    for r in rows["restock_log"]:
        moved[r.variant_id, r.restocked_at][1] += r.quantity_added
    expected = {}
    for variant in rows["product_variants"]:
        stock = variant.current_stock
        for day in sorted((d for v, d in moved if v == variant.id), reverse=True):
            sold, restocked = moved[variant.id, day]
            expected[variant.id, day] = (variant.variant_id, sold, restocked, stock)
            stock += sold - restocked
    found = {(r.id, r.day): (r.variant_id, r.units_sold, r.units_restocked, r.stock_end) for r in jobs.stock_history(spark, folder).collect()}
    assert found == expected


def _one_edit_apart(a: str, b: str) -> bool:
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    return a[start + 1 :] == b[start + 1 :] or a[start:] == b[start + 1 :] or a[start + 1 :] == b[start:]


def test_suggested_codes(spark, folder, rows):
    def key(code: str) -> str:
        return "".join(c for c in code if unicodedata.category(c)[0] in "LN").lower()

    catalog = {r.variant_id for r in rows["product_variants"]}
    queued = Counter(r.variant_id.strip() for r in rows["order_entry"] if not r.processed and r.status == "paid")
    expected = set()
    for code, lines in queued.items():
        if code not in catalog:
            same = {c for c in catalog if key(c) == key(code)}
            near = same or {c for c in catalog if _one_edit_apart(key(c), key(code))}
            expected |= {(code, c, 0 if same else 1, lines) for c in near} or {(code, None, None, lines)}
    found = [tuple(r) for r in jobs.suggest_codes(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_reconciled_staging(spark, folder, rows):
    counts: dict = defaultdict(lambda: [0, 0, 0])
    for r in rows["order_entry"]:
        counts[r.paypal_reference.strip(), r.variant_id.strip(), r.quantity, r.unit_price][0 if r.processed else 1] += 1
    staged = {key[0] for key in counts}
    reference_of = {r.id: r.paypal_reference and r.paypal_reference.strip() for r in rows["shop_orders"]}
    code_of = {r.id: r.variant_id.strip() for r in rows["product_variants"]}
    for r in rows["order_items"]:
        if reference_of.get(r.order_id) in staged:
            counts[reference_of[r.order_id], code_of.get(r.variant_id), r.quantity, r.unit_price][2] += 1
    found = {tuple(r)[:4]: list(r)[4:] for r in jobs.reconcile_staging(spark, folder).collect()}
    assert found == {key: n for key, n in counts.items() if n[0] != n[2]}


def test_migrated_sheet(spark, folder, rows, tmp_path):
    store = str(tmp_path)
    outcomes = {r.position: r for r in jobs.migrate_sheet(spark, folder, store).collect()}
    flags = {r.position: r for r in jobs.ingest_sheet_rows(spark, folder).collect()}
    assert outcomes.keys() == flags.keys()
    after = publish.current_tables(SnapshotStore(spark, store), load_shop_tables(spark, folder))
    known = {r.paypal_reference for r in rows["shop_orders"]}
    old = {r.id for r in rows["shop_orders"]}
    orders = [r for r in after.shop_orders.collect() if r.id not in old]
    assert not known & {r.paypal_reference for r in orders}
    by_reference = sorted(orders, key=lambda r: r.paypal_reference.encode())
    first = max(r.order_id for r in rows["shop_orders"]) + 1
    assert [r.order_id for r in by_reference] == list(range(first, first + len(orders)))
    kinds = Counter(r.outcome for r in outcomes.values())
    assert after.order_entry.count() == len(rows["order_entry"]) + kinds["queued"]
    assert after.order_items.count() == len(rows["order_items"]) + kinds["order"]
    assert sorted(after.product_variants.collect()) == sorted(rows["product_variants"])
    handle_of = {r.id: r.insta_handle for r in after.customers.collect()}
    assert {r.order_id for r in orders} == {r.order_number for r in outcomes.values() if r.outcome == "order"}
    assert all(handle_of[r.customer_id] for r in orders)
    for position, r in outcomes.items():
        assert (r.outcome == "quarantined") == (r.error is not None) == (r.insta_handle is None)
        assert r.outcome == "quarantined" or (r.outcome == "queued") == (not flags[position].processed)
        assert flags[position].parsed or r.error == "unparsable payload"


def test_a_long_chain_of_competing_orders(spark):
    """Each order shares a variant with the next, so every decision hangs on the one before."""
    n = 5000
    demand = [(i, v, 1, 1) for i in range(n) for v in (i, i + 1)]
    table = spark.createDataFrame(demand, "orank bigint, variant_key bigint, d bigint, stock bigint")
    result = allocation.allocate(table, sequential_rows=10_000)
    assert result.rounds == 0
    assert {r.orank: r.accepted for r in result.decisions.collect()} == {i: i % 2 == 0 for i in range(n)}
    few = table.where("orank < 12")
    mixed = allocation.allocate(few, sequential_rows=6)  # rounds first, the last rows in order
    assert mixed.rounds > 0 and {r.orank: r.accepted for r in mixed.decisions.collect()} == {i: i % 2 == 0 for i in range(12)}
