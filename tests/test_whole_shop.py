"""One small shop from its queue to its reports. Names, handles and references are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from merchflow.operators import reports
from merchflow.plans import jobs
from merchflow.plans.publish import current_tables
from merchflow.sources import schemas
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_shop_tables


def _money(*values):
    return tuple(Decimal(v).quantize(Decimal("0.01")) for v in values)


PRICES = {1: _money(32, 12), 2: _money(58, 22), 3: _money(18, 6)}
VARIANTS = [
    (1, "shirt-s", 1, "S", 8), (2, "shirt-m", 1, "M", 12), (3, "shirt-l", 1, "L", 5),
    (4, "hoodie-m", 2, "M", 4), (5, "hoodie-l", 2, "L", 3), (6, "bag", 3, None, 20),
]
HANDLES = ["anna.one", "ben_2", "cleo3", "dina.four", "emil5", "fay_six"]
SOLD = [  # day, customer, (variant, quantity)
    ("2024-03-05", 1, [(2, 1), (6, 2)]), ("2024-03-12", 2, [(4, 1)]), ("2024-04-02", 3, [(1, 1), (5, 1)]),
    ("2024-04-10", 4, [(3, 2)]), ("2024-04-18", 5, [(6, 1), (2, 1)]), ("2024-05-03", 6, [(4, 1), (6, 3)]),
]
QUEUED = [  # reference, day, handle as typed, code, quantity, price
    ("ref-20", 10, "@Gus_G", "shirt-m", 1, 32), ("ref-21", 11, "BEN_2", "bag", 2, 18), ("ref-22", 14, "@Hal_H", "shirt-s", 1, 32),
    ("ref-22", 14, "@Hal_H", "bag", 1, 18), ("ref-30", 15, "no handle!", "shirt-m", 1, 32), ("ref-31", 16, "ida.i", "hoodie-xs", 1, 58),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    day = dt.date.fromisoformat
    lines = [(order, *line) for order, (_, _, sold) in enumerate(SOLD, 1) for line in sold]
    product = {v[0]: v[2] for v in VARIANTS}
    rows = {
        "stakeholders": [(1, "Café", None), (2, "Artist", None)],
        "product_categories": [(1, "Clothes"), (2, "Other")],
        "products": [(1, "Shirt", 1, None, *PRICES[1]), (2, "Hoodie", 1, None, *PRICES[2]), (3, "Bag", 2, None, *PRICES[3])],
        "product_variants": VARIANTS,
        "customers": [(i, None, handle) for i, handle in enumerate(HANDLES, 1)],
        "profit_splits": [(1, 1, Decimal("0.6"), day("2024-01-01"), None), (2, 2, Decimal("0.4"), day("2024-01-01"), None)],
        "shop_orders": [(i, 1000 + i, who, day(on), "picked_up", f"ref-{i}") for i, (on, who, _) in enumerate(SOLD, 1)],
        "order_items": [(i, order, v, n, PRICES[product[v]][0]) for i, (order, v, n) in enumerate(lines, 1)],
        "restock_log": [(1, 2, day("2024-02-01"), 20, None)],
        "order_entry": [
            (i, None, handle, dt.date(2024, 5, on), ref, code, n, _money(price)[0], "paid", False, None, dt.datetime(2024, 5, on))
            for i, (ref, on, handle, code, n, price) in enumerate(QUEUED, 1)
        ],
    }
    root = str(tmp_path_factory.mktemp("shop"))
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.SHOP_TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def _past_months(t):
    months = {r.month.month: (r.revenue, r.cost, r.profit) for r in reports.monthly_revenue(t).collect()}
    shares = {(r.month.month, r.stakeholder): r.stakeholder_profit for r in reports.stakeholder_split(t).collect()}
    return months, shares


def test_queue_is_promoted_and_reported(spark, folder, work_dir):
    before = load_shop_tables(spark, folder)
    assert _rows(reports.dashboard_counts(before)) == [(6, 0, 6, 6, 10)]
    assert _rows(reports.monthly_revenue_paid(before)) == []
    past = _past_months(before)
    assert past[0] == {3: _money(126, 46, 80), 4: _money(204, 76, 128), 5: _money(112, 40, 72)}
    assert past[1] == {
        (3, "Artist"): Decimal("32"), (3, "Café"): Decimal("48"), (4, "Artist"): Decimal("51.2"),
        (4, "Café"): Decimal("76.8"), (5, "Artist"): Decimal("28.8"), (5, "Café"): Decimal("43.2"),
    }

    outcomes = {r.entry_id: r for r in jobs.promote_orders(spark, folder, store=work_dir).collect()}
    assert {i: r.order_number for i, r in outcomes.items()} == {1: 1007, 2: 1008, 3: 1009, 4: 1009, 5: None, 6: None}
    assert "character" in outcomes[5].error_note and "hoodie-xs" in outcomes[6].error_note

    after = current_tables(SnapshotStore(spark, work_dir), before)
    assert _rows(reports.dashboard_counts(after)) == [(0, 2, 8, 9, 14)]
    assert {r.insta_handle for r in after.customers.collect()} == {*HANDLES, "gus_g", "hal_h"}
    assert [r.current_stock for r in reports.stock_overview(after).collect()] == [17, 3, 4, 5, 11, 7]
    assert [(r.revenue, r.cost, r.profit) for r in reports.monthly_revenue_paid(after).collect()] == [_money(118, 42, 76)]
    assert _past_months(after) == past

    # the new orders and their items hold what was queued
    new = after.shop_orders.where("order_id > 1006").join(after.customers.selectExpr("id AS customer_id", "insta_handle"), "customer_id")
    assert {(r.order_id, r.insta_handle, r.order_date.day, r.status, r.paypal_reference) for r in new.collect()} == {
        (1007, "gus_g", 10, "paid", "ref-20"), (1008, "ben_2", 11, "paid", "ref-21"), (1009, "hal_h", 14, "paid", "ref-22")
    }
    items = after.order_items.join(new.selectExpr("id AS order_id", "order_id AS number"), "order_id").collect()
    assert {(r.number, r.variant_id, r.quantity, r.unit_price) for r in items} == {
        (1007, 2, 1, *_money(32)), (1008, 6, 2, *_money(18)), (1009, 1, 1, *_money(32)), (1009, 6, 1, *_money(18))
    }
    headers = _rows(jobs.build_orders(spark, folder).select("order_number", "insta_handle", "order_date", "status", "paypal_reference"))
    assert {(n, h, d.day, s, ref) for n, h, d, s, ref in headers} == {
        (r.order_id, r.insta_handle, r.order_date.day, r.status, r.paypal_reference) for r in new.collect()
    }
    assert {tuple(r) for r in jobs.build_order_items(spark, folder).collect()} == {
        (1, 1007, 2, 1, *_money(32)), (2, 1008, 6, 2, *_money(18)), (3, 1009, 1, 1, *_money(32)), (4, 1009, 6, 1, *_money(18))
    }


def test_stored_function_rules_report_the_same_run(spark, folder, work_dir):
    summaries = []
    for _ in range(2):
        jobs.promote_orders_sql(spark, folder, store=work_dir)
        store = SnapshotStore(spark, work_dir)
        summaries.append(store.read(store.latest(), "run_summary").first())
    assert [(s.processed, s.failed) for s in summaries] == [(3, 2), (0, 2)]
