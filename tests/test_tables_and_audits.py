"""Table loading, audits and dashboard lists against plain-Python loops over the same rows."""

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from merchflow.operators import audit
from merchflow.plans import jobs
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_shop_tables

TABLES = [
    "stakeholders", "product_categories", "customers", "products", "product_variants",
    "profit_splits", "shop_orders", "order_items", "restock_log", "order_entry",
]
MAY_BE_NULL = {
    "stakeholders": {"email"}, "customers": {"customer_name"}, "products": {"description"}, "product_variants": {"size"},
    "profit_splits": {"effective_to"}, "shop_orders": {"paypal_reference"}, "restock_log": {"notes"},
    "order_entry": {"customer_name", "error_note"},
}
UNIQUE = {
    "stakeholders": ["email"], "product_categories": ["name"], "customers": ["insta_handle"],
    "product_variants": ["variant_id"], "shop_orders": ["order_id", "paypal_reference"],
}
PARENTS = {
    ("products", "category_id"): "product_categories", ("product_variants", "product_id"): "products",
    ("profit_splits", "stakeholder_id"): "stakeholders", ("shop_orders", "customer_id"): "customers",
    ("order_items", "order_id"): "shop_orders", ("order_items", "variant_id"): "product_variants",
    ("restock_log", "variant_id"): "product_variants",
}
#: Faults made up for the test: in each table, the values that its first rows get.
FAULTS = {
    "stakeholders": [{"email": "same@example.com"}, {"email": "same@example.com", "name": None}],
    "products": [{"base_price": Decimal("-1.00")}, {"procurement_price": Decimal("-0.01"), "category_id": 987654}],
    "product_variants": [{"current_stock": -1}, {"current_stock": None}, {"current_stock": 0}, {"product_id": 987654, "size": ""}],
    "profit_splits": [{"ratio": Decimal("0.0000")}, {"ratio": Decimal("1.0001"), "effective_to": dt.date(1990, 1, 1)}],
    "shop_orders": [{"status": "PAID"}, {"status": None, "customer_id": 987654}, {"customer_id": None}],
    "order_items": [{"quantity": 0, "order_id": 987654}, {"unit_price": Decimal("-5.00"), "variant_id": 987654}],
    "restock_log": [{"quantity_added": 0}, {"variant_id": 987654}],
    "order_entry": [{"quantity": -3}, {"unit_price": Decimal("-5.00")}],
}


def _rewrite(source, target, faults):
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        for row, values in zip(rows, faults.get(name, [])):
            row.update(values)
        pq.write_table(pa.Table.from_pylist(rows, schema=table.schema), f"{target}/{name}.parquet")


@pytest.fixture(scope="module", params=["sf0.001", "odd", "with faults"])
def shop(request, data_dir, tmp_path_factory):
    folder = f"{data_dir}/{request.param}"
    if request.param == "with faults":
        folder = str(tmp_path_factory.mktemp("faults"))
        _rewrite(f"{data_dir}/sf0.001", folder, FAULTS)
    return folder, {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES}


def _rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def _broken_checks(name, r):
    """The checks that a row fails; an unknown value fails none."""
    def below(column, least):
        return r[column] is not None and r[column] < least

    if name == "products":
        yield from (f"{c} >= 0" for c in ("base_price", "procurement_price") if below(c, 0))
    if name == "product_variants" and below("current_stock", 0):
        yield "current_stock >= 0"
    if name == "profit_splits":
        if r["ratio"] is not None and not 0 < r["ratio"] <= 1:
            yield "ratio > 0 and ratio <= 1"
        if None not in (r["effective_from"], r["effective_to"]) and r["effective_to"] <= r["effective_from"]:
            yield "effective_to > effective_from"
    if name == "shop_orders" and r["status"] not in (None, "pending", "paid", "picked_up"):
        yield "status in enum"
    if name in ("order_items", "order_entry"):
        if below("quantity", 1):
            yield "quantity > 0"
        if below("unit_price", 0):
            yield "unit_price >= 0"
    if name == "restock_log" and below("quantity_added", 1):
        yield "quantity_added > 0"


def test_broken_value_rules(spark, shop):
    folder, tables = shop
    expected = Counter()
    for name, rows in tables.items():
        for r in rows:
            missing = [c for c, v in r.items() if v is None and c not in MAY_BE_NULL.get(name, ())]
            expected.update((name, rule, r["id"]) for rule in [f"not null: {c}" for c in missing] + list(_broken_checks(name, r)))
    assert _rows(jobs.audit_values(spark, folder)) == expected


def test_shared_values(spark, shop):
    folder, tables = shop
    expected = Counter()
    for name, rows in tables.items():
        for column in ["id"] + UNIQUE.get(name, []):
            times = Counter(r[column] for r in rows if r[column] is not None)
            expected.update((name, column, r["id"], str(r[column])) for r in rows if times[r[column]] > 1)
    assert _rows(jobs.audit_unique(spark, folder)) == expected


def test_ids_in_a_row_share_a_block(spark):
    ids = spark.range(-640, 6400).selectExpr("id AS _v")
    block, bit = audit.value_block(ids["_v"], ids.schema["_v"].dataType)
    blocks = ids.groupBy(block.alias("b")).agg(F.bit_count(F.bit_or(bit)).alias("n")).collect()
    assert len(blocks) == 110 and {r.n for r in blocks} == {64}


def test_references_without_parent(spark, shop):
    folder, tables = shop
    expected = Counter()
    for (child, column), parent in PARENTS.items():
        known = {r["id"] for r in tables[parent]} | {None}
        expected.update((child, f"{child}.{column}", r["id"], r[column]) for r in tables[child] if r[column] not in known)
    assert _rows(jobs.audit_foreign_keys(spark, folder)) == expected


def test_open_ratios(spark, shop):
    folder, tables = shop
    ratios = [r["ratio"] for r in tables["profit_splits"] if r["effective_to"] is None]
    total = sum((x for x in ratios if x is not None), Decimal(0))
    assert [tuple(r) for r in jobs.audit_split_ratios(spark, folder).collect()] == [(len(ratios), total, total == 1)]


def test_dashboard_lists(spark, shop):
    folder, tables = shop
    categories = {r["id"]: r["name"] for r in tables["product_categories"]}
    products = {r["id"]: r for r in tables["products"]}
    customers = {r["id"]: (r["customer_name"], r["insta_handle"]) for r in tables["customers"]}

    def band(stock):
        if stock is None or stock < 0:
            return None
        return "out" if stock == 0 else "low" if stock < 4 else "ok"

    def option(v):
        product = products.get(v["product_id"], {"name": "—", "base_price": Decimal("0.00")})
        size = f" — {v['size']}" if v["size"] else ""
        return v["id"], v["variant_id"], f"{product['name']}{size} ({v['variant_id']})", v["current_stock"], product["base_price"]

    variants = tables["product_variants"]
    assert _rows(jobs.stock_levels(spark, folder)) == Counter(
        (v["id"], v["variant_id"], v["current_stock"], band(v["current_stock"])) for v in variants
    )
    assert _rows(jobs.variant_options(spark, folder)) == Counter(map(option, variants))
    catalog = jobs.product_catalog(spark, folder).collect()
    assert Counter(map(tuple, catalog)) == Counter(
        (p["id"], p["name"], categories.get(p["category_id"]), p["base_price"], p["procurement_price"]) for p in products.values()
    )
    names = [p.name.encode() for p in catalog]
    assert names == sorted(names)
    assert Counter((*r[:5], r.customer and tuple(r.customer)) for r in jobs.embed_lookups(spark, folder).collect()) == Counter(
        (o["id"], o["order_id"], o["order_date"], o["status"], o["paypal_reference"], customers.get(o["customer_id"]))
        for o in tables["shop_orders"]
    )


def test_queue_list(spark, shop):
    folder, tables = shop
    shown = ["id", "customer_name", "insta_handle", "paypal_reference", "variant_id", "quantity", "unit_price", "error_note"]
    queue = [e for e in tables["order_entry"] if e["status"] == "paid" and e["processed"] is False]
    queue.sort(key=lambda e: (e["paypal_reference"].encode(), e["id"]))
    expected = [(*(e[c] for c in shown), "Pending" if e["error_note"] is None else "Failed") for e in queue]
    assert [tuple(r) for r in jobs.queue_listing(spark, folder).collect()] == expected


def test_paid_months_as_json(spark, shop):
    folder, _ = shop
    docs = jobs.export_json(spark, folder).collect()
    got = json.loads(docs[0].doc, parse_float=Decimal)
    months = jobs.monthly_revenue_paid(spark, folder).collect()  # checked elsewhere
    assert len(docs) == 1 and got == [
        {"month": m.month_label, "revenue": m.revenue, "cost": m.cost, "profit": m.profit} for m in months
    ]
    assert all(list(m) == ["month", "revenue", "cost", "profit"] for m in got)


def test_loading_counts_all_rows(spark, shop):
    folder, tables = shop
    assert _rows(jobs.load_tables(spark, folder)) == Counter((name, len(rows)) for name, rows in tables.items())


def test_absent_columns_take_their_defaults_and_bad_values_stop_the_load(spark, data_dir, tmp_path):
    _rewrite(f"{data_dir}/sf0.001", str(tmp_path), {})

    def change(name, edit):
        path = os.path.join(tmp_path, f"{name}.parquet")
        pq.write_table(edit(pq.read_table(path)), path)

    change("products", lambda t: t.drop_columns(["procurement_price"]).append_column("extra", pa.nulls(len(t), pa.string())))
    change("product_variants", lambda t: t.drop_columns(["current_stock"]))
    change("shop_orders", lambda t: t.drop_columns(["status"]))
    change("order_entry", lambda t: t.drop_columns(["status", "processed", "created_at"]))
    change("restock_log", lambda t: t.drop_columns(["restocked_at"]))
    noon = dt.datetime(2026, 3, 4, 12)
    t = load_shop_tables(spark, str(tmp_path), as_of=noon)
    assert "extra" not in t.products.columns
    for frame, column, value in [
        (t.products, "procurement_price", Decimal("0.00")), (t.product_variants, "current_stock", 0),
        (t.shop_orders, "status", "pending"), (t.order_entry, "status", "paid"), (t.order_entry, "processed", False),
        (t.order_entry, "created_at", noon), (t.restock_log, "restocked_at", noon.date()),
    ]:
        assert [r[0] for r in frame.select(column).distinct().collect()] == [value]

    change("order_items", lambda t: t.set_column(t.column_names.index("quantity"), "quantity", pa.array(["many"] * len(t))))
    with pytest.raises(Exception, match="order_items"):
        jobs.load_tables(spark, str(tmp_path)).collect()


def test_reset_brings_back_the_baseline(spark, data_dir, work_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.promote_orders(spark, folder, store=work_dir)
    counts = [_rows(jobs.reset_tables(spark, folder, store=work_dir)) for _ in range(2)]
    store = SnapshotStore(spark, work_dir)
    newest = store.complete_snapshots()[-1]
    baseline = {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES}
    assert counts == [Counter((name, len(rows)) for name, rows in baseline.items())] * 2
    for name, frame in load_shop_tables(spark, folder).as_dict().items():
        assert _rows(store.read(newest["path"], name).select(*frame.columns)) == _rows(frame)
    # numbers go on where the baseline ends
    outcomes = jobs.promote_orders(spark, folder, store=work_dir)
    first = min(r.order_number for r in outcomes.collect() if r.order_number is not None)
    assert first == max(o["order_id"] for o in baseline["shop_orders"]) + 1
