"""Reports against plain-Python loops over the same rows."""

from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from merchflow.plans import jobs
from merchflow.sources.snapshots import SnapshotStore


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _by_id(rows):
    return {r["id"]: r for r in rows}


def _sales(read, status):
    """(product id, order, quantity, revenue, cost) of each sold line."""
    orders, variants, products = (_by_id(read(n)) for n in ("shop_orders", "product_variants", "products"))
    for item in read("order_items"):
        order, variant = orders.get(item["order_id"]), variants.get(item["variant_id"])
        product = variant and products.get(variant["product_id"])
        if order and product and order["status"] == status:
            n = item["quantity"]
            yield product["id"], order, n, n * item["unit_price"], n * product["procurement_price"]


def _days(read):
    days = Counter()
    for _, order, _, revenue, cost in _sales(read, "picked_up"):
        days[order["order_date"]] += revenue - cost
    return days


def _rules(read, day):
    names = {s["id"]: s["name"] for s in read("stakeholders")}
    return [
        (names[r["stakeholder_id"]], r["ratio"])
        for r in read("profit_splits")
        if r["stakeholder_id"] in names and r["effective_from"] <= day and (r["effective_to"] is None or day <= r["effective_to"])
    ]


@pytest.mark.parametrize("job, status", [("monthly_revenue", "picked_up"), ("monthly_revenue_paid", "paid")])
def test_monthly_revenue(spark, shop, job, status):
    folder, read = shop
    months = defaultdict(lambda: [0, 0, 0])
    for _, order, _, revenue, cost in _sales(read, status):
        for i, value in enumerate((revenue, cost, revenue - cost)):
            months[order["order_date"].replace(day=1)][i] += value
    got = getattr(jobs, job)(spark, folder).collect()
    assert [r.month for r in got] == sorted(months)
    assert {r.month: [r.revenue, r.cost, r.profit] for r in got} == months
    if status == "paid":
        assert all(r.month_label == f"{r.month:%b %Y}" for r in got)


def test_profit_is_shared_or_reported_as_unshared(spark, shop):
    folder, read = shop
    shares, unshared = Counter(), {}
    for day, profit in _days(read).items():
        rules = _rules(read, day)
        for name, ratio in rules:
            shares[day.replace(day=1), name] += profit * ratio
        total = sum(ratio for _, ratio in rules)
        if total != 1:
            unshared[day] = (len(rules), total, profit, profit * (1 - total))
    got = {(r.month, r.stakeholder): r.stakeholder_profit for r in jobs.stakeholder_split(spark, folder).collect()}
    assert got == shares
    rows = jobs.reconcile_splits(spark, folder).collect()
    assert {r.order_date: (r.rules, r.ratio_total, r.day_profit, r.unshared) for r in rows} == unshared


def test_product_sales(spark, shop):
    folder, read = shop
    sold, orders = defaultdict(lambda: [0, Decimal(0), Decimal(0)]), defaultdict(set)
    for product, order, n, revenue, cost in _sales(read, "picked_up"):
        for i, value in enumerate((n, revenue, cost)):
            sold[product][i] += value
        orders[product].add((order["order_date"], order["order_id"]))
    stock = Counter()
    for v in read("product_variants"):
        stock[v["product_id"]] += v["current_stock"]
    rows = {r.product_id: r for r in jobs.product_sales(spark, folder).collect()}
    assert set(rows) == {p["id"] for p in read("products")}
    for i, r in rows.items():
        assert [r.units_sold, r.revenue, r.cost] == sold[i] and r.profit == sold[i][1] - sold[i][2]
        assert (r.orders, r.last_sold, r.stock_left) == (len(orders[i]), max(orders[i])[0] if orders[i] else None, stock[i])


def test_counts_and_stock(spark, shop):
    folder, read = shop
    entries = read("order_entry")
    open_ = [e for e in entries if e["processed"] is False]
    expected = (
        sum(e["status"] == "paid" and e["error_note"] is None for e in open_),
        sum(e["error_note"] is not None for e in open_),
        *(len(read(n)) for n in ("customers", "shop_orders", "order_items")),
    )
    assert tuple(jobs.dashboard_counts(spark, folder).first()) == expected
    names = {p["id"]: p["name"] for p in read("products")}
    stock = [(names[v["product_id"]], v["size"], v["current_stock"]) for v in read("product_variants") if v["product_id"] in names]
    got = [tuple(r) for r in jobs.stock_overview(spark, folder).collect()]
    assert Counter(got) == Counter(stock) and [g[0].encode() for g in got] == sorted(g[0].encode() for g in got)


def test_pickup_list(spark, shop):
    folder, read = shop
    variants, products, customers = (_by_id(read(n)) for n in ("product_variants", "products", "customers"))
    goods = defaultdict(Counter)
    for item in read("order_items"):
        goods[item["order_id"]][item["variant_id"]] += item["quantity"]
    expected = set()
    for o in read("shop_orders"):
        if o["status"] == "paid":
            customer = customers.get(o["customer_id"], {})
            for key, n in (goods[o["id"]] or {None: 0}).items():
                variant = variants.get(key, {})
                product = products.get(variant.get("product_id"), {})
                expected.add((
                    o["id"], key, o["order_id"], o["order_date"], customer.get("insta_handle"), customer.get("customer_name"),
                    product.get("name"), variant.get("size"), variant.get("variant_id"), n,
                ))
    rows = jobs.pickup_list(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_links_are_mirrored(spark, shop):
    folder, read = shop
    expected = Counter()
    for holder, key, target in (
        ("shop_orders", "customer_id", "customers"), ("order_items", "order_id", "shop_orders"), ("order_items", "variant_id", "product_variants")
    ):
        known = _by_id(read(target))
        for r in read(holder):
            expected[holder, r["id"], target, r[key], r[key] in known] += 1
            if r[key] in known:
                expected[target, r[key], holder, r["id"], True] += 1
    assert Counter(tuple(r) for r in jobs.link_records(spark, folder).collect()) == expected


def test_merged_customers_keep_their_orders(spark, shop, work_dir):
    folder, read = shop
    rows = jobs.merge_customers(spark, folder, store=work_dir).collect()
    stored = _by_id(read("customers"))
    orders = Counter(o["customer_id"] for o in read("shop_orders"))
    handles = {r["id"]: r["handle"] for r in _handles(spark, stored)}
    first = {}
    for i in sorted(handles):
        if handles[i] is not None:
            first.setdefault(handles[i], i)
    for r in rows:
        kept = r.id if handles[r.id] is None else first[handles[r.id]]
        assert r.kept_id == kept and r.orders_moved == (orders[r.id] if kept != r.id else 0)
        assert r.insta_handle == (handles[r.id] or stored[r.id]["insta_handle"])
    assert len(rows) == len(stored)
    store = SnapshotStore(spark, work_dir)
    after = store.read(store.latest(), "shop_orders")
    assert after.count() == sum(orders.values())
    again = jobs.merge_customers(spark, folder, store=work_dir)
    assert again.where("id != kept_id").isEmpty() and again.count() == len({r.kept_id for r in rows})


def _handles(spark, customers):
    from merchflow.operators.cleansing import clean_handles

    return clean_handles(spark.createDataFrame([(i, c["insta_handle"]) for i, c in customers.items()], "id bigint, insta_handle string")).collect()
