"""What the queue needs restocked, who waits behind failing orders, and the sheet after a run."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from merchflow.operators import dashboard, promotion
from merchflow.plans import jobs
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_shop_tables, read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_missing_units_let_every_order_through(spark, folder):
    t = load_shop_tables(spark, folder)
    needs = {r.id: r for r in dashboard.restock_needs(t).collect()}
    run = promotion.promote_entries(t)
    eligible = {r.orank: r.accepted for r in run.orders.filter("eligible").collect()}
    demand, waiting = Counter(), defaultdict(set)
    for line in run.line_facts.collect():
        if line.orank in eligible:
            demand[line.variant_key] += line.quantity
            if not eligible[line.orank]:
                waiting[line.variant_key].add(line.orank)
    stock = {r.id: r.current_stock for r in t.product_variants.collect()}
    assert set(needs) == {k for k, n in demand.items() if n > stock[k]} and needs
    products = {r.id: r for r in t.products.collect()}
    product_of = {r.id: r.product_id for r in t.product_variants.collect()}
    restocks = t.restock_log.collect()
    for key, r in needs.items():
        product = products.get(product_of[key])
        assert (r.demand, r.units_missing, r.orders_waiting) == (demand[key], demand[key] - stock[key], len(waiting[key]))
        assert r.product_name == (product and product.name)
        assert r.restock_cost == (product and product.procurement_price * r.units_missing)
        assert r.last_restocked == max((x.restocked_at for x in restocks if x.variant_id == key), default=None)
    added = spark.createDataFrame([(k, r.units_missing) for k, r in needs.items()], "id bigint, added bigint")
    filled = t.product_variants.join(added, "id", "left").withColumn(
        "current_stock", (F.col("current_stock") + F.coalesce("added", F.lit(0))).cast("int")
    )
    after = promotion.promote_entries(t.replace(product_variants=filled.drop("added")))
    assert after.orders.filter("eligible and not accepted").count() == 0


def test_failing_references_block_those_behind_them(spark, folder):
    outcomes = {r.paypal_reference: r for r in jobs.run_summary_limited(spark, folder, n=3).collect()}
    (summary,) = jobs.run_summary(spark, folder).collect()
    assert {k: r.error for k, r in outcomes.items() if not r.processed} == {e.ref: e.error for e in summary.errors}
    assert len(outcomes) == summary.processed + summary.failed
    failed = 0
    for key in sorted(outcomes, key=lambda k: (k is not None, (k or "").encode())):
        r = outcomes[key]
        assert (r.failed_before, r.reached) == (failed, failed < 3)
        failed += not r.processed
    assert failed > 3


def test_stock_sold_under_stored_function_rules(spark, folder):
    accepted = {r.entry_id for r in jobs.promote_orders_sql(spark, folder).collect() if r.processed}
    entries = {e.id: e for e in read_table(spark, folder, "order_entry").collect()}
    first = {}
    for v in sorted(read_table(spark, folder, "product_variants").collect()):
        first.setdefault(v.variant_id, v.id)
    sold = Counter()
    for i in accepted:
        sold[first[entries[i].variant_id]] += entries[i].quantity
    rows = jobs.stock_after_promotion_sql(spark, folder).collect()
    assert {r.id: r.units_sold for r in rows} == {r.id: sold[r.id] for r in rows} and sum(sold.values())
    assert all(r.stock_after == r.stock_before - r.units_sold for r in rows)


def test_sheet_keeps_the_outcome_of_each_row(spark, folder, work_dir):
    before = {r.position: r for r in read_table(spark, folder, "sheet_rows").collect()}
    expected = {r.position: r for r in jobs.promote_sheet_rows(spark, folder).collect()}
    got = jobs.update_sheet(spark, folder, store=work_dir).collect()
    assert len(got) == len(before)
    for r in got:
        took, stored = expected.get(r.position), before[r.position]
        if took is None:
            assert (r.outcome, r.error_note, r.payload) == ("untouched", None, stored.payload)
            continue
        payload = json.loads(stored.payload) | {"processed": int(took.processed)}
        if not took.processed:
            payload["error_note"] = took.error_note
        assert json.loads(r.payload) == payload
        assert (r.outcome, r.error_note) == (("promoted", None) if took.processed else ("failed", took.error_note))
    store = SnapshotStore(spark, work_dir)
    rows = store.read(store.latest(), "sheet_rows")
    rows.write.parquet(f"{work_dir}/next/sheet_rows.parquet")
    still_open = jobs.ingest_sheet_rows(spark, f"{work_dir}/next").filter("selected").collect()
    assert {r.position for r in still_open} == {k for k, r in expected.items() if not r.processed}
    again = jobs.update_sheet(spark, folder, store=work_dir).filter("outcome != 'untouched'").collect()
    assert {r.position for r in again} == {r.position for r in still_open}
