"""Jobs called again on one store, tables in several files, and rules that hold in any time zone."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from merchflow.operators import promotion
from merchflow.plans import jobs
from merchflow.session import apply_recommended_conf
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_shop_tables, read_table
from merchflow.streaming import streams


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def split_folder(spark, folder, tmp_path_factory):
    """The same tables, each in three files."""
    root = tmp_path_factory.mktemp("split-tables")
    for name in os.listdir(folder):
        if name in {f"{n}.parquet" for n in ("order_entry", "intake_requests", "customers", "shop_orders", "order_items", "product_variants", "products")}:
            spark.read.parquet(f"{folder}/{name}").repartition(3).write.parquet(f"{root}/{name}")
    return str(root)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    "stream, batch",
    [("stream_quarantine_entries", "quarantine_entries"), ("stream_intake_requests", "intake_orders"), ("stream_promote_entries", "promote_orders")],
)
def test_streams_read_tables_of_several_files(spark, folder, split_folder, work_dir, stream, batch):
    expected = getattr(jobs, batch)(spark, folder)
    got = getattr(jobs, stream)(spark, split_folder, store=work_dir).select(*expected.columns)
    assert _rows(got) == _rows(expected) and not expected.isEmpty()
    again = getattr(jobs, stream)(spark, split_folder, store=work_dir).select(*expected.columns)
    assert _rows(again) == _rows(expected)


def test_a_stream_goes_on_after_a_stop_in_its_first_write(spark, split_folder, work_dir):
    os.makedirs(f"{work_dir}/results/batch=0/_temporary")
    os.makedirs(f"{work_dir}/order_entry/batch=0/_temporary")
    assert jobs.stream_intake_requests(spark, split_folder, store=work_dir).count() > 0


def test_arriving_requests_are_judged_without_earlier_results(spark, folder, tmp_path):
    """Later files hold repeated requests. What earlier batches wrote is out of reach by then."""
    source, first, second = (str(tmp_path / name) for name in ("arriving", "first", "second"))
    catalog = load_shop_tables(spark, folder)
    requests = read_table(spark, folder, "intake_requests").dropDuplicates(["request_id"])
    early = requests.where("request_id % 3 > 0")
    for i in range(2):
        early.where(f"request_id % 2 = {i}").coalesce(1).write.mode("append").parquet(source)
    apply_recommended_conf(spark)
    results = streams.stream_intake_requests(spark, source, catalog, first, max_files=1)
    assert results.count() == early.count()
    highest = spark.read.parquet(f"{first}/order_entry").selectExpr("max(id)").first()[0]

    shutil.copytree(first, second, ignore=lambda _, names: {"results", "order_entry"} & set(names))
    requests.coalesce(1).write.mode("append").parquet(source)
    late = streams.stream_intake_requests(spark, source, catalog, second, max_files=1)
    assert {r.request_id for r in late.collect()} == {r.request_id for r in requests.where("request_id % 3 = 0").collect()}
    rows = spark.read.parquet(f"{second}/order_entry").collect()
    assert len(rows) == late.where("accepted").count() == len({r.id for r in rows}) and min(r.id for r in rows) == highest + 1


def test_second_promotion_changes_only_notes(spark, folder, work_dir):
    first = {r.entry_id: r for r in jobs.promote_orders(spark, folder, store=work_dir).collect()}
    store = SnapshotStore(spark, work_dir)
    before = store.latest()
    second = jobs.promote_orders(spark, folder, store=work_dir).collect()
    assert {r.entry_id for r in second} == {i for i, r in first.items() if not r.processed}
    assert not any(r.processed for r in second) and any(r.processed for r in first.values())
    for name in ("customers", "shop_orders", "order_items", "product_variants"):
        assert _rows(store.read(before, name)) == _rows(store.read(store.latest(), name))
    flags = [store.read(p, "order_entry").select("id", "processed") for p in (before, store.latest())]
    assert _rows(flags[0]) == _rows(flags[1])


def test_a_run_writes_only_what_it_changes(spark, folder, work_dir):
    lines = jobs.promote_orders(spark, folder, store=work_dir).collect()
    store = SnapshotStore(spark, work_dir)
    path = store.latest()
    numbers = {r.order_number for r in lines if r.processed}
    assert {r.order_id for r in spark.read.parquet(f"{path}/shop_orders.parquet").collect()} == numbers and numbers
    assert {r.id for r in spark.read.parquet(f"{path}/order_entry.parquet").collect()} == {r.entry_id for r in lines}

    before = load_shop_tables(spark, folder)
    orders = [r.order_id for r in store.read(path, "shop_orders").collect()]
    assert sorted(orders) == sorted([r.order_id for r in before.shop_orders.collect()] + list(numbers))
    flags = {r.id: (r.processed, r.error_note) for r in before.order_entry.collect()}
    flags |= {r.entry_id: (r.processed, r.error_note) for r in lines}
    after = store.read(path, "order_entry").collect()
    assert len(after) == len(flags) and {r.id: (r.processed, r.error_note) for r in after} == flags


def test_one_run_is_written_once(spark, folder, work_dir):
    counts = _rows(jobs.write_tables(spark, folder, store=work_dir))
    assert _rows(jobs.write_tables(spark, folder, store=work_dir)) == counts
    assert len(SnapshotStore(spark, work_dir).complete_snapshots()) == 1


def test_promoted_sheet_rows_are_not_taken_again(spark, folder, work_dir):
    first = jobs.promote_sheet_rows(spark, folder, store=work_dir).collect()
    second = jobs.promote_sheet_rows(spark, folder, store=work_dir).collect()
    assert {r.position for r in second} == {r.position for r in first if not r.processed} and len(second) < len(first)
    store = SnapshotStore(spark, work_dir)
    links = store.read(store.complete_snapshots()[0]["path"], "links")
    orders = {r.order_number for r in first if r.processed}
    assert links.where("from_table = 'shop_orders' and to_table = 'customers'").count() == len(orders)
    assert links.where("from_table = 'order_items' and to_table = 'product_variants' and found").count() == sum(r.processed for r in first)


def test_order_dates_are_utc_dates(spark, folder):
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = _rows(jobs.append_entries(spark, folder).select("request_id", "order_date"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _rows(jobs.append_entries(spark, folder).select("request_id", "order_date")) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_accepted_restocks_are_logged_once(spark, folder, work_dir):
    for _ in range(2):
        checked = jobs.append_restocks(spark, folder, store=work_dir).collect()
        store = SnapshotStore(spark, work_dir)
        logged = [r.id for r in store.read(store.latest(), "restock_log").collect()]
        assert sorted(logged) == sorted(r.id for r in checked if r.ok) and 0 < len(logged) < len(checked)


def test_new_ids_follow_the_highest_without_gaps(spark, folder):
    t = jobs._tables(spark, folder, *jobs.PROMOTION_INPUTS)
    run = promotion.promote_entries(t)
    for old, new in ((t.customers, run.new_customers), (t.shop_orders, run.new_orders), (t.order_items, run.new_items)):
        top, ids = old.agg(F.max("id")).first()[0], sorted(r.id for r in new.select("id").collect())
        assert ids == list(range(top + 1, top + 1 + len(ids))) and ids


def test_steps_before_allocation(spark, folder):
    entries = promotion.script_lines(read_table(spark, folder, "order_entry")).where("ok").collect()
    by_reference = {}
    for e in sorted(entries, key=lambda e: (e.header_sort.ref.encode(), e.header_sort.id)):
        by_reference.setdefault(e.group_ref, []).append(e)
    got = {r.paypal_reference: r for r in jobs.group_orders(spark, folder).collect()}
    assert set(got) == set(by_reference)
    for reference, lines in by_reference.items():
        r = got[reference]
        assert (r.first_entry_id, r.insta_handle, r.order_date) == (lines[0].line_key, lines[0].handle, lines[0].order_date)
        assert r.entry_ids == sorted(e.line_key for e in lines) and r.line_count == len(lines)

    variants = {v.variant_id: v for v in read_table(spark, folder, "product_variants").collect()}
    resolved = {r.entry_id: r for r in jobs.resolve_variants(spark, folder).collect()}
    assert len(resolved) == len(entries)
    for e in entries:
        v, r = variants.get(e.code), resolved[e.line_key]
        assert (r.found, r.variant_key, r.current_stock) == (v is not None, v and v.id, v and v.current_stock)

    stored = {o.paypal_reference: o.order_id for o in read_table(spark, folder, "shop_orders").collect()}
    duplicates = {r.paypal_reference: r for r in jobs.reject_duplicate_orders(spark, folder).collect()}
    assert set(duplicates) == set(by_reference)
    assert all((r.duplicate, r.existing_order_number) == (k in stored, stored.get(k)) for k, r in duplicates.items())


def test_stock_goes_to_earlier_orders(spark):
    """Three orders for five shirts left: the first two fit, the third is refused whole."""
    t = load_shop_tables(spark, "unused", names=())
    lines = [(1, "a", "P1", 2), (2, "b", "P2", 3), (3, "c", "P3", 1)]
    entries = [(i, h, h, dt.date(2026, 1, 5), ref, "tee", n, "paid", False) for i, h, ref, n in lines]
    columns = "id bigint, customer_name string, insta_handle string, order_date date, paypal_reference string, variant_id string, quantity int, status string, processed boolean"
    entry = spark.createDataFrame(entries, columns).selectExpr(
        "*", "cast(10 as decimal(10,2)) unit_price", "cast(null as string) error_note", "timestamp'2026-01-05 10:00:00' created_at"
    )
    variants = spark.createDataFrame([(1, "tee", 1, "M", 5)], "id bigint, variant_id string, product_id bigint, size string, current_stock int")
    run = promotion.promote_entries(t.replace(order_entry=entry.select(*t.order_entry.columns), product_variants=variants))
    assert {r.line_key: r.processed for r in run.outcomes.collect()} == {1: True, 2: True, 3: False}
    assert run.stock.first().current_stock == 0
