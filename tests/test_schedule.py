"""Runs on one lasting store: stopped and restarted, and at the same time."""

from collections import Counter

import pytest

from merchflow.operators import promotion
from merchflow.plans import jobs, publish, schedule
from merchflow.sources.snapshots import SnapshotStore, StaleTables
from merchflow.sources.tables import load_shop_tables, read_table

TABLES = ("customers", "shop_orders", "order_items", "product_variants", "order_entry")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _final(spark, folder, store):
    return publish.current_tables(SnapshotStore(spark, store), load_shop_tables(spark, folder))


def _stock(t):
    return sum(r.current_stock for r in t.product_variants.collect())


def test_only_one_of_two_runs_publishes_on_a_state(spark, work_dir):
    store = SnapshotStore(spark, work_dir)
    rows = spark.createDataFrame([(1,)], "id bigint")
    first = store.publish({"a": rows}, "first", version=0)
    with pytest.raises(StaleTables):
        store.publish({"a": rows}, "second", version=0)
    assert [s["path"] for s in store.complete_snapshots()] == [first] and store.unreferenced() == []
    assert store.publish({"a": rows}, "second", version=1) == store.latest() != first


def test_scheduled_runs_stopped_and_restarted(spark, folder, tmp_path):
    t = load_shop_tables(spark, folder)
    requests = read_table(spark, folder, "intake_requests")
    ends = schedule.quarter_ends(t.order_entry, requests)
    assert ends == sorted(set(ends)) and len(ends) > 2
    times = ends[1:3]
    straight, stopped = str(tmp_path / "straight"), str(tmp_path / "stopped")
    log = sorted(map(tuple, jobs.scheduled_runs(spark, folder, straight, times).collect()))
    assert jobs.scheduled_runs(spark, folder, stopped, times, stop_after=1).count() == 1
    for _ in range(2):  # the second call finds everything done
        assert sorted(map(tuple, jobs.scheduled_runs(spark, folder, stopped, times).collect())) == log
    one, other = _final(spark, folder, straight), _final(spark, folder, stopped)
    for name in TABLES:
        assert Counter(getattr(one, name).collect()) == Counter(getattr(other, name).collect())
    assert sum(row[7] for row in log) == _stock(t) - _stock(one) > 0

    due = {r.request_id for r in requests.selectExpr("request_id", "unix_micros(submitted_at) AS at").collect() if r.at < times[-1]}
    assert sum(row[1] + row[2] for row in log) == len(due)
    assert one.order_entry.count() - t.order_entry.count() == sum(row[1] for row in log)


def test_runs_at_the_same_time_lose_nothing(spark, folder, work_dir, monkeypatch):
    t = load_shop_tables(spark, folder)
    plans, promote = [], promotion.promote_entries

    def noted(tables, *args, **options):
        plans.append(tables.order_entry._jdf.queryExecution().optimizedPlan().toString())
        return promote(tables, *args, **options)

    monkeypatch.setattr(promotion, "promote_entries", noted)
    rows = jobs.overlapping_runs(spark, folder, work_dir).collect()
    assert "Join" not in plans[0]  # the lines held at the start are found without moving the table
    queued = {r.id for r in t.order_entry.collect() if not r.processed and r.status == "paid"}
    accepted = {r.request_id for r in jobs.intake_orders(spark, folder).collect() if r.accepted}
    assert Counter((r.source, r.source_id) for r in rows) == Counter([("queue", i) for i in queued] + [("form", i) for i in accepted])
    alone = {r.entry_id: (r.processed, r.order_number) for r in jobs.promote_orders(spark, folder).collect()}
    assert {r.source_id: (r.processed, r.order_number) for r in rows if r.source == "queue"} == alone
    assert {(r.processed, r.error_note, r.order_number) for r in rows if r.source == "form"} == {(False, None, None)}

    after = _final(spark, folder, work_dir)
    items = after.order_items.join(t.order_items, "id", "left_anti").collect()
    assert len(items) == sum(r.processed for r in rows) and sum(i.quantity for i in items) == _stock(t) - _stock(after)
    numbers = sorted(r.order_id for r in after.shop_orders.join(t.shop_orders, "id", "left_anti").collect())
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))


def test_forms_taken_in_are_promoted_by_the_next_run(spark, folder, work_dir):
    accepted = [r for r in jobs.intake_orders(spark, folder, work_dir).collect() if r.accepted]
    assert jobs.intake_orders(spark, folder, work_dir).count() == 0
    queue = load_shop_tables(spark, folder).order_entry.where("not processed and status = 'paid'").count()
    assert jobs.promote_orders(spark, folder, work_dir).count() == queue + len(accepted)
