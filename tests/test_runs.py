"""Runs that must survive stops and repeats: snapshots, incremental promotion, streams."""

import os
import tempfile

from pyspark.sql import functions as F

from merchflow.operators import cleansing
from merchflow.plans import incremental
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_shop_tables, read_table
from merchflow.streaming import streams


def _fresh():
    return tempfile.mkdtemp(prefix="merchflow-runs-")


def test_snapshot_is_whole_and_published_once(spark):
    store = SnapshotStore(spark, _fresh())
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, v string")
    b = spark.createDataFrame([(7,)], "id bigint")
    path = store.publish({"a": a, "b": b}, "run-1", {"note": "first"})
    assert store.latest() == path
    assert store.publish({"a": a}, "run-1") == path
    assert len(store.complete_snapshots()) == 1
    facts = store.complete_snapshots()[0]
    assert facts["row_counts"] == {"a": 2, "b": 1} and facts["note"] == "first"
    # A folder without its completion marker (a run that died mid-write) is never read.
    os.makedirs(f"{store.root}/snapshots/00000099-broken/a.parquet")
    assert store.latest() == path
    assert sorted(r.id for r in store.read(path, "a").collect()) == [1, 2]


def _states(df):
    return {r.entry_id: (r.processed, r.error_note, r.order_number) for r in df.collect()}


def test_incremental_promotion_resumes_and_ignores_replays(spark, data_dir):
    t = load_shop_tables(spark, f"{data_dir}/sf0.001")
    cutoffs = incremental.even_cutoffs(t.order_entry, 3)
    straight = SnapshotStore(spark, _fresh())
    expected = _states(incremental.promote_incremental(straight, t, cutoffs))
    assert expected

    stopped = SnapshotStore(spark, _fresh())
    incremental.promote_incremental(stopped, t, cutoffs, stop_after=1)
    assert len(stopped.complete_snapshots()) == 1
    resumed = _states(incremental.promote_incremental(stopped, t, cutoffs))
    assert resumed == expected
    # Replaying the finished sequence publishes nothing new and changes nothing.
    again = _states(incremental.promote_incremental(stopped, t, cutoffs))
    assert again == expected
    assert len(stopped.complete_snapshots()) == len(cutoffs)


def test_stream_quarantine_matches_batch_across_restart(spark, data_dir):
    entries = read_table(spark, f"{data_dir}/sf0.001", "order_entry")
    middle = entries.approxQuantile("id", [0.5], 0.0)[0]
    source, out = _fresh(), _fresh()
    entries.filter(F.col("id") <= middle).write.mode("append").parquet(source)
    streams.stream_quarantine_entries(spark, source, out)
    entries.filter(F.col("id") > middle).repartition(2).write.mode("append").parquet(source)
    got = streams.stream_quarantine_entries(spark, source, out, max_files=1)
    expected = cleansing.quarantine_entries(entries)
    columns = [c for c in expected.columns]
    assert sorted(map(tuple, got.select(*columns).collect()), key=repr) == sorted(
        map(tuple, expected.select(*columns).collect()), key=repr
    )


def test_promotion_rerun_on_same_input_publishes_identical_tables(spark, data_dir):
    from merchflow.operators import promotion
    from merchflow.plans import publish

    t = load_shop_tables(spark, f"{data_dir}/sf0.001")
    paths = []
    for _ in range(2):
        store = SnapshotStore(spark, _fresh())
        paths.append((store, publish.publish_promotion(store, t, promotion.promote_entries(t, "script"), "run")))
    (s1, p1), (s2, p2) = paths
    for name in (*publish.CHANGED_BY_PROMOTION, publish.OUTCOMES):
        a, b = s1.read(p1, name), s2.read(p2, name)
        assert a.count() == b.count()
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    # The input tables are read, never written.
    assert t.order_entry.count() == load_shop_tables(spark, f"{data_dir}/sf0.001").order_entry.count()
