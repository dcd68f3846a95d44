"""The anonymized copy names nobody, keeps all links, and promotes the same orders."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from merchflow.operators import anonymize
from merchflow.plans import jobs
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_shop_tables


def _cells(tables) -> dict:
    return {(r.table_name, r.column_name, r.row_id): r.value for r in anonymize.personal_values(tables).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_copy_keeps_links_and_outcomes(spark, data_dir, work_dir, folder):
    root = os.path.join(data_dir, folder)
    result = jobs.anonymize_tables(spark, root, store=work_dir).collect()
    copy = SnapshotStore(spark, work_dir).complete_snapshots()[-1]["path"]
    before = _cells(load_shop_tables(spark, root).as_dict())
    after = _cells(load_shop_tables(spark, copy).as_dict())
    assert {(r.table_name, r.column_name, r.row_id): r.value for r in result} == after and before.keys() == after.keys()

    originals = {v.strip().lower() for (_, c, _), v in before.items() if v and v.strip() and c != "error_note"}
    pairs = collections.defaultdict(set)
    for cell, old in before.items():
        new = after[cell]
        if old is None or not old.strip():
            assert new == old
        elif cell[1] == "error_note":
            quoted = new.split("'")[1::2]
            assert not originals.intersection(q.lower() for q in quoted)
        else:
            assert new.strip().lower() not in originals
            pairs[cell[1]].add((old, new))
    for same in pairs.values():
        assert len(same) == len({old for old, _ in same}) == len({new for _, new in same})

    old_handles, new_handles = ({r.id: r.handle for r in jobs.clean_handles(spark, x).collect()} for x in (root, copy))
    matched = {(old_handles[i], new_handles[i]) for i in old_handles}
    assert len(matched) == len({a for a, _ in matched}) == len({b for _, b in matched})
    for i, handle in old_handles.items():
        assert (handle is None) == (new_handles[i] is None)
        raw, made = (cells["order_entry", "insta_handle", i] for cells in (before, after))
        assert (raw == handle) == (made == new_handles[i])

    old, new = ({(r.entry_id, r.order_number) for r in jobs.promote_orders(spark, x).where("processed").collect()} for x in (root, copy))
    assert old == new


def test_handles_of_every_spelling(spark):
    # Handles made up for the test.
    raw = ["anna", " anna", "@anna", "@@anna", "ANNA", "Anna", "@Anna ", "bänk", "BÄNK", "a b", "A b", "@", "@@", "a-b", "", " ", None]
    rows = spark.createDataFrame(list(enumerate(raw)), "id int, insta_handle string")
    made = [r[0] for r in rows.orderBy("id").select(anonymize._handle("key", rows.insta_handle)).collect()]
    assert len(set(made)) == len(raw) and made[-3:] == raw[-3:]
    core = {m.strip().lstrip("@").lower() for m in made[:7]}
    assert core == {made[0]} and made[8].lower() == made[7]
    assert all(" " in m.lstrip("@") for m in made[9:14])


def test_digests_of_a_handle_are_not_worked_out_for_each_letter(spark):
    """One digest per kind and spelling, none inside the loop over the letters."""
    made = spark.range(1).select(anonymize._handle("key", F.col("id").cast("string")).alias("made"))
    plan = made._jdf.queryExecution().optimizedPlan().expressions().mkString("\n")
    assert 0 < plan.count("sha2(") <= 5
