"""The staging table after a run, and the status document made from it, on a few rows made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from merchflow.functions import text
from merchflow.operators import dashboard, intake, promotion
from merchflow.sources import schemas
from merchflow.sources.tables import ShopTables


def _entries(spark, rows):
    """Staging rows from (id, reference, status, processed)."""
    made = [
        (i, f"Buyer {i}", f"buyer{i}", dt.date(2024, 1, 2), ref, "tee-m", 1, Decimal("5.00"), status, done, None, dt.datetime(2024, 1, 2))
        for i, ref, status, done in rows
    ]
    names = ("id", "customer_name", "insta_handle", "order_date", "paypal_reference", "variant_id", "quantity", "unit_price",
             "status", "processed", "error_note", "created_at")
    by_name = [dict(zip(names, row)) for row in made]
    return spark.createDataFrame([tuple(row[f.name] for f in schemas.ORDER_ENTRY.fields) for row in by_name], schemas.ORDER_ENTRY)


def test_the_status_document_is_whole_and_in_order_when_made_from_small_pieces(spark):
    rows = [(i, f"R{i * 7 % 10}", "paid", i == 4) for i in range(1, 24)]
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.SHOP_TABLES.items()}
    t = ShopTables(**(empty | {"order_entry": _entries(spark, rows)}))
    doc = json.loads(dashboard.metadata_json(t, rows_per_piece=3).first().doc, parse_float=Decimal)
    assert [(x["paypal_reference"], x["id"]) for x in doc["queue"]] == sorted((ref, i) for i, ref, _, done in rows if not done)
    assert doc["counts"]["order_entry_pending"] == 22
    none = json.loads(dashboard.metadata_json(ShopTables(**empty)).first().doc)
    assert none["queue"] == [] and none["counts"]["orders"] == 0


def test_rows_that_are_not_queued_stay_where_they_are(spark):
    entries = _entries(spark, [(1, "A", "paid", False), (2, "B", "paid", True), (3, "C", "pending", False), (4, "D", "paid", False)])
    outcomes = spark.createDataFrame([(1, True, None), (4, False, "no stock")], "line_key bigint, processed boolean, error_note string")
    rows, others = promotion.split_by_outcome(entries, outcomes)
    assert {r.id for r in rows.collect()} == {1, 4} and {r.id for r in others.collect()} == {2, 3}
    plan = others._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_a_row_with_the_id_of_a_queued_one_takes_its_outcome_too(spark):
    entries = _entries(spark, [(1, "A", "paid", False), (1, "A", "pending", False), (2, "B", None, None), (None, "C", "pending", False)])
    outcomes = spark.createDataFrame([(1, True, "sold")], "line_key bigint, processed boolean, error_note string")
    after = sorted((str(r.id), r.processed, r.error_note) for r in promotion.mark_outcomes(entries, outcomes).collect())
    assert after == [("1", True, "sold"), ("1", True, "sold"), ("2", None, None), ("None", False, None)]
    changed = promotion.changed_entries(entries, outcomes).collect()
    assert [(r.id, r.processed) for r in changed] == [(1, True), (1, True)]


def test_a_queued_row_without_an_outcome_is_not_among_the_changed_ones(spark):
    entries = _entries(spark, [(1, "A", "paid", False), (2, "B", "paid", False), (3, "C", "paid", True)])
    outcomes = spark.createDataFrame([(2, False, "no stock")], "line_key bigint, processed boolean, error_note string")
    assert [(r.id, r.error_note) for r in promotion.changed_entries(entries, outcomes).collect()] == [(2, "no stock")]


def test_submissions_are_checked_once_for_results_and_new_rows(spark):
    rows = {
        "product_variants": [{"id": 1, "variant_id": "tee-m", "product_id": 1, "current_stock": 5}],
        "products": [{"id": 1, "name": "Tee", "category_id": 1, "base_price": Decimal("9.00"), "procurement_price": Decimal("4.00")}],
    }
    t = ShopTables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in schemas.SHOP_TABLES.items()})
    at = dt.datetime(2024, 1, 2)
    # forms made up for the test
    forms = [
        {"request_id": n, "submitted_at": at, "insta_handle": "buyer", "paypal_reference": "R", "variant_id": code, "quantity": 1}
        for n, code in ((5, "tee-m"), (5, "tee-m"), (6, "mug"))
    ]
    results, new = intake.intake(spark.createDataFrame(forms, schemas.INTAKE_REQUESTS), t)
    plan = results._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert {r.request_id: r.accepted for r in results.collect()} == {5: True, 6: False}
    assert [(r.id, r.unit_price) for r in new.collect()] == [(1, Decimal("9.00"))]


def test_each_pattern_of_the_cleaning_rules_is_matched_once_for_a_row(spark):
    lines = promotion.script_lines(_entries(spark, [(1, " A ", "paid", False)]))
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    row = lines.first()
    assert (row.ok, row.group_ref, row.handle, row.out_handle) == (True, "A", "buyer1", "buyer1")


def test_white_space_is_stripped_as_python_does(spark):
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace()]
    values = [f"{c}a{c}b{c}{c}" for c in [*spaces, "\u200b", "x"]] + ["".join(spaces), "", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", text.py_strip(F.col("v")).alias("stripped"))
    assert all(r.stripped == (None if r.v is None else r.v.strip()) for r in rows.collect())
