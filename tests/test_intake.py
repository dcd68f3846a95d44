"""Intake jobs against a plain-Python statement of the form's rules over the real tables."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from merchflow.plans import jobs


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _blank(value):
    return value is None or value.strip(" ") == ""


def _error(sub, codes):
    for field in ("insta_handle", "paypal_reference", "variant_id"):
        if _blank(sub[field]):
            return f"{field} is required"
    if sub["quantity"] is None or sub["quantity"] <= 0:
        return "quantity must be greater than 0"
    if sub["unit_price"] is None or sub["unit_price"] < 0:
        return "unit_price cannot be negative"
    if sub["variant_id"] not in codes:
        return f"variant_id '{sub['variant_id']}' does not exist"
    return None


def _submissions(folder):
    return list({r["request_id"]: r for r in _rows(folder, "intake_requests")}.values())


def _codes(folder):
    return {v["variant_id"] for v in _rows(folder, "product_variants")}


def _list_prices(folder):
    products = {p["id"]: p["base_price"] for p in _rows(folder, "products")}
    return {v["variant_id"]: products.get(v["product_id"]) for v in _rows(folder, "product_variants")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_validate_intake(spark, folder):
    codes = _codes(folder)
    expected = {s["request_id"]: _error(s, codes) for s in _submissions(folder)}
    got = {r.request_id: (r.ok, r.error) for r in jobs.validate_intake(spark, folder).collect()}
    assert got == {k: (e is None, e) for k, e in expected.items()}


def test_intake_orders_prefills_then_validates(spark, folder):
    codes, prices = _codes(folder), _list_prices(folder)
    expected = {}
    for s in _submissions(folder):
        if s["unit_price"] is None:
            s = dict(s, unit_price=prices.get(s["variant_id"]) or Decimal("0.00"))
        error = _error(s, codes)
        expected[s["request_id"]] = (error is None, error)
    got = {r.request_id: (r.accepted, r.error) for r in jobs.intake_orders(spark, folder).collect()}
    assert got == expected


def test_append_entries_copies_values_with_defaults(spark, folder):
    codes = _codes(folder)
    top = max(r["id"] for r in _rows(folder, "order_entry"))
    expected = {}
    for s in _submissions(folder):
        if _error(s, codes) is None:
            day = s["order_date"] or s["submitted_at"].astimezone(dt.timezone.utc).date()
            expected[s["request_id"]] = (
                s["customer_name"], s["insta_handle"], day, s["paypal_reference"], s["variant_id"],
                s["quantity"], s["unit_price"], "paid", False, None,
            )
    out = jobs.append_entries(spark, folder)
    got = {
        r.request_id: (
            r.customer_name, r.insta_handle, r.order_date, r.paypal_reference, r.variant_id,
            r.quantity, r.unit_price, r.status, r.processed, r.error_note,
        )
        for r in out.collect()
    }
    assert got == expected
    assert "id" not in out.columns and top > 0


def test_enforce_row_caps_in_submission_order(spark, folder):
    codes = _codes(folder)
    staged = len(_rows(folder, "order_entry"))
    orders = len(_rows(folder, "shop_orders"))
    cap = staged + 25
    expected, admitted = {}, 0
    for s in sorted(_submissions(folder), key=lambda r: (r["submitted_at"], r["request_id"])):
        if _error(s, codes) is not None:
            expected[s["request_id"]] = (False, "invalid")
        elif staged + admitted < cap:
            admitted += 1
            expected[s["request_id"]] = (True, None)
        else:
            expected[s["request_id"]] = (False, "cap")
    out = jobs.enforce_row_caps(spark, folder, intake_cap=cap, order_cap=orders + 1)
    got = {r.request_id: (r.admitted, r.reason) for r in out.collect()}
    assert got == expected
    assert {r.promotion_open for r in out.collect()} == {True}


def test_append_restocks_checks_in_order(spark, folder):
    known = {v["id"] for v in _rows(folder, "product_variants")}
    expected = {}
    for r in _rows(folder, "restock_log"):
        if r["variant_id"] is None:
            error = "variant_id is null"
        elif r["quantity_added"] is None:
            error = "quantity_added is null"
        elif r["quantity_added"] <= 0:
            error = "quantity_added <= 0"
        elif r["variant_id"] not in known:
            error = "unknown variant"
        else:
            error = None
        expected.setdefault(r["id"], []).append((error is None, error))
    got = {}
    for r in jobs.append_restocks(spark, folder).collect():
        got.setdefault(r.id, []).append((r.ok, r.error))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
