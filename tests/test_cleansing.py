import pytest

from merchflow.operators import cleansing
from merchflow.sources.tables import read_table

STATUS_SET = "{'paid', 'pending', 'picked_up'}"


def handle(raw):
    s = raw.strip() if raw is not None else None
    if not s:
        return None, "insta_handle: must not be empty"
    s = s.lstrip("@").lower()
    if not s or not all(c.isalnum() or c in "_." for c in s):
        return None, f"insta_handle: invalid characters in '{s}'"
    return s, None


def entry(r):
    """Expected (ok, error, cleaned) of one staged row, field by field."""
    def strip(v):
        return v.strip() if v is not None else None

    errors = []
    h, e = handle(r.insta_handle)
    errors.append(e)
    errors.append(None if r.order_date is not None else "order_date: expected YYYY-MM-DD, got 'None'")
    if r.quantity is None:
        errors.append("quantity: expected integer, got 'None'")
    elif r.quantity <= 0:
        errors.append("quantity: must be greater than 0")
    if r.unit_price is None:
        errors.append("unit_price: expected a number, got 'None'")
    elif r.unit_price < 0:
        errors.append("unit_price: price cannot be negative")
    status = (r.status or "").strip().lower()
    if status not in {"paid", "pending", "picked_up"}:
        errors.append(f"status: '{status}' is not valid. Use: {STATUS_SET}")
    err = next((x for x in errors if x), None)
    if err:
        return False, err, None
    return True, None, (strip(r.customer_name), h, r.order_date, strip(r.paypal_reference),
                        strip(r.variant_id), r.quantity, r.unit_price, status)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def entries(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return read_table(spark, root, "order_entry")


def test_select_queue(entries):
    got = sorted(r.id for r in cleansing.select_queue(entries).collect())
    expected = sorted(r.id for r in entries.collect() if r.status == "paid" and r.processed is False)
    assert got == expected


def test_clean_text(entries):
    got = {r.id: (r.customer_name, r.paypal_reference, r.variant_id) for r in cleansing.clean_text(entries).collect()}
    def s(v):
        return v.strip() if v is not None else None

    expected = {r.id: (s(r.customer_name), s(r.paypal_reference), s(r.variant_id)) for r in entries.collect()}
    assert got == expected


def test_clean_handles(entries):
    got = {r.id: (r.handle, r.error) for r in cleansing.clean_handles(entries).collect()}
    assert got == {r.id: handle(r.insta_handle) for r in entries.collect()}


def test_quarantine_entries(entries):
    got = {
        r.entry_id: (r.ok, r.error, None if not r.ok else (r.customer_name, r.insta_handle, r.order_date,
                     r.paypal_reference, r.variant_code, r.quantity, r.unit_price, r.status))
        for r in cleansing.quarantine_entries(entries).collect()
    }
    queue = [r for r in entries.collect() if r.status == "paid" and r.processed is False]
    assert got == {r.id: entry(r) for r in queue}
