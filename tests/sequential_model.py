"""A plain sequential model of promotion, used as the brute-force check of the Spark jobs.

It walks orders one by one in binary reference order and lines in line order, exactly as a
single-threaded run would, with stock held in a dict.
"""

from __future__ import annotations

from collections import defaultdict


def binary_key(text):
    return (text is not None, (text or "").encode("utf-8"))


def sequential_promotion(lines, variants, existing_refs, base_number, shortage):
    """Return {line_key: (processed, error_note, order_number)} and the final stock per key.

    lines: dicts with line_key, ok, error, group_ref, header_sort, hdr_error, code, quantity,
    old_note. variants: list of (id, code, stock). existing_refs: set of stored references.
    shortage(code, have, need) -> message.
    """
    catalog = {}
    for vid, code, stock in sorted(variants):
        catalog.setdefault(code, (vid, stock))
    remaining = {vid: stock for vid, _, stock in variants}
    groups = defaultdict(list)
    out = {}
    for line in lines:
        if line["ok"]:
            groups[line["group_ref"]].append(line)
        else:
            out[line["line_key"]] = (False, line["error"], None)
    number = base_number
    for ref in sorted(groups, key=binary_key):
        members = sorted(groups[ref], key=lambda r: r["line_key"])
        header = min(groups[ref], key=lambda r: r["header_sort"])
        message = None
        if header.get("hdr_error"):
            message = header["hdr_error"]
        elif ref in existing_refs:
            message = f"paypal_reference '{ref}' already has an order"
        else:
            taken = defaultdict(int)
            for line in members:
                hit = catalog.get(line["code"])
                if hit is None:
                    message = f"variant_id '{line['code']}' not found in product_variants"
                    break
                vid = hit[0]
                have = remaining[vid] - taken[vid]
                if line["quantity"] > have:
                    message = shortage(line["code"], have, line["quantity"])
                    break
                taken[vid] += line["quantity"]
            if message is None:
                for vid, qty in taken.items():
                    remaining[vid] -= qty
        if message is None:
            number += 1
            for line in members:
                out[line["line_key"]] = (True, line["old_note"], number)
        else:
            for line in members:
                out[line["line_key"]] = (False, message, None)
    return out, remaining
