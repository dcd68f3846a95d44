"""Spreadsheet exports: rows whose cells arrive as one loosely typed JSON object.

The payload is read with a declared shape: the member names below, each kept as a VARIANT so
that a cell of any JSON type survives until a cleaning rule decides what it means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.functions import json_cells
from merchflow.functions.distributed import materialize

# Members of an exported row, as the spreadsheet names its columns.
SHEET_MEMBERS = (
    "_id",
    "customer_name",
    "insta_handle",
    "order_date",
    "paypal_reference",
    "variant_id",
    "quantity",
    "unit_price",
    "status",
    "processed",
)


def cell(name: str) -> F.Column:
    """The VARIANT cell of a member (NULL when absent or the payload is not an object)."""
    return F.col(f"cell_{name}")


def kind_of(name: str) -> F.Column:
    """The JSON kind of a member's cell, computed once per row."""
    return F.col(f"kind_{name}")


def parse_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per position (overlapping exports repeat rows identically), payload parsed.

    Adds ``parsed`` (payload is a JSON object), ``cell_<member>`` (a VARIANT per declared
    member) and ``kind_<member>`` (its JSON type). Each is a top-level column produced by its
    own projection, so the optimizer keeps it as one computed value instead of re-deriving it
    wherever a rule refers to it.
    """
    unique = sheet_rows.dropDuplicates(["position"])
    base = ["row_id", "position", "exported_at", "payload"]
    parsed = unique.select(*base, json_cells.parse_payload(F.col("payload")).alias("_doc")).select(
        *base, "_doc", json_cells.is_object(F.col("_doc")).alias("parsed")
    )
    cells = parsed.select(
        *base,
        "parsed",
        *[F.when(F.col("parsed"), json_cells.member(F.col("_doc"), m)).alias(f"cell_{m}") for m in SHEET_MEMBERS],
    )
    typed = cells.select("*", *[F.schema_of_variant(cell(m)).alias(f"schema_{m}") for m in SHEET_MEMBERS])
    return typed.select(
        *base,
        "parsed",
        *[cell(m) for m in SHEET_MEMBERS],
        *[json_cells.kind_from_schema(cell(m), F.col(f"schema_{m}")).alias(f"kind_{m}") for m in SHEET_MEMBERS],
    )


def _printed_by_python() -> F.Column:
    """Rows with a cell whose rule may fail and whose message then needs Python's own rendering.

    Well-formed links and numbers within range are the bulk of the rows, and stay out.
    """

    def beyond(name: str, limit: float) -> F.Column:
        size = F.abs(F.try_variant_get(cell(name), "$", "double"))
        return kind_of(name).isin("list", "dict") | ((kind_of(name) == "float") & F.coalesce(size > limit, F.lit(True)))

    head = json_cells.element(cell("variant_id"), 0)
    display = json_cells.kind(F.try_variant_get(head, "$.display_value", "variant"))
    is_link = (json_cells.kind(head) == "str") | (
        (json_cells.kind(head) == "dict") & display.isin("str", json_cells.MISSING)
    )
    return (
        kind_of("order_date").isin("float", "list", "dict")
        | kind_of("variant_id").isin("float", "dict")
        | ((kind_of("variant_id") == "list") & ~is_link)
        | beyond("quantity", 2e9)
        | beyond("unit_price", 9e7)
    )


def with_raw_cells(rows: DataFrame) -> DataFrame:
    """Adds ``raw_<member>``: the raw cells error messages print, rendered as Python prints them."""
    rendered = rows.select("*", json_cells.python_reprs(F.col("payload"), _printed_by_python()).alias("_raws"))
    return rendered.select(
        *rows.columns, *[F.col(f"_raws.{m}").alias(f"raw_{m}") for m in json_cells.RAW_MEMBERS]
    )


def processed_flag() -> F.Column:
    """The sheet's loose test ``processed == 1``: 1, 1.0 and true count; text '1' does not."""
    value = cell("processed")
    k = kind_of("processed")
    numeric_one = F.try_variant_get(value, "$", "double") == F.lit(1.0)
    return F.coalesce(
        F.when(k == "bool", F.try_variant_get(value, "$", "boolean"))
        .when(k.isin("int", "float"), numeric_one)
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def paid_flag() -> F.Column:
    """The status cell is exactly the text 'paid'."""
    return F.coalesce(
        (kind_of("status") == "str") & (json_cells.as_string(cell("status")) == F.lit("paid")), F.lit(False)
    )


def ingest_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Flags per exported row: parsed, processed, and selected (not processed and paid)."""
    rows = parse_sheet_rows(sheet_rows)
    processed = processed_flag()
    selected = F.col("parsed") & ~processed & paid_flag()
    return rows.select(
        "position", "row_id", "parsed", processed.alias("processed"), selected.alias("selected")
    )


def selected_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parsed rows still to be promoted, with their payload and cells.

    The parsed rows are written once before filtering: a filter pushed below the parsing
    projections would re-parse every payload for each flag it tests.
    """
    rows = materialize(parse_sheet_rows(sheet_rows))
    return rows.filter(F.col("parsed") & ~processed_flag() & paid_flag())


def unparsable_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows whose payload is not a JSON object, kept aside for inspection."""
    return parse_sheet_rows(sheet_rows).filter(~F.col("parsed")).select(
        "position", "row_id", "exported_at", "payload"
    )


def updated_rows(sheet_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The whole sheet after a run: one row per position, with ``outcome`` and ``error_note``.

    ``outcomes`` (position, processed, error_note) has the rows that the run took. Their payloads get
    the flag and, if they failed, the note; all other payloads stay as stored.
    """
    taken = outcomes.select("position", "processed", F.when(~F.col("processed"), F.col("error_note")).alias("error_note"))
    rows = sheet_rows.dropDuplicates(["position"])
    changed = rows.join(taken, "position").select(
        *[F.col(c) for c in rows.columns if c != "payload"],
        json_cells.with_outcome("payload", "processed", "error_note").alias("payload"),
        F.when(F.col("processed"), "promoted").otherwise("failed").alias("outcome"),
        "error_note",
    )
    untouched = rows.join(taken, "position", "left_anti").select(
        "*", F.lit("untouched").alias("outcome"), F.lit(None).cast("string").alias("error_note")
    )
    return changed.unionByName(untouched)
