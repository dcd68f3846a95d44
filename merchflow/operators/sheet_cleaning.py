"""Cleaning rules for spreadsheet cells of any JSON type.

Each rule maps one cell to ``(value, error)``. Messages print the raw cell the way Python
prints it, since that is how the spreadsheet job has always reported them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions import json_cells, text
from merchflow.sources import sheet

_WS = text.PY_WHITESPACE_CLASS
# Integer text: optional sign, ASCII digits, optional surrounding white space.
INTEGER_TEXT = rf"^[{_WS}]*[+-]?[0-9]+[{_WS}]*\z"
# Decimal or exponent text with optional sign and surrounding white space.
NUMBER_TEXT = rf"^[{_WS}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[{_WS}]*\z"
# 'YYYY-MM-DD', alone or followed by 'T' or a space and an ISO 8601 time with optional
# fraction and offset (Z, +HH, +HHMM, +HH:MM, +HH:MM:SS).
_HH = r"([01][0-9]|2[0-3])"
_MM = r"[0-5][0-9]"
_TIME = rf"{_HH}(:?{_MM}(:?{_MM}([.,][0-9]+)?)?)?"
_OFFSET = rf"(Z|[+-]{_HH}(:?{_MM}(:?{_MM}([.,][0-9]+)?)?)?)?"
DATE_TEXT = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([T ]{_TIME}{_OFFSET})?\z"

MAX_INT = 2147483647


class Cell:
    """One member of a sheet row: its VARIANT, JSON kind and Python-rendered raw text."""

    def __init__(self, name: str):
        self.name = name
        self.value = sheet.cell(name)
        self.kind = sheet.kind_of(name)

    def text(self) -> Column:
        return json_cells.as_string(self.value)

    def raw(self) -> Column:
        return json_cells.python_text(self.value, self.kind, F.col(f"raw_{self.name}"))

    def raw_quoted(self) -> Column:
        return F.concat(F.lit("'"), self.raw(), F.lit("'"))


class Rule:
    """A cell rule in stages, each stage one projection so no value is computed twice.

    ``helpers`` are columns the core needs (in dependency order), ``core`` is the parsed
    value before checks, ``error`` the message from the core, ``value`` the result.
    """

    field: str

    def helpers(self) -> list[tuple[str, Column]]:
        return []

    def core(self) -> Column:
        raise NotImplementedError

    def error(self, core: Column) -> Column:
        raise NotImplementedError

    def value(self, core: Column, error: Column) -> Column:
        return F.when(error.isNull(), core)


def _type_error(cell: Cell, field: str) -> Column:
    return F.when(
        ~cell.kind.isin("str", json_cells.MISSING, json_cells.NULL),
        F.concat(F.lit(f"{field}: expected text, got "), cell.kind),
    )


class TextRule(Rule):
    """Text or null; trimmed; screened for SQL and HTML."""

    def __init__(self, member: str):
        self.field = member
        self.cell = Cell(member)

    def core(self) -> Column:
        return text.py_strip(self.cell.text())

    def error(self, core: Column) -> Column:
        return F.coalesce(
            _type_error(self.cell, self.field),
            F.when(self.cell.kind == "str", text.screen_rule(self.field, core)),
        )

    def value(self, core: Column, error: Column) -> Column:
        return F.when(error.isNull() & (self.cell.kind == "str"), core)


class HandleRule(Rule):
    """Text rule, then the handle rule; a missing, null or empty handle has no valid characters."""

    field = "insta_handle"

    def __init__(self):
        self.cell = Cell("insta_handle")

    def helpers(self):
        return [("_h_stripped", text.py_strip(self.cell.text()))]

    def core(self) -> Column:
        return F.lower(F.regexp_replace(F.coalesce(F.col("_h_stripped"), F.lit("")), "^@+", ""))

    def error(self, core: Column) -> Column:
        return F.coalesce(
            _type_error(self.cell, self.field),
            F.when(self.cell.kind == "str", text.screen_rule(self.field, F.col("_h_stripped"))),
            F.when(
                ~core.rlike(text.UNICODE_HANDLE_PATTERN),
                F.concat(F.lit("insta_handle: invalid characters in '"), core, F.lit("'")),
            ),
        )


class ReferenceRule(TextRule):
    def __init__(self):
        super().__init__("paypal_reference")

    def error(self, core: Column) -> Column:
        missing = F.when(
            self.cell.kind.isin(json_cells.MISSING, json_cells.NULL), F.lit("paypal_reference: must not be empty")
        )
        return F.coalesce(super().error(core), missing)


class QuantityRule(Rule):
    """A whole number > 0: numbers keep their integer part, true is 1, integer text parses."""

    field = "quantity"

    def __init__(self):
        self.cell = Cell("quantity")

    def helpers(self):
        return [("_q_text", text.py_strip(self.cell.text()))]

    def core(self) -> Column:
        c = self.cell
        stripped = F.col("_q_text")
        return (
            F.when(c.kind == "int", F.try_variant_get(c.value, "$", "bigint"))
            .when(c.kind == "float", F.try_variant_get(c.value, "$", "double").try_cast("bigint"))
            .when(c.kind == "bool", F.when(F.try_variant_get(c.value, "$", "boolean"), 1).otherwise(0))
            .when((c.kind == "str") & stripped.rlike(INTEGER_TEXT), stripped.try_cast("bigint"))
            .cast("bigint")
        )

    def error(self, core: Column) -> Column:
        bad = F.concat(F.lit("quantity: expected integer, got "), self.cell.raw_quoted())
        return (
            F.when(core.isNull(), bad)
            .when(core <= 0, F.lit("quantity: must be greater than 0"))
            .when(core > MAX_INT, bad)
        )

    def value(self, core: Column, error: Column) -> Column:
        return F.when(error.isNull(), core.cast("int"))


class PriceRule(Rule):
    """A number rounded half away from zero to two places, exactly, then required >= 0."""

    field = "unit_price"

    def __init__(self):
        self.cell = Cell("unit_price")

    def helpers(self):
        return [("_p_text", text.py_strip(self.cell.text()))]

    def core(self) -> Column:
        c = self.cell
        stripped = F.col("_p_text")
        written = (
            F.when(c.kind.isin("int", "float"), c.text())
            .when(c.kind == "bool", F.when(F.try_variant_get(c.value, "$", "boolean"), "1").otherwise("0"))
            .when((c.kind == "str") & stripped.rlike(NUMBER_TEXT), stripped)
        )
        # The third decimal alone decides; a cast of all of them would round once before.
        exact = F.regexp_replace(written, r"(\.[0-9]{3})[0-9]+$", "$1").try_cast("decimal(38,18)")
        return F.round(exact, 2).try_cast("decimal(10,2)")

    def error(self, core: Column) -> Column:
        return (
            F.when(core.isNull(), F.concat(F.lit("unit_price: expected a number, got "), self.cell.raw_quoted()))
            .when(core < 0, F.lit("unit_price: price cannot be negative"))
        )


class DateRule(Rule):
    """The calendar date as written; any time or offset is ignored, never applied."""

    field = "order_date"

    def __init__(self):
        self.cell = Cell("order_date")

    def helpers(self):
        return [("_d_text", F.when(self.cell.kind == "str", self.cell.text()))]

    def core(self) -> Column:
        written = F.col("_d_text")
        part = F.when(written.rlike(DATE_TEXT), F.regexp_extract(written, DATE_TEXT, 1))
        return F.try_to_date(part, "yyyy-MM-dd")

    def error(self, core: Column) -> Column:
        return F.when(
            core.isNull(), F.concat(F.lit("order_date: expected YYYY-MM-DD format, got "), self.cell.raw_quoted())
        )


class StatusRule(Rule):
    """Trimmed, lower-cased status; 'paid' when absent; any non-text value counts as ''."""

    field = "status"

    def __init__(self):
        self.cell = Cell("status")

    def core(self) -> Column:
        c = self.cell
        return (
            F.when(c.kind == json_cells.MISSING, F.lit("paid"))
            .when(c.kind == "str", F.lower(text.py_strip(c.text())))
            .otherwise(F.lit(""))
        )

    def error(self, core: Column) -> Column:
        return text.status_rule(core)[1]


class LinkRule(Rule):
    """The variant code of a link cell: [{display_value}], [code] or a bare code, trimmed."""

    field = "variant_id"

    def __init__(self):
        self.cell = Cell("variant_id")

    def helpers(self):
        first = F.col("_l_first")
        display = F.col("_l_display")
        return [
            ("_l_first", json_cells.element(self.cell.value, 0)),
            ("_l_first_kind", json_cells.kind(first)),
            ("_l_display", F.when(F.col("_l_first_kind") == "dict", F.variant_get(first, "$.display_value", "variant"))),
            ("_l_display_kind", json_cells.kind(display)),
        ]

    def core(self) -> Column:
        c = self.cell
        first_kind = F.col("_l_first_kind")
        display_kind = F.col("_l_display_kind")
        from_object = (
            F.when(display_kind == json_cells.MISSING, F.lit(""))
            .when(display_kind == "str", json_cells.as_string(F.col("_l_display")))
        )
        return (
            F.when((c.kind == "list") & (first_kind == "dict"), from_object)
            .when((c.kind == "list") & (first_kind == "str"), json_cells.as_string(F.col("_l_first")))
            .when(c.kind == "str", c.text())
        )

    def error(self, core: Column) -> Column:
        return F.when(core.isNull(), F.concat(F.lit("variant_id: unexpected format "), self.cell.raw_quoted()))

    def value(self, core: Column, error: Column) -> Column:
        return F.when(error.isNull(), text.py_strip(core))


def apply_rules(rows: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Add ``_v_<name>`` and ``_e_<name>`` for each rule, stage by stage."""
    staged = rows
    for name, rule in rules.items():
        for helper, expr in rule.helpers():
            staged = staged.select("*", expr.alias(helper))
    staged = staged.select("*", *[r.core().alias(f"_c_{n}") for n, r in rules.items()])
    staged = staged.select("*", *[r.error(F.col(f"_c_{n}")).alias(f"_e_{n}") for n, r in rules.items()])
    return staged.select(
        "*", *[r.value(F.col(f"_c_{n}"), F.col(f"_e_{n}")).alias(f"_v_{n}") for n, r in rules.items()]
    )


# Field order of a sheet row: the first failing field gives the row's error.
def row_rules() -> dict[str, Rule]:
    return {
        "customer_name": TextRule("customer_name"),
        "insta_handle": HandleRule(),
        "order_date": DateRule(),
        "paypal_reference": ReferenceRule(),
        "variant_code": LinkRule(),
        "quantity": QuantityRule(),
        "unit_price": PriceRule(),
        "status": StatusRule(),
    }


def sheet_row_rules(rows: DataFrame) -> DataFrame:
    """Apply every field rule in order to parsed sheet rows; the first error wins.

    Adds ``ok``, ``error``, the cleaned ``c_*`` columns and ``normalized_handle``.
    """
    rules = row_rules()
    checked = apply_rules(sheet.with_raw_cells(rows), rules)
    error = text.first_error(*[F.col(f"_e_{n}") for n in rules])
    flagged = checked.select("*", error.alias("_error")).select("*", F.col("_error").isNull().alias("_ok"))
    return flagged.select(
        *rows.columns,
        F.col("_ok").alias("ok"),
        F.col("_error").alias("error"),
        *[F.when(F.col("_ok"), F.col(f"_v_{n}")).alias(f"c_{n}") for n in rules],
        F.col("_v_insta_handle").alias("normalized_handle"),
    )


def _per_position(sheet_rows: DataFrame, rule: Rule, value_name: str) -> DataFrame:
    rows = sheet.with_raw_cells(sheet.parse_sheet_rows(sheet_rows))
    checked = apply_rules(rows, {"x": rule})
    return checked.select("position", F.col("_v_x").alias(value_name), F.col("_e_x").alias("error"))


def clean_quantities(sheet_rows: DataFrame) -> DataFrame:
    return _per_position(sheet_rows, QuantityRule(), "quantity")


def clean_prices(sheet_rows: DataFrame) -> DataFrame:
    return _per_position(sheet_rows, PriceRule(), "unit_price")


def clean_dates(sheet_rows: DataFrame) -> DataFrame:
    return _per_position(sheet_rows, DateRule(), "order_date")


def clean_statuses(sheet_rows: DataFrame) -> DataFrame:
    return _per_position(sheet_rows, StatusRule(), "status")


def unwrap_links(sheet_rows: DataFrame) -> DataFrame:
    return _per_position(sheet_rows, LinkRule(), "code")


def quarantine_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Selected sheet rows cleaned under the sheet's rules: passing values or the first error."""
    cleaned = sheet_row_rules(sheet.selected_sheet_rows(sheet_rows))
    return cleaned.select(
        "position",
        "ok",
        "error",
        F.col("c_customer_name").alias("customer_name"),
        F.col("c_insta_handle").alias("insta_handle"),
        F.col("c_order_date").alias("order_date"),
        F.col("c_paypal_reference").alias("paypal_reference"),
        F.col("c_variant_code").alias("variant_code"),
        F.col("c_quantity").alias("quantity"),
        F.col("c_unit_price").alias("unit_price"),
        F.col("c_status").alias("status"),
    )
