"""A copy of the shop's tables without anything that tells who bought, with every link kept.

Names, handles, references and addresses are replaced by values derived from them with a secret key that is
drawn for each copy and kept nowhere. So equal values stay equal in all tables, and nobody who guesses an
original can find its replacement. The key is part of the running job's plan: keep its event logs private.

Values keep what the order rules look at: blanks around them, a handle's leading '@' and capitals, whether
it can be a handle at all, and the order of payment references, in which stock is given out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions import text
from merchflow.functions.distributed import dense_index
from merchflow.sources.tables import ShopTables

PERSONAL = {
    "customers": ("customer_name", "insta_handle"),
    "order_entry": ("customer_name", "insta_handle", "paypal_reference", "error_note"),
    "shop_orders": ("paypal_reference",),
    "stakeholders": ("name", "email"),
}
LETTERS = "bcdfghjklmnprstv"  # one for each hexadecimal digit
BLANK = f"[{text.PY_WHITESPACE_CLASS}]*"

# Notes that quote no more than a variant code or a number; they stay.
HARMLESS_NOTE = (
    r"^(?:variant '[^']*': insufficient stock \([a-z0-9:, ]*\)|variant_id '[^']*' (?:not found in product_variants|does not exist)"
    r"|duplicate key value violates unique constraint \"\w+\"|(?:quantity|unit_price|order_date): [^'\"]*)\z"
)
QUOTING_NOTE = r"(?s)^(insta_handle: invalid characters in |paypal_reference )'.*'( already has an order)?\z"


def _invented(key: str, kind: str, value: Column, letters: int = 24) -> Column:
    """Letters that follow from the value and the key; 24 of them are 96 bits."""
    digits = F.sha2(F.concat(F.lit(f"{key} {kind} "), value), 256)
    return F.translate(F.substring(digits, 1, letters), "0123456789abcdef", LETTERS)


def _within_blanks(raw: Column, inner: Column) -> Column:
    """``inner`` between the blanks that surround ``raw``; null and blank values stay as they are."""
    before, after = F.regexp_extract(raw, f"^{BLANK}", 0), F.regexp_extract(raw, rf"{BLANK}\z", 0)
    return F.when(text.py_strip(raw) == "", raw).otherwise(F.concat(before, inner, after))


def _name(key: str, kind: str, raw: Column) -> Column:
    letters = _invented(key, kind, text.py_strip(raw))
    return _within_blanks(raw, F.initcap(F.concat(F.substring(letters, 1, 12), F.lit(" "), F.substring(letters, 13, 12))))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _handle(key: str, raw: Column) -> Column:
    """A handle that is accepted, changed by cleaning, and equal to another after it, as ``raw`` is."""
    stripped = text.py_strip(raw)
    handle, _ = text.handle_rule(raw)  # null if refused

    def accepted(seen: Column) -> Column:
        # what only the stored function refuses, a letter outside ASCII, stays a reason for it
        foreign = F.when(seen["handle"].rlike(text.ASCII_HANDLE_PATTERN), "").otherwise("é")
        plain = F.concat(_invented(key, "handle", seen["handle"]), foreign)
        return F.when(seen["bare"] == seen["handle"], plain).otherwise(
            _with(F.struct(plain.alias("plain"), _invented(key, "spelling", seen["bare"]).alias("spelling")), mixed)
        )

    def mixed(letters: Column) -> Column:
        plain, spelling = letters["plain"], letters["spelling"]
        return F.concat(
            F.upper(F.substring(plain, 1, 1)),
            F.array_join(
                F.transform(
                    F.sequence(F.lit(2), F.length(plain)),
                    lambda i: F.when(F.substr(spelling, i, F.lit(1)) < "j", F.upper(F.substr(plain, i, F.lit(1))))
                    .otherwise(F.substr(plain, i, F.lit(1))),
                ),
                "",
            ),
        )

    def refused(seen: Column) -> Column:
        normalized = F.lower(seen["bare"])
        spelling = F.upper(_invented(key, "spelling", seen["bare"]))
        return F.concat(F.lit("no handle "), _invented(key, "refused", normalized), F.when(seen["bare"] == normalized, "").otherwise(spelling))

    seen = F.struct(F.regexp_replace(stripped, "^@+", "").alias("bare"), handle.alias("handle"))
    made = _with(seen, lambda seen: F.when(seen["handle"].isNotNull(), accepted(seen)).otherwise(refused(seen)))
    return _within_blanks(raw, F.concat(F.regexp_extract(stripped, "^@*", 0), made))


def _note(raw: Column) -> Column:
    return (
        F.when((text.py_strip(raw) == "") | raw.rlike(HARMLESS_NOTE), raw)
        .when(raw.rlike(QUOTING_NOTE), F.regexp_replace(raw, QUOTING_NOTE, "$1'...'$2"))
        .when(raw.isNotNull(), F.lit("note withheld"))
    )


def _references(key: str, t: ShopTables) -> DataFrame:
    """Each payment reference without blanks around it, and its replacement; both have the same order."""
    used = t.order_entry.select("paypal_reference").unionByName(t.shop_orders.select("paypal_reference"))
    distinct = used.select(text.py_strip(F.col("paypal_reference")).alias("reference")).where("reference != ''").distinct()
    number = F.lpad(F.col("place").cast("string"), 12, "0")
    return dense_index(distinct, ["reference"], "place").select(
        "reference", F.concat(F.lit("R"), number, F.upper(_invented(key, "reference", F.col("reference")))).alias("invented")
    )


def anonymized(t: ShopTables, key: str) -> ShopTables:
    """The ten tables with invented values in the PERSONAL columns; null and blank values stay.

    Two spellings of one handle, or one reference with other blanks around it, still mean the same person or
    order. Error notes keep their wording without what they quote; notes of unknown wording are withheld.
    """
    references = _references(key, t)

    def with_references(df: DataFrame) -> DataFrame:
        own = text.py_strip(F.col("paypal_reference"))
        joined = df.join(references, own == F.col("reference"), "left")
        return joined.withColumn("paypal_reference", _within_blanks(F.col("paypal_reference"), F.col("invented"))).select(df.columns)

    people = {
        "customer_name": _name(key, "customer", F.col("customer_name")),
        "insta_handle": _handle(key, F.col("insta_handle")),
    }
    email = F.concat(_invented(key, "email", F.col("email")), F.lit("@example.org"))
    return t.replace(
        customers=t.customers.withColumns(people),
        order_entry=with_references(t.order_entry.withColumns(people | {"error_note": _note(F.col("error_note"))})),
        shop_orders=with_references(t.shop_orders),
        stakeholders=t.stakeholders.withColumns(
            {
                "name": _name(key, "stakeholder", F.col("name")),
                "email": F.when(text.py_strip(F.col("email")) == "", F.col("email")).otherwise(email),
            }
        ),
    )


def personal_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per row and personal column: table_name, column_name, row_id, value."""
    out = None
    for name, columns in PERSONAL.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("id").alias("row_id"), F.col(c).alias("value")) for c in columns])
        rows = tables[name].select(F.lit(name).alias("table_name"), F.inline(cells))
        out = rows if out is None else out.unionByName(rows)
    return out
