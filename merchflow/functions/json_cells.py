"""Loosely typed JSON cells of spreadsheet exports.

A payload is parsed once into a VARIANT; each declared member is taken out as its own VARIANT
and classified by the JSON type it holds, in Python's vocabulary (``str``, ``int``, ``float``,
``bool``, ``list``, ``dict``), because error messages name values the way Python prints them.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "missing"
NULL = "null"


def parse_payload(payload: Column) -> Column:
    """Parse JSON text into a VARIANT; unparsable text gives NULL."""
    return F.try_parse_json(payload)


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def member(variant: Column, name: str) -> Column:
    """A top-level member as a VARIANT; SQL NULL when absent, a variant null when JSON null."""
    return F.variant_get(variant, f"$.{name}", "variant")


def element(variant: Column, index: int) -> Column:
    return F.variant_get(variant, f"$[{index}]", "variant")


def kind(cell: Column) -> Column:
    """The Python type a JSON value loads as, or 'missing' / 'null'."""
    return kind_from_schema(cell, F.schema_of_variant(cell))


def kind_from_schema(cell: Column, schema: Column) -> Column:
    """``kind`` given the cell's ``schema_of_variant``, computed once by the caller."""
    return (
        F.when(cell.isNull(), F.lit(MISSING))
        .when(schema == "VOID", F.lit(NULL))
        .when(schema == "STRING", F.lit("str"))
        .when(schema == "BOOLEAN", F.lit("bool"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(schema.startswith("ARRAY"), F.lit("list"))
        .when(schema.startswith("OBJECT"), F.lit("dict"))
        .otherwise(F.lit("str"))
    )


def as_string(cell: Column) -> Column:
    return F.try_variant_get(cell, "$", "string")


# Members whose error messages print the raw cell.
RAW_MEMBERS = ("order_date", "variant_id", "quantity", "unit_price")
_RAW_TYPE = T.StructType([T.StructField(m, T.StringType(), True) for m in RAW_MEMBERS])


@F.pandas_udf(_RAW_TYPE)
def _member_reprs(payload: pd.Series) -> pd.DataFrame:
    """Python's repr of the raw members of a JSON object (NULL input gives NULLs)."""
    rows = []
    for text in payload:
        if text is None:
            rows.append((None,) * len(RAW_MEMBERS))
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            rows.append((None,) * len(RAW_MEMBERS))
            continue
        rows.append(tuple(repr(doc[m]) if m in doc else None for m in RAW_MEMBERS))
    return pd.DataFrame(rows, columns=list(RAW_MEMBERS), dtype="object")


def python_reprs(payload: Column, needed: Column) -> Column:
    """Python-rendered raw cells of the rows where ``needed``; NULLs elsewhere.

    Floats (shortest repr), lists and objects (single quotes, key order as written) are printed by
    Python itself, in Arrow batches.
    """
    return _member_reprs(F.when(needed, payload))


def python_text(cell: Column, cell_kind: Column, rendered: Column) -> Column:
    """The cell as Python's ``f'{value}'`` prints it; ``rendered`` is its python_reprs field."""
    return (
        F.when(cell_kind == "str", as_string(cell))
        .when(cell_kind.isin(MISSING, NULL), F.lit("None"))
        .when(cell_kind == "bool", F.when(F.try_variant_get(cell, "$", "boolean"), "True").otherwise("False"))
        .when(cell_kind == "int", as_string(cell))
        .otherwise(rendered)
    )


@F.pandas_udf(T.StringType())
def with_outcome(payload: pd.Series, processed: pd.Series, note: pd.Series) -> pd.Series:
    """JSON objects with ``processed`` set to 1 or 0, and ``error_note`` to the note unless it is NULL.

    Python rewrites the text, so that other members keep their values whatever their type.
    """
    changed = []
    for text, done, message in zip(payload, processed, note):
        row = json.loads(text) | {"processed": int(done)}
        changed.append(json.dumps(row | ({"error_note": message} if isinstance(message, str) else {})))
    return pd.Series(changed, dtype="object")
