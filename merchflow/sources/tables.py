"""Reading the shop's tables with declared schemas.

Each table is one Parquet dataset named after it (``<root>/<name>.parquet``). Columns are read
by name, cast to the declared type with ANSI casts (an uncastable value fails the job), extra
columns are ignored and an absent column takes its declared default.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchflow.sources import schemas

# Defaults the schema declares for columns a writer may leave out.
# A callable receives the run's as-of timestamp.
DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"procurement_price": 0},
    "product_variants": {"current_stock": 0},
    "shop_orders": {"status": "pending"},
    "order_entry": {
        "status": "paid",
        "processed": False,
        "created_at": lambda as_of: F.lit(as_of).cast(T.TimestampType()),
    },
    "restock_log": {"restocked_at": lambda as_of: F.to_date(F.lit(as_of).cast(T.TimestampType()))},
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def resolve_as_of(as_of: dt.datetime | None) -> dt.datetime:
    """The run's as-of time: the given one, else the clock (UTC)."""
    if as_of is not None:
        return as_of
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _default_column(table: str, field: T.StructField, as_of: dt.datetime) -> Column:
    default = DEFAULTS.get(table, {}).get(field.name)
    if callable(default):
        return default(as_of).cast(field.dataType)
    return F.lit(default).cast(field.dataType)


def conform(
    df: DataFrame, table: str, schema: T.StructType, as_of: dt.datetime | None = None
) -> DataFrame:
    """Project ``df`` onto the declared schema: cast present columns, default absent ones."""
    as_of = resolve_as_of(as_of)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source_type = df.schema[field.name].dataType
            col = F.col(field.name)
            cols.append((col if source_type == field.dataType else col.cast(field.dataType)).alias(field.name))
        else:
            cols.append(_default_column(table, field, as_of).alias(field.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession, root: str, name: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Read one table or raw input by name with its declared schema."""
    schema = schemas.ALL_SCHEMAS[name]
    raw = spark.read.parquet(table_path(root, name))
    return conform(raw, name, schema, as_of)


@dataclasses.dataclass(frozen=True)
class ShopTables:
    """The ten stored tables of the shop as DataFrames.

    ``parts`` says where the rows of a table lie, for tables read as stored, and ``version`` is the number
    of the snapshot they were read from (see ``snapshots``).
    """

    stakeholders: DataFrame
    product_categories: DataFrame
    customers: DataFrame
    products: DataFrame
    product_variants: DataFrame
    profit_splits: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    restock_log: DataFrame
    order_entry: DataFrame
    parts: dict[str, dict] = dataclasses.field(default_factory=dict)
    version: int | None = None

    def replace(self, parts: dict[str, dict] | None = None, **changes) -> "ShopTables":
        kept = {name: p for name, p in self.parts.items() if name not in changes}
        return dataclasses.replace(self, parts=kept | (parts or {}), **changes)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.SHOP_TABLES}


def load_shop_tables(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | None = None,
    names: Iterable[str] | None = None,
) -> ShopTables:
    """Read the ten tables under ``root``. Tables not in ``names`` come back empty."""
    wanted = set(names) if names is not None else set(schemas.SHOP_TABLES)
    frames = {}
    for name, schema in schemas.SHOP_TABLES.items():
        if name in wanted:
            frames[name] = read_table(spark, root, name, as_of)
        else:
            frames[name] = spark.createDataFrame([], schema)
    return ShopTables(**frames, parts={name: {"input": table_path(root, name), "snapshots": []} for name in wanted})


def load_report(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """One row per table: its name and row count, failing if a value cannot take its type.

    Each cast is checked with ``try_cast`` beside the count, so the validation survives the
    column pruning that would otherwise drop unused casts from a plain count.
    """
    as_of = resolve_as_of(as_of)
    reports = []
    for name, schema in schemas.SHOP_TABLES.items():
        raw = spark.read.parquet(table_path(root, name))
        present = set(raw.columns)
        bad_terms = [
            F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
            for f in schema.fields
            if f.name in present and raw.schema[f.name].dataType != f.dataType
        ]
        bad = F.count_if(_any(bad_terms)) if bad_terms else F.lit(0).cast("bigint")
        summary = raw.agg(F.count(F.lit(1)).alias("row_count"), bad.alias("bad"))
        reports.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.when(
                    F.col("bad") > 0,
                    F.raise_error(F.concat(F.lit(f"{name}: "), F.col("bad").cast("string"),
                                           F.lit(" values do not fit the declared types"))),
                ).otherwise(F.col("row_count")).cast("bigint").alias("row_count"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _any(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out
