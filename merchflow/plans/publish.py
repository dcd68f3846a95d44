"""Publishing runs as snapshots and reading the shop's current state back.

A promotion changes five tables together (customers, shop_orders, order_items,
product_variants and the staging flags); they are published as one snapshot with the run's
outcomes. The current state of a table is its copy in the newest complete snapshot that holds
it, else the baseline table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators import promotion
from merchflow.sources import schemas
from merchflow.sources.snapshots import SnapshotStore, StaleTables, table_counts
from merchflow.sources.tables import ShopTables

CHANGED_BY_PROMOTION = ("customers", "shop_orders", "order_items", "product_variants", "order_entry")
OUTCOMES = "promotion_outcomes"
MOST_PARTS = 32  # snapshots that a table may lie in before it is written whole again
Result = TypeVar("Result")


def current_tables(store: SnapshotStore, baseline: ShopTables) -> ShopTables:
    """Each table from the newest complete snapshot holding it, else from ``baseline``."""
    chosen: dict[str, DataFrame] = {}
    parts: dict[str, dict] = {}
    snapshots = store.complete_snapshots()
    for snap in reversed(snapshots):
        for name in snap["row_counts"]:
            if name in schemas.SHOP_TABLES and name not in chosen:
                chosen[name] = store.read(snap["path"], name)
                parts[name] = store.parts(snap, name)
    return baseline.replace(parts=parts, version=snapshots[-1]["sequence"] if snapshots else 0, **chosen)


def on_newest_tables(
    store: SnapshotStore, baseline: ShopTables, run: Callable[[ShopTables], Result], first: ShopTables | None = None
) -> Result:
    """Do ``run``, which reads the given tables and publishes, and repeat it if another run published meanwhile.

    Each repeat starts from the tables then left, so runs at the same time end as if they had come one
    after another. One of them always gets through. ``first`` are the tables of the first attempt.
    """
    t = first or current_tables(store, baseline)
    while True:
        try:
            return run(t)
        except StaleTables:
            t = current_tables(store, baseline)


def changed_rows(t: ShopTables, run: promotion.Promotion, arrived: DataFrame | None = None) -> dict[str, DataFrame]:
    """The rows that a run adds to customers, orders and items, and the staging rows it changes.

    ``arrived`` holds staging rows that ``t`` lacks; they are all among the changed ones.
    """
    rows = {
        "customers": run.new_customers,
        "shop_orders": run.new_orders.drop("handle", "orank"),
        "order_items": run.new_items.drop("entry_key", "order_number"),
    }
    if run.profile.name != "sheet":
        selected = run.outcomes.select(F.col("line_key").alias("id"))
        entries = t.order_entry if arrived is None else t.order_entry.unionByName(arrived)
        rows["order_entry"] = promotion.changed_entries(entries, run.outcomes)
        if arrived is not None:
            rows["order_entry"] = rows["order_entry"].unionByName(arrived.join(selected, "id", "left_anti"))
    return rows


def publish_promotion(
    store: SnapshotStore,
    t: ShopTables,
    run: promotion.Promotion,
    run_id: str,
    facts: dict | None = None,
    extra: dict[str, DataFrame] | None = None,
    arrived: DataFrame | None = None,
) -> str:
    """Publish the changed tables, the line outcomes and any ``extra`` tables as one snapshot.

    Of tables that ``t`` read as stored, only new and changed rows are written. A table is written
    whole when its place is unknown or its rows have come to lie in many snapshots.
    """
    tables = {"product_variants": run.stock}
    whole = []
    changes = {}
    for name, rows in changed_rows(t, run, arrived).items():
        if name in t.parts and len(t.parts[name]["snapshots"]) < MOST_PARTS:
            changes[name] = (t.parts[name], rows)
        else:
            whole.append(name)
    if whole:
        entries = t.order_entry if arrived is None else t.order_entry.unionByName(arrived)
        after = promotion.tables_after(t.replace(order_entry=entries), run)
        tables |= {name: getattr(after, name) for name in whole}
    tables[OUTCOMES] = run.outcomes.select(
        "line_key", "processed", "error_note", "order_number", "insta_handle"
    )
    tables.update(extra or {})
    return store.publish(tables, run_id, {"profile": run.profile.name, "rounds": run.rounds, **(facts or {})}, changes, t.version)


def write_tables(store: SnapshotStore, tables: dict[str, DataFrame], run_id: str) -> DataFrame:
    """Publish ``tables`` as one snapshot (once per run id); row counts read back from it."""
    path = store.publish(tables, run_id)
    return table_counts(store.spark, path, list(tables))


def reset_tables(store: SnapshotStore, baseline: ShopTables, run_id: str = "reset") -> DataFrame:
    """Publish all ten baseline tables as the newest snapshot, with the ids that come next.

    Later runs number new rows from the maxima of these tables, so ids and order numbers
    continue from the baseline. Resetting again publishes the same contents.
    """
    spark = store.spark
    tables = baseline.as_dict()
    next_ids = {}
    for name, df in tables.items():
        next_ids[name] = df.selectExpr("coalesce(max(id), 0) + 1 AS n").first()["n"]
    next_ids["order_number"] = baseline.shop_orders.selectExpr("coalesce(max(order_id), 1000) + 1 AS n").first()["n"]
    seq = len(store.complete_snapshots())
    path = store.publish(tables, f"{run_id}-{seq:06d}", {"next_ids": next_ids})
    return table_counts(spark, path, list(tables))


def latest_outcomes(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Each staged line's outcome from the last run that selected it."""
    outcomes = store.read_all(OUTCOMES)
    if outcomes is None:
        return spark.createDataFrame(
            [], "line_key bigint, processed boolean, error_note string, order_number bigint, insta_handle string"
        )
    last = outcomes.groupBy("line_key").agg(
        F.max_by(F.struct("processed", "error_note", "order_number", "insta_handle"), "_sequence").alias("o")
    )
    return last.select("line_key", "o.processed", "o.error_note", "o.order_number", "o.insta_handle")
