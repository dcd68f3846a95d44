"""Incremental promotion: repeated runs over a growing staging queue.

Run ``i`` promotes the rows created up to cut-off ``t_i`` that are still unprocessed, against
the tables left by run ``i - 1``. Each run publishes a complete snapshot whose marker records
its cut-off; a run whose snapshot already exists is skipped, so stopping and restarting, or
repeating a finished sequence, gives the same tables as one uninterrupted sequence. State lives
in the tables themselves: no streaming state store or watermark is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators import promotion
from merchflow.plans.publish import current_tables, latest_outcomes, publish_promotion
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import ShopTables


def run_id_for(index: int, cutoff: dt.datetime) -> str:
    return f"cutoff-{index:04d}-{cutoff:%Y%m%dT%H%M%S%f}"


def promote_incremental(
    store: SnapshotStore,
    baseline: ShopTables,
    cutoffs: list[dt.datetime],
    profile: str = "script",
    stop_after: int | None = None,
) -> DataFrame:
    """Run the cut-offs in order, skipping completed ones; return each selected row's state.

    ``stop_after`` ends the sequence early after that many runs of this call (a planned stop);
    calling again resumes from the last complete snapshot.
    """
    if list(cutoffs) != sorted(cutoffs):
        raise ValueError("cut-off times must ascend")
    done = 0
    for index, cutoff in enumerate(cutoffs):
        run_id = run_id_for(index, cutoff)
        if store.find(run_id) is not None:
            continue
        if stop_after is not None and done >= stop_after:
            break
        t = current_tables(store, baseline)
        run = promotion.promote_entries(t, profile, arrived_by=cutoff)
        publish_promotion(store, t, run, run_id, {"cutoff": cutoff.isoformat(), "index": index})
        done += 1
    return selected_states(store.spark, store)


def selected_states(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """entry_id, processed, error_note, order_number for every row any run selected."""
    last = latest_outcomes(spark, store)
    return last.select(F.col("line_key").alias("entry_id"), "processed", "error_note", "order_number")


def even_cutoffs(order_entry: DataFrame, runs: int = 4) -> list[dt.datetime]:
    """``runs`` cut-offs splitting the queue's arrival span evenly; the last is its end."""
    queue = promotion.select_queue(order_entry)
    span = queue.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).first()
    if span["lo"] is None:
        return []
    lo, hi = span["lo"], span["hi"]
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]
