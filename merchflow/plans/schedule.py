"""The shop run from one lasting store: order forms come in, the queue is promoted, run after run.

Forms join the same staging table that promotion reads, and every form's verdict is published with the
tables. So a form is handled once, whatever is stopped, repeated or running at the same time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.functions.distributed import dense_index, materialize
from merchflow.operators import intake, promotion
from merchflow.plans.publish import current_tables, latest_outcomes, on_newest_tables, publish_promotion
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import ShopTables

HANDLED = "intake_results"  # request_id, accepted, error of each form that a snapshot's run handled
STAGED = "staged_requests"  # request_id, id: the order_entry row of each accepted form
RUN_LOG = "run_log"


def not_handled(store: SnapshotStore, requests: DataFrame) -> DataFrame:
    """The forms that no run published in ``store`` has handled."""
    handled = store.read_all(HANDLED)
    return requests if handled is None else requests.join(handled.select("request_id"), "request_id", "left_anti")


def take_in(store: SnapshotStore, t: ShopTables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each new form's verdict, and the accepted ones as staging rows numbered in order of arrival."""
    results, rows = intake.intake(not_handled(store, requests), t)
    top = t.order_entry.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    rows = dense_index(rows.drop("id"), ["created_at", "request_id"], "id", start=top + 1)
    return materialize(results), materialize(rows.select("request_id", *t.order_entry.columns))


def intake_run(store: SnapshotStore, baseline: ShopTables, requests: DataFrame, name: Callable[[], str], first: ShopTables | None = None) -> str:
    """Handle new forms and append the accepted ones to the store's staging table; the snapshot's path."""

    def run(t: ShopTables) -> str:
        results, rows = take_in(store, t, requests)
        changes = {"order_entry": (t.parts["order_entry"], rows.drop("request_id"))}
        extra = {HANDLED: results, STAGED: rows.select("request_id", "id")}
        return store.publish(extra, name(), changes=changes, version=t.version)

    return on_newest_tables(store, baseline, run, first)


# Runs by the calendar -------------------------------------------------------------------------

def _quarter_end(instant: Column) -> Column:
    """The first microsecond after the instant's UTC quarter, counted from 1970."""
    zone = F.current_timezone()
    end = F.date_trunc("quarter", F.to_utc_timestamp(instant, zone)) + F.expr("interval 3 months")
    return F.unix_micros(F.from_utc_timestamp(end, zone))


def quarter_ends(order_entry: DataFrame, requests: DataFrame) -> list[int]:
    """The ends of all UTC quarters with a form or a queued row, as microseconds since 1970."""
    queued = promotion.select_queue(order_entry).select(_quarter_end(F.col("created_at")).alias("end"))
    ends = queued.unionByName(requests.select(_quarter_end(F.col("submitted_at")).alias("end"))).distinct()
    return sorted(row["end"] for row in ends.collect() if row["end"] is not None)


def _log_row(run_at: Column, results: DataFrame, run: promotion.Promotion) -> DataFrame:
    """What one run did, as one row."""

    def total(rows: DataFrame, **sums: Column) -> DataFrame:
        return rows.agg(*[F.coalesce(value, F.lit(0)).alias(name) for name, value in sums.items()])

    parts = [
        total(results, forms_accepted=F.count_if("accepted"), forms_rejected=F.count_if(~F.col("accepted"))),
        total(run.outcomes, lines_promoted=F.count_if("processed"), lines_failed=F.count_if(~F.col("processed"))),
        total(run.new_orders, orders_added=F.count(F.lit(1))),
        total(run.new_customers, customers_added=F.count(F.lit(1))),
        total(run.new_items, units_sold=F.sum("quantity"), revenue=F.sum(F.col("quantity") * F.col("unit_price"))),
    ]
    row = parts[0].select(run_at.alias("run_at"), "*")
    for part in parts[1:]:  # each has exactly one row
        row = row.select("*", *[part.select(name).scalar().alias(name) for name in part.columns])
    return row.withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))


def scheduled_runs(
    store: SnapshotStore, baseline: ShopTables, requests: DataFrame, run_times: list[int], stop_after: int | None = None
) -> DataFrame:
    """One run for each of the ascending ``run_times`` (microseconds since 1970); the log of all runs.

    A run handles the forms received before its time that no earlier run has handled, then promotes all
    queued rows created before it. Its tables, verdicts and log are published together, so a run found in
    the store is done and is skipped. ``stop_after`` ends this call after that many runs.
    """
    done = {s["run_id"] for s in store.complete_snapshots()}
    left = [t for t in sorted(run_times) if f"scheduled-{t}" not in done]
    for micros in left[:stop_after]:
        run_at = F.timestamp_micros(F.lit(micros))

        def run(t: ShopTables, run_id: str = f"scheduled-{micros}", run_at: Column = run_at, micros: int = micros) -> str:
            results, arrived = take_in(store, t, requests.where(F.col("submitted_at") < run_at))
            arrived_rows = arrived.drop("request_id")
            entries = t.order_entry.unionByName(arrived_rows)
            promoted = promotion.promote_entries(t.replace(order_entry=entries), arrived_by=F.timestamp_micros(F.lit(micros - 1)))
            extra = {HANDLED: results, STAGED: arrived.select("request_id", "id"), RUN_LOG: _log_row(run_at, results, promoted)}
            return publish_promotion(store, t, promoted, run_id, extra=extra, arrived=arrived_rows)

        on_newest_tables(store, baseline, run)
    log = store.read_all(RUN_LOG)
    if log is None:
        return store.spark.createDataFrame([], LOG_SCHEMA)
    return log.drop("_sequence")


LOG_SCHEMA = (
    "run_at timestamp, forms_accepted bigint, forms_rejected bigint, lines_promoted bigint, lines_failed bigint, "
    "orders_added bigint, customers_added bigint, units_sold bigint, revenue decimal(38,2)"
)


# Runs at the same time --------------------------------------------------------------------------

def overlapping_runs(store: SnapshotStore, baseline: ShopTables, requests: DataFrame, name: Callable[[str], str]) -> DataFrame:
    """Two promotions and one intake, started together on one store; each row's final state.

    Promotion takes only lines that the staging table held at the start. One row per line queued then
    (``queue``) and per form taken in (``form``).
    """
    start = current_tables(store, baseline)
    last = start.order_entry.agg(F.max("id")).first()[0]  # rows that come later get higher ids
    queued = materialize(promotion.select_queue(start.order_entry).select("id"))

    def promote(t: ShopTables) -> str:
        before = t.replace(order_entry=t.order_entry.filter(F.col("id") <= F.lit(last)))
        return publish_promotion(store, t, promotion.promote_entries(before), name("promotion"))

    jobs = [
        lambda: on_newest_tables(store, baseline, promote, start),
        lambda: on_newest_tables(store, baseline, promote, start),
        lambda: intake_run(store, baseline, requests, lambda: name("intake"), start),
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        paths = [future.result() for future in [pool.submit(job) for job in jobs]]

    final = current_tables(store, baseline).order_entry.select("id", "processed", "error_note")
    forms = store.read(paths[2], STAGED).select(F.lit("form").alias("source"), F.col("request_id").alias("source_id"), "id")
    numbers = latest_outcomes(store.spark, store).select(F.col("line_key").alias("id"), "order_number")
    rows = queued.select(F.lit("queue").alias("source"), F.col("id").alias("source_id"), "id").unionByName(forms)
    return rows.join(final, "id").join(numbers, "id", "left").select("source", "source_id", "processed", "error_note", "order_number")
