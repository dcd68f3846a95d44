"""Whole jobs: each reads the tables under a folder and returns its result as a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet`` per table.
Jobs that publish tables take ``store``, the folder of a lasting snapshot store. A run then starts
from the tables that the last run left there. Without it, each call publishes to a new folder under
the session's shared work folder and starts from ``root``.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.operators import (
    anonymize,
    audit,
    cleansing,
    corrections,
    customers,
    dashboard,
    history,
    intake,
    migration,
    promotion,
    reports,
    sheet_cleaning,
)
from merchflow.plans import incremental, publish, schedule
from merchflow.functions.distributed import materialize
from merchflow.session import fresh_work_path
from merchflow.sources import sheet
from merchflow.sources.snapshots import SnapshotStore
from merchflow.sources.tables import load_report, load_shop_tables, read_table
from merchflow.streaming import streams


def _tables(spark: SparkSession, root: str, *names: str):
    return load_shop_tables(spark, root, names=names or None)


def _publish(
    spark: SparkSession, name: str, tables: dict[str, DataFrame], changes: dict[str, tuple[dict, DataFrame]] | None = None
) -> tuple[SnapshotStore, str]:
    """Write one snapshot in a new folder for this run of job ``name``."""
    store = SnapshotStore(spark, fresh_work_path(spark, name))
    return store, store.publish(tables, name, changes=changes)


def _publish_changes(spark: SparkSession, name: str, t, run, table: str) -> None:
    """Write the rows of ``table`` that a promotion added or changed."""
    _publish(spark, name, {}, {table: (t.parts[table], publish.changed_rows(t, run)[table])})


def _store(spark: SparkSession, name: str, store: str | None) -> SnapshotStore:
    return SnapshotStore(spark, store or fresh_work_path(spark, name))


def _next_run(store: SnapshotStore, name: str) -> str:
    """A name that no other run has, also one that starts at the same moment."""
    return f"{name}-{store.version() + 1:06d}-{uuid.uuid4().hex[:8]}"


def _published_split(spark: SparkSession, name: str, cleaned: DataFrame) -> DataFrame:
    """Write clean and quarantined rows as two tables of one snapshot; return both read back."""
    cleaned = materialize(cleaned)
    good, bad = cleansing.split_quarantine(cleaned)
    store, path = _publish(spark, name, {"clean": good, "quarantined": bad})
    return store.read(path, "clean").unionByName(store.read(path, "quarantined"))


# Reports --------------------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "order_items", "shop_orders", "product_variants", "products")
    return reports.monthly_revenue(t)


def monthly_revenue_paid(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "order_items", "shop_orders", "product_variants", "products")
    return reports.monthly_revenue_paid(t)


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "order_items", "shop_orders", "product_variants", "products")
    return reports.sales_lines(t)


def join_split_rules(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(
        spark, root, "order_items", "shop_orders", "product_variants", "products", "profit_splits", "stakeholders"
    )
    return reports.join_split_rules(t)


def stakeholder_split(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(
        spark, root, "order_items", "shop_orders", "product_variants", "products", "profit_splits", "stakeholders"
    )
    return reports.stakeholder_split(t)


def dashboard_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "order_entry", "customers", "shop_orders", "order_items")
    return reports.dashboard_counts(t)


def stock_levels(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_levels(_tables(spark, root, "product_variants"))


def stock_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_overview(_tables(spark, root, "product_variants", "products"))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_catalog(_tables(spark, root, "products", "product_categories"))


def variant_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.variant_options(_tables(spark, root, "product_variants", "products"))


def queue_listing(spark: SparkSession, root: str) -> DataFrame:
    return reports.queue_listing(_tables(spark, root, "order_entry"))


def embed_lookups(spark: SparkSession, root: str) -> DataFrame:
    return reports.embed_lookups(_tables(spark, root, "shop_orders", "customers"))


def link_records(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_records(_tables(spark, root, "shop_orders", "order_items", "customers", "product_variants"))


def pickup_list(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "shop_orders", "customers", "order_items", "product_variants", "products")
    return reports.pickup_list(t)


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "products", "product_variants", "shop_orders", "order_items")
    return reports.product_sales(t)


def reconcile_splits(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(
        spark, root, "order_items", "shop_orders", "product_variants", "products", "profit_splits", "stakeholders"
    )
    return reports.reconcile_splits(t)


def returning_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, "customers", "shop_orders", "order_items", "product_variants", "products")
    return history.returning_customers(t)


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    return history.stock_history(_tables(spark, root, "product_variants", "order_items", "shop_orders", "restock_log"))


def suggest_codes(spark: SparkSession, root: str) -> DataFrame:
    return corrections.suggest_codes(_tables(spark, root, "order_entry", "product_variants"))


def reconcile_staging(spark: SparkSession, root: str) -> DataFrame:
    return corrections.reconcile_staging(_tables(spark, root, "order_entry", "shop_orders", "order_items", "product_variants"))


def merge_customers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge customers of one identity and move their orders; both tables are published together."""
    home = _store(spark, "merge_customers", store)

    def run(t) -> DataFrame:
        merged = materialize(customers.merge_customers(t))
        after = customers.tables_after(t, merged)
        changed = {n: getattr(after, n) for n in ("customers", "shop_orders")}
        home.publish(changed, _next_run(home, "merge-customers"), version=t.version)
        return merged

    return publish.on_newest_tables(home, _tables(spark, root, "customers", "shop_orders"), run)


# Loading ---------------------------------------------------------------------------------

def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_report(spark, root)


# Cleansing -------------------------------------------------------------------------------

def select_queue(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.select_queue(read_table(spark, root, "order_entry"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.clean_text(read_table(spark, root, "order_entry"))


def screen_text(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.screen_text(read_table(spark, root, "order_entry"))


def clean_handles(spark: SparkSession, root: str) -> DataFrame:
    return cleansing.clean_handles(read_table(spark, root, "order_entry"))


def quarantine_entries(spark: SparkSession, root: str) -> DataFrame:
    """Clean the queue; clean and quarantined rows are written, then returned together."""
    cleaned = cleansing.quarantine_entries(read_table(spark, root, "order_entry"))
    return _published_split(spark, "quarantine_entries", cleaned)


# Spreadsheet exports ---------------------------------------------------------------------

def ingest_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flags of every exported row; rows whose payload can't be read are written aside."""
    rows = read_table(spark, root, "sheet_rows")
    _publish(spark, "ingest_sheet_rows", {"unparsable_sheet_rows": sheet.unparsable_rows(rows)})
    return sheet.ingest_sheet_rows(rows)


def quarantine_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean the selected sheet rows; clean and quarantined rows are written, then returned."""
    cleaned = sheet_cleaning.quarantine_sheet_rows(read_table(spark, root, "sheet_rows"))
    return _published_split(spark, "quarantine_sheet_rows", cleaned)


def clean_quantities(spark: SparkSession, root: str) -> DataFrame:
    return sheet_cleaning.clean_quantities(read_table(spark, root, "sheet_rows"))


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    return sheet_cleaning.clean_prices(read_table(spark, root, "sheet_rows"))


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    return sheet_cleaning.clean_dates(read_table(spark, root, "sheet_rows"))


def clean_statuses(spark: SparkSession, root: str) -> DataFrame:
    return sheet_cleaning.clean_statuses(read_table(spark, root, "sheet_rows"))


def unwrap_links(spark: SparkSession, root: str) -> DataFrame:
    return sheet_cleaning.unwrap_links(read_table(spark, root, "sheet_rows"))


# Promotion -------------------------------------------------------------------------------

PROMOTION_INPUTS = ("order_entry", "customers", "shop_orders", "order_items", "product_variants")


def _promotion(spark: SparkSession, root: str, profile: str = "script", limit: int | None = None):
    t = _tables(spark, root, *PROMOTION_INPUTS)
    return t, promotion.promote_entries(t, profile, limit)


def _published_outcomes(store: SnapshotStore, t, run, name: str, key: str, extra: dict | None = None) -> DataFrame:
    path = publish.publish_promotion(store, t, run, _next_run(store, name), extra=extra)
    out = store.read(path, publish.OUTCOMES)
    return out.select(F.col("line_key").alias(key), "processed", "error_note", "order_number", "insta_handle")


def promote_orders(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Promote the staging queue (default rules), publish the new tables, return line outcomes.

    On a lasting store, a further run retries the rows that failed against the stock then left.
    """
    home = _store(spark, "promote_orders", store)
    return publish.on_newest_tables(
        home,
        _tables(spark, root, *PROMOTION_INPUTS),
        lambda t: _published_outcomes(home, t, promotion.promote_entries(t), "promote_orders", "entry_id"),
    )


def promote_orders_sql(spark: SparkSession, root: str, limit: int | None = None, store: str | None = None) -> DataFrame:
    home = _store(spark, "promote_orders_sql", store)

    def promote(t) -> DataFrame:
        run = promotion.promote_entries(t, "sql", limit)
        summary = {"run_summary": promotion.run_summary(run)}
        return _published_outcomes(home, t, run, "promote_orders_sql", "entry_id", summary)

    return publish.on_newest_tables(home, _tables(spark, root, *PROMOTION_INPUTS), promote)


def promote_sheet_rows(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Promote the sheet's open rows; publish the tables, each row's flag and note, and the new links.

    On a lasting store, rows that an earlier run promoted are left out of the next one.
    """
    home = _store(spark, "promote_sheet_rows", store)

    def promote(t) -> DataFrame:
        rows, flags = read_table(spark, root, "sheet_rows"), home.read_all("sheet_flags")
        if flags is not None:
            rows = rows.join(flags.filter("processed").select("position"), "position", "left_anti")
        run = promotion.promote_sheet(t, rows)
        added = promotion.tables_after(t, run).replace(
            shop_orders=run.new_orders.drop("handle", "orank"), order_items=run.new_items.drop("entry_key", "order_number")
        )
        new_flags = run.outcomes.select(F.col("line_key").alias("position"), "processed", "error_note")
        extra = {"links": reports.link_records(added), "sheet_flags": new_flags}
        return _published_outcomes(home, t, run, "promote_sheet_rows", "position", extra)

    baseline = _tables(spark, root, "customers", "shop_orders", "order_items", "product_variants")
    return publish.on_newest_tables(home, baseline, promote)


def update_sheet(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Promote the sheet's open rows and publish the sheet with their outcomes beside the shop's tables.

    On a lasting store, a run takes the sheet that the last one left.
    """
    home = _store(spark, "update_sheet", store)

    def promote(t) -> DataFrame:
        last = next((s["path"] for s in reversed(home.complete_snapshots()) if "sheet_rows" in s["row_counts"]), None)
        rows = home.read(last, "sheet_rows") if last else read_table(spark, root, "sheet_rows")
        run = promotion.promote_sheet(t, rows)
        outcomes = run.outcomes.select(F.col("line_key").alias("position"), "processed", "error_note")
        updated = materialize(sheet.updated_rows(rows, outcomes))
        extra = {"sheet_rows": updated.select(*rows.columns), "sheet_outcomes": updated.drop("exported_at")}
        path = publish.publish_promotion(home, t, run, _next_run(home, "update-sheet"), extra=extra)
        return home.read(path, "sheet_outcomes").select("position", "row_id", "outcome", "error_note", "payload")

    baseline = _tables(spark, root, "customers", "shop_orders", "order_items", "product_variants")
    return publish.on_newest_tables(home, baseline, promote)


def migrate_sheet(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take the sheet's handled sales and open rows over into the tables; each row's outcome."""
    home = _store(spark, "migrate_sheet", store)

    def migrate(t) -> DataFrame:
        made = migration.migrate_sheet(read_table(spark, root, "sheet_rows"), t)
        added = {n: (t.parts[n], getattr(made, n)) for n in ("customers", "shop_orders", "order_items", "order_entry")}
        outcomes = {"sheet_migration": made.outcomes}
        path = home.publish(outcomes, _next_run(home, "migrate_sheet"), changes=added, version=t.version)
        return home.read(path, "sheet_migration")

    return publish.on_newest_tables(home, _tables(spark, root, *PROMOTION_INPUTS), migrate)


def _queue_lines(spark: SparkSession, root: str) -> DataFrame:
    return promotion.script_lines(read_table(spark, root, "order_entry"))


def group_orders(spark: SparkSession, root: str) -> DataFrame:
    return promotion.grouped_orders(_queue_lines(spark, root))


def resolve_variants(spark: SparkSession, root: str) -> DataFrame:
    return promotion.resolved_variants(_queue_lines(spark, root), read_table(spark, root, "product_variants"))


def reject_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    return promotion.duplicate_orders(_queue_lines(spark, root), read_table(spark, root, "shop_orders"))


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    return promotion.order_verdicts(_promotion(spark, root)[1])


def explain_rejections(spark: SparkSession, root: str) -> DataFrame:
    return promotion.rejection_reasons(_promotion(spark, root)[1])


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    t, run = _promotion(spark, root)
    return promotion.customers_after(t, run)


def assign_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return promotion.order_numbers(_promotion(spark, root)[1])


def build_orders(spark: SparkSession, root: str) -> DataFrame:
    t, run = _promotion(spark, root)
    _publish_changes(spark, "build_orders", t, run, "shop_orders")
    return promotion.order_headers(run)


def build_order_items(spark: SparkSession, root: str) -> DataFrame:
    t, run = _promotion(spark, root)
    _publish_changes(spark, "build_order_items", t, run, "order_items")
    return promotion.order_item_rows(run)


def decrement_stock(spark: SparkSession, root: str) -> DataFrame:
    t, run = _promotion(spark, root)
    _publish(spark, "decrement_stock", {"product_variants": run.stock})
    return promotion.stock_after(run)


def mark_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t, run = _promotion(spark, root)
    _publish_changes(spark, "mark_outcomes", t, run, "order_entry")
    return promotion.entry_flags(t, run)


def limit_order_groups(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    queue = cleansing.select_queue(read_table(spark, root, "order_entry"))
    return promotion.limit_order_groups(queue, n).select(F.col("id").alias("entry_id"), "paypal_reference")


def stock_after_promotion(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, *PROMOTION_INPUTS, "products")
    return dashboard.stock_after_promotion(t)


def stock_after_promotion_sql(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, *PROMOTION_INPUTS, "products")
    return dashboard.stock_after_promotion(t, "sql")


def restock_needs(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.restock_needs(_tables(spark, root, *PROMOTION_INPUTS, "products", "restock_log"))


def run_summary_limited(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return dashboard.limited_runs(_tables(spark, root, *PROMOTION_INPUTS), n)


def run_summary(spark: SparkSession, root: str, limit: int | None = None, cap: int | None = None) -> DataFrame:
    return dashboard.run_summary(_tables(spark, root, *PROMOTION_INPUTS), limit, cap)


def promote_incremental(spark: SparkSession, root: str, runs: int = 4, store: str | None = None) -> DataFrame:
    """Promote in ``runs`` arrival windows spanning the queue, each run published as a snapshot.

    On a lasting store, windows that are done are skipped.
    """
    t = _tables(spark, root, *PROMOTION_INPUTS)
    return incremental.promote_incremental(_store(spark, "promote_incremental", store), t, incremental.even_cutoffs(t.order_entry, runs))


# Dashboard documents ---------------------------------------------------------------------

def export_json(spark: SparkSession, root: str) -> DataFrame:
    """The paid monthly report as one JSON document, written to a folder and read back."""
    t = _tables(spark, root, "order_items", "shop_orders", "product_variants", "products")
    path = fresh_work_path(spark, "export_json")
    dashboard.monthly_paid_json(t).coalesce(1).write.text(path)
    return spark.read.text(path).select(F.col("value").alias("doc"))


def dashboard_metadata_json(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.metadata_json(_tables(spark, root, "order_entry", "customers", "shop_orders", "order_items"))


# Intake ----------------------------------------------------------------------------------

INTAKE_INPUTS = ("product_variants", "products", "order_entry")


def prefill_prices(spark: SparkSession, root: str) -> DataFrame:
    return intake.prefill_prices(read_table(spark, root, "intake_requests"), _tables(spark, root, *INTAKE_INPUTS))


def validate_intake(spark: SparkSession, root: str) -> DataFrame:
    return intake.validate_intake(read_table(spark, root, "intake_requests"), _tables(spark, root, *INTAKE_INPUTS))


def append_entries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append valid submissions to the staging queue (one snapshot); return the appended rows.

    On a lasting store, submissions that it has appended are left out.
    """
    home = _store(spark, "append_entries", store)

    def append(t) -> DataFrame:
        requests, appended = read_table(spark, root, "intake_requests"), home.read_all("appended_entries")
        if appended is not None:
            requests = requests.join(appended.select("request_id"), "request_id", "left_anti")
        rows = materialize(intake.append_entries(requests, t))
        added = {"order_entry": (t.parts["order_entry"], rows.drop("request_id"))}
        path = home.publish({"appended_entries": rows}, _next_run(home, "append_entries"), changes=added, version=t.version)
        return home.read(path, "appended_entries").drop("id")

    return publish.on_newest_tables(home, _tables(spark, root, *INTAKE_INPUTS), append)


def intake_orders(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Prefill, validate and stage submissions; the queue and every verdict are published together.

    On a lasting store, accepted forms join the queue that the next promotion there reads, and forms
    that the store has handled are left out.
    """
    home = _store(spark, "intake_orders", store)
    requests = read_table(spark, root, "intake_requests")
    path = schedule.intake_run(home, _tables(spark, root, *INTAKE_INPUTS), requests, lambda: _next_run(home, "intake"))
    return home.read(path, schedule.HANDLED)


def scheduled_runs(
    spark: SparkSession, root: str, store: str | None = None, run_times: list[int] | None = None, stop_after: int | None = None
) -> DataFrame:
    """Take in forms and promote the queue at each run time, on one lasting store; one log row per run.

    Run times are microseconds since 1970, by default the end of each quarter in which something arrived.
    """
    baseline = _tables(spark, root, *PROMOTION_INPUTS, "products")
    requests = read_table(spark, root, "intake_requests")
    times = run_times or schedule.quarter_ends(baseline.order_entry, requests)
    return schedule.scheduled_runs(_store(spark, "scheduled_runs", store), baseline, requests, times, stop_after)


def overlapping_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Two promotions and one intake at the same time on one store; the final state of every line and form."""
    home = _store(spark, "overlapping_runs", store)
    baseline = _tables(spark, root, *PROMOTION_INPUTS, "products")
    requests = read_table(spark, root, "intake_requests")
    return schedule.overlapping_runs(home, baseline, requests, lambda name: _next_run(home, name))


def enforce_row_caps(spark: SparkSession, root: str, intake_cap: int = 50, order_cap: int = 100) -> DataFrame:
    t = _tables(spark, root, "product_variants", "order_entry", "shop_orders")
    return intake.enforce_row_caps(read_table(spark, root, "intake_requests"), t, intake_cap, order_cap)


def append_restocks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Check the table's records as incoming ones and append the accepted ones to the store's log.

    Stock is never touched. The log is empty in a new store; a record it has isn't appended again.
    """
    t = _tables(spark, root, "restock_log", "product_variants")
    home = _store(spark, "append_restocks", store)

    def append(log) -> DataFrame:
        checked = intake.append_restocks(t.restock_log, t.product_variants)
        so_far = log.parts.get("restock_log", {"input": None, "snapshots": []})
        added = {"restock_log": (so_far, intake.new_restocks(log.restock_log, checked))}
        path = home.publish({"restock_checks": checked}, _next_run(home, "append-restocks"), changes=added, version=log.version)
        return home.read(path, "restock_checks").select("id", "ok", "error", "restocked_at")

    return publish.on_newest_tables(home, t.replace(restock_log=t.restock_log.limit(0)), append)


def intake_then_promote(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """Stage form submissions, then promote under the stored-function rules; the run's summary."""
    t = _tables(spark, root, *PROMOTION_INPUTS, "products")
    _, new_rows = intake.intake(read_table(spark, root, "intake_requests"), t)
    new_rows = materialize(new_rows)  # most later steps read the staging table
    enlarged = intake.with_appended(t, new_rows)
    run = promotion.promote_entries(enlarged, "sql", limit)
    after = promotion.tables_after(enlarged, run)
    store = SnapshotStore(spark, fresh_work_path(spark, "intake_then_promote"))
    dashboard_views = {
        "run_summary": promotion.run_summary(run),
        "dashboard_counts": reports.dashboard_counts(after),
        "queue_listing": reports.queue_listing(after),
    }
    arrived = new_rows.drop("request_id")
    path = publish.publish_promotion(store, t, run, "intake-then-promote", extra=dashboard_views, arrived=arrived)
    return store.read(path, "run_summary")


# Audits ----------------------------------------------------------------------------------

def audit_values(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_values(_tables(spark, root))


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_unique(_tables(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_foreign_keys(_tables(spark, root))


def audit_split_ratios(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_split_ratios(_tables(spark, root, "profit_splits"))


# Snapshots -------------------------------------------------------------------------------

def write_tables(spark: SparkSession, root: str, store: str | None = None, run_id: str = "promotion") -> DataFrame:
    """Promote, then publish the five changed tables as one snapshot; their row counts.

    A run that the store already has isn't written again.
    """
    t, run = _promotion(spark, root)
    after = promotion.tables_after(t, run)
    tables = {n: getattr(after, n) for n in publish.CHANGED_BY_PROMOTION}
    return publish.write_tables(_store(spark, "write_tables", store), tables, run_id)


def anonymize_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write a copy of all ten tables that names nobody; every invented value, read back from it.

    The newest snapshot of the store is a folder of tables that all jobs can read. The tables under ``root``
    are only read.
    """
    home = _store(spark, "anonymize_tables", store)
    copy = anonymize.anonymized(_tables(spark, root), secrets.token_hex(32)).as_dict()
    path = home.publish(copy, _next_run(home, "anonymized"))
    return anonymize.personal_values({name: home.read(path, name) for name in anonymize.PERSONAL})


def reset_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return publish.reset_tables(_store(spark, "reset_tables", store), _tables(spark, root))


# Streams ---------------------------------------------------------------------------------
# ``store`` is the folder a stream keeps its results and progress in; a later call resumes there.

def stream_quarantine_entries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    out = store or fresh_work_path(spark, "stream_quarantine_entries")
    source, glob = streams.table_source(spark, root, "order_entry")
    return streams.stream_quarantine_entries(spark, source, out, glob=glob)


def stream_intake_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    out = store or fresh_work_path(spark, "stream_intake_requests")
    catalog = _tables(spark, root, *INTAKE_INPUTS)
    source, glob = streams.table_source(spark, root, "intake_requests")
    return streams.stream_intake_requests(spark, source, catalog, out, glob=glob)


def stream_promote_entries(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    work = store or fresh_work_path(spark, "stream_promote_entries")
    baseline = _tables(spark, root, "customers", "shop_orders", "order_items", "product_variants")
    source, glob = streams.table_source(spark, root, "order_entry")
    home = SnapshotStore(spark, f"{work}/store")
    return streams.stream_promote_entries(spark, source, baseline, home, f"{work}/_checkpoint", glob=glob)
