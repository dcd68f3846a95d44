"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement lives beside its query's code as a top-level constant; this module only
collects them by query name. Tables are expected as views named after them.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from merchflow.operators import cleansing, intake, promotion, reports

    found = {}
    for module in (cleansing, reports, intake, promotion):
        found.update(getattr(module, "REFERENCE_SQL", {}))
    return found
