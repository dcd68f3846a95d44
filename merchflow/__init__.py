"""merchflow: order intake, promotion and sales reporting for a merchandise shop, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   - declared schemas, table loading, spreadsheet exports, snapshots.
* ``functions`` - column expressions (text rules, JSON cells) and distributed helpers
  (gapless numbering, skew-safe prefix sums).
* ``operators`` - cleansing, grouping, stock allocation, promotion, reports, audits, intake.
* ``plans``     - whole jobs over a folder of tables, and incremental promotion runs.
* ``streaming`` - Structured Streaming versions of cleansing, intake and promotion.
"""

from merchflow.sources.tables import ShopTables, load_shop_tables

__all__ = ["ShopTables", "load_shop_tables"]
