"""All-or-nothing stock allocation in reference order, and the reason each rejected order fails.

Sequential rule: orders are taken in ascending reference order; an order is accepted only if,
for every variant, its demand fits the stock left by the earlier *accepted* orders. A running
sum over all earlier orders is wrong (rejected orders consume nothing), and folding each variant
alone is wrong (an order can fail on another variant). The distributed method narrows two
bounds per (order, variant) row instead:

* ``lo`` = demand of earlier orders already accepted,
* ``hi`` = demand of earlier orders accepted or still undecided.

An undecided order is rejected when ``lo + demand > stock`` on any of its variants. Orders
rejected that way consume nothing, so they are left out of ``hi`` before the acceptance test:
an undecided order is accepted when ``hi + demand <= stock`` on all its variants. The earliest
undecided order always has ``lo == hi``, so each round decides at least one order and no
decision is revised; the result equals the sequential rule exactly. Taking the rejections out
of ``hi`` within the round roughly halves the number of rounds.

The number of rounds grows with the longest chain of orders that compete for one variant after
another. So once no more than ``SEQUENTIAL_ROWS`` rows are open, one task decides them by the
sequential rule itself.

Variants whose total demand fits their stock never constrain anything and are dropped before
the first round. After each round, rows of rejected orders and of variants with no undecided order
left drop out as well, and the decisions of all rounds together are the result. Prefix sums are chunked, so a
best-selling variant is spread over many tasks.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchflow.functions.distributed import exclusive_prefix_sums, materialize

UNDECIDED, ACCEPTED, REJECTED = 0, 1, -1
DEFAULT_CHUNK = 1 << 14
SEQUENTIAL_ROWS = 100_000  # open rows that one task may decide in order


@dataclasses.dataclass
class AllocationResult:
    decisions: DataFrame  # orank, accepted (only orders that touch a constrained variant)
    rounds: int


def _decide_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequential rule over rows sorted by order; earlier decisions stand."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    taken: dict[int, int] = {}
    decided = []
    for orank, lines in groupby(rows, key=lambda row: row["orank"]):
        lines = list(lines)
        state = lines[0]["state"]
        if state == UNDECIDED:
            fits = all(taken.get(x["variant_key"], 0) + x["d"] <= x["stock"] for x in lines)
            state = ACCEPTED if fits else REJECTED
            decided.append({"orank": orank, "new_state": state})
        if state == ACCEPTED:
            for x in lines:
                taken[x["variant_key"]] = taken.get(x["variant_key"], 0) + x["d"]
    yield pa.RecordBatch.from_pylist(decided, schema=pa.schema([("orank", pa.int64()), ("new_state", pa.int32())]))


def allocate(
    demand: DataFrame, chunk_size: int = DEFAULT_CHUNK, sequential_rows: int = SEQUENTIAL_ROWS
) -> AllocationResult:
    """Decide the orders that compete for stock.

    ``demand`` has one row per (orank, variant_key) of an eligible order with ``d`` (its total
    quantity on that variant) and ``stock`` (the variant's opening stock). Returns decisions
    for orders touching a constrained variant; every other eligible order is accepted.
    """
    totals = demand.groupBy("variant_key").agg(
        F.sum("d").alias("total"), F.first("stock").alias("stock")
    )
    tight = totals.filter(F.col("total") > F.col("stock")).select("variant_key")
    work = demand.join(tight, "variant_key", "left_semi").select(
        "orank", "variant_key", "d", "stock", F.lit(UNDECIDED).alias("state")
    )
    work = materialize(work)
    undecided = F.col("state") == UNDECIDED
    settled: list[DataFrame] = []
    rounds = 0
    while (left := work.count()) > sequential_rows:
        rounds += 1
        low = exclusive_prefix_sums(
            work, ["variant_key"], "orank", {"lo": F.when(F.col("state") == ACCEPTED, F.col("d")).otherwise(0)}, chunk_size
        )
        bust = (
            low.filter(undecided & (F.col("lo") + F.col("d") > F.col("stock")))
            .select("orank")
            .distinct()
            .withColumn("bust", F.lit(True))
        )
        marked = work.join(bust, "orank", "left").withColumn("bust", F.coalesce("bust", F.lit(False)))
        high = exclusive_prefix_sums(
            marked,
            ["variant_key"],
            "orank",
            {"hi": F.when((F.col("state") >= UNDECIDED) & ~F.col("bust"), F.col("d")).otherwise(0)},
            chunk_size,
        )
        decided = (
            high.filter(undecided)
            .groupBy("orank")
            .agg(
                F.bool_or("bust").alias("bust"),
                F.bool_and(F.col("hi") + F.col("d") <= F.col("stock")).alias("fits"),
            )
            .select(
                "orank",
                F.when(F.col("bust"), REJECTED).when(F.col("fits"), ACCEPTED).otherwise(UNDECIDED).alias("new_state"),
            )
            .filter(F.col("new_state") != UNDECIDED)
        )
        decided = materialize(decided)
        settled.append(decided)
        updated = work.join(decided, "orank", "left").select(
            "orank", "variant_key", "d", "stock", F.coalesce("new_state", "state").alias("state")
        )
        # Rejected orders take no stock, so their rows leave the loop. Rows of variants with no undecided
        # order left never change again and only belong to decided orders (an undecided order keeps all its
        # variants active), so they leave too.
        updated = updated.filter(F.col("state") != REJECTED)
        active = updated.filter(undecided).select("variant_key").distinct()
        work = materialize(updated.join(active, "variant_key", "left_semi"))
    if left:
        in_order = work.repartition(1).sortWithinPartitions("orank")
        settled.append(in_order.mapInArrow(_decide_in_order, "orank bigint, new_state int"))
    decisions = _union_all(
        [d.select("orank", (F.col("new_state") == ACCEPTED).alias("accepted")) for d in settled],
        demand.sparkSession,
    )
    return AllocationResult(decisions=decisions, rounds=rounds)


def _union_all(frames: list[DataFrame], spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], "orank bigint, accepted boolean")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stock_seen(
    lines: DataFrame, accepted_demand: DataFrame, chunk_size: int = DEFAULT_CHUNK
) -> DataFrame:
    """For lines of rejected orders, the stock each line sees when its order's turn comes.

    ``lines``: orank, line_key, variant_key (NULL when unknown), quantity, stock.
    ``accepted_demand``: orank, variant_key, d of accepted orders.
    Stock seen = opening stock - demand of earlier accepted orders - earlier lines of the same
    order on that variant. Adds ``seen`` (NULL for unknown variants).
    """
    found = lines.filter(F.col("variant_key").isNotNull())
    probes = found.select("orank", "variant_key").distinct().select(
        "orank", "variant_key", F.lit(0).cast("bigint").alias("d"), F.lit(True).alias("probe")
    )
    relevant = accepted_demand.join(probes.select("variant_key").distinct(), "variant_key", "left_semi")
    merged = relevant.select("orank", "variant_key", "d", F.lit(False).alias("probe")).unionByName(probes)
    consumed = exclusive_prefix_sums(
        merged, ["variant_key"], "orank", {"consumed": F.col("d")}, chunk_size
    ).filter(F.col("probe"))
    with_consumed = found.join(consumed.select("orank", "variant_key", "consumed"), ["orank", "variant_key"])
    # the join has brought the lines of an order and variant together, so this window moves nothing
    earlier_lines = Window.partitionBy("orank", "variant_key").orderBy("line_key").rowsBetween(Window.unboundedPreceding, -1)
    prior = with_consumed.withColumn("prior", F.coalesce(F.sum(F.col("quantity").cast("bigint")).over(earlier_lines), F.lit(0)))
    seen = prior.select(*lines.columns, (F.col("stock") - F.col("consumed") - F.col("prior")).alias("seen"))
    unknown = lines.filter(F.col("variant_key").isNull())
    return seen.unionByName(unknown.withColumn("seen", F.lit(None).cast("bigint")))


def first_failing_line(walked: DataFrame, unknown_message: Column, shortage_message: Column) -> DataFrame:
    """The message of each order's first failing line in line order (one row per order)."""
    message = F.when(F.col("variant_key").isNull(), unknown_message).when(
        F.col("quantity") > F.col("seen"), shortage_message
    )
    failing = walked.select("orank", "line_key", message.alias("message")).filter(F.col("message").isNotNull())
    return failing.groupBy("orank").agg(F.min_by("message", "line_key").alias("line_message"))
