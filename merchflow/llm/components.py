"""Connected components of a link table: distributed union-find with DataFrame operations only.

Links are kept as (child, parent) with parent < child. Each round first hangs every child of a node
under the smallest known neighbour of that node, then hangs all parents of a child under its
smallest parent. Both steps keep the components and shorten the trees; when nothing changes, each
node points at the smallest member of its component. The number of rounds grows with the logarithm
of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.llm.store import stored


def _state(links: DataFrame) -> tuple:
    """Row count and order-free checksum of a link table."""
    mixed = F.xxhash64("child", "parent").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _oriented(pairs: DataFrame) -> DataFrame:
    a, b = pairs.columns
    return (
        pairs.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct()
    )


def connected_components(pairs: DataFrame, hub_splits: int = 8) -> DataFrame:
    """``node, component`` for every node of the two-column ``pairs``; component = smallest node.

    Nodes may be of any ordered type. Pairs with a null are ignored, pairs of a node with itself too.
    A hub with very many children is spread over ``hub_splits`` tasks. Where a node hangs below
    several parents, their number is that of the links given for it.
    """
    links = stored(_oriented(pairs), "component-links")
    state = _state(links)
    while state[0]:
        lowest = links.groupBy("child").agg(F.min("parent").alias("lowest"))
        spread = lowest.select(
            F.col("child").alias("parent"), "lowest", F.explode(F.sequence(F.lit(0), F.lit(hub_splits - 1))).alias("split")
        )
        raised = (
            links.withColumn("split", F.pmod(F.xxhash64("child"), F.lit(hub_splits)).cast("int"))
            .join(spread, ["parent", "split"], "left")
            .select("child", F.coalesce("lowest", "parent").alias("parent"))
        )
        smallest = raised.groupBy("child").agg(F.min("parent").alias("root"), F.collect_set("parent").alias("parents"))
        hung = smallest.select(F.explode(F.array_union(F.array("child"), "parents")).alias("a"), F.col("root").alias("b"))
        links = stored(_oriented(hung), "component-links")
        before, state = state, _state(links)
        if state == before:
            break
    children = links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return children.unionByName(roots)
