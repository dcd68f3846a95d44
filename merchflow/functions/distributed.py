"""Distributed building blocks: gapless numbering and skew-safe prefix sums.

Neither uses a window without a partition key over the data (which would run in one task),
nor brings rows to the driver. Both only move per-partition or per-chunk totals, whose number
is bounded by the partition count or by ``rows / chunk_size``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchflow.session import fresh_work_path

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder, and read it back.

    Used where a result feeds several later steps or where a sampled partitioning must stay
    fixed if a task is recomputed after an executor is lost. Later steps read only the columns they
    need, and the table's true size decides how it is joined.
    """
    path = fresh_work_path(df.sparkSession, "intermediate")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dense_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + rank of the row in ``order_by`` order, without gaps.

    Range-partition by the sort key, sort within partitions and tag each row with its partition
    and position, materialize (so sampled bounds never change on recomputation), then add the
    row counts of all earlier partitions. Only one count per partition travels, and it is
    broadcast: its size is bounded by the partition count. Ties in ``order_by`` are numbered in
    an arbitrary but fixed order, so callers pass a unique key.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mf_tag", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    part = F.shiftright(F.col("_mf_tag"), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_mf_part")).agg(F.count(F.lit(1)).alias("_mf_rows"))
    before = Window.orderBy("_mf_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_mf_part", F.coalesce(F.sum("_mf_rows").over(before), F.lit(0)).alias("_mf_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("_mf_tag").bitwiseAND((1 << _LOCAL_BITS) - 1)
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_mf_part"))
        .withColumn(name, (start_col + F.col("_mf_offset") + local).cast("bigint"))
        .drop("_mf_tag", "_mf_part", "_mf_offset")
    )


def exclusive_prefix_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_col: str,
    values: dict[str, Column],
    chunk_size: int,
) -> DataFrame:
    """For each row, the sums of ``values`` over earlier rows of its partition in ``order_col`` order.

    ``order_col`` must be a non-negative number that is unique within a partition. Rows are cut
    into chunks of ``chunk_size`` consecutive ``order_col`` values, so one hot partition key is
    spread over many tasks: a window inside each chunk gives the local running sum, and a small
    table of chunk totals (one row per key and chunk) gives each chunk's offset.
    """
    names = list(values)
    base = df.select("*", *[v.cast("bigint").alias(f"_mf_v_{n}") for n, v in values.items()])
    base = base.withColumn("_mf_chunk", F.floor(F.col(order_col) / F.lit(chunk_size)))
    keys = [*partition_by, "_mf_chunk"]
    within = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = base.select(
        "*",
        *[F.coalesce(F.sum(f"_mf_v_{n}").over(within), F.lit(0)).alias(f"_mf_l_{n}") for n in names],
    )
    totals = base.groupBy(*keys).agg(*[F.sum(f"_mf_v_{n}").alias(f"_mf_t_{n}") for n in names])
    earlier = Window.partitionBy(*partition_by).orderBy("_mf_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"_mf_t_{n}").over(earlier), F.lit(0)).alias(f"_mf_o_{n}") for n in names],
    )
    joined = local.join(offsets, keys)
    return joined.select(
        *df.columns, *[(F.col(f"_mf_l_{n}") + F.col(f"_mf_o_{n}")).alias(n) for n in names]
    )
