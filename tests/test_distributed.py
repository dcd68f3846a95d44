"""Chunked prefix sums and gapless numbering against brute force, and allocation across chunks."""

import random

from pyspark.sql import functions as F

from merchflow.functions.distributed import dense_index, exclusive_prefix_sums
from merchflow.operators import allocation, promotion
from merchflow.sources.tables import load_shop_tables

from test_promotion import _compare, _script_shortage


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot key holding most rows, a few small keys, a key with a single row and zero values.
    for i in range(1, 301):
        rows.append(("hot", i * 3, rng.randint(0, 5)))
    for k in ("a", "b", "c"):
        for i in range(rng.randint(1, 12)):
            rows.append((k, rng.randint(0, 10_000) * 10 + i, rng.randint(1, 9)))
    rows.append(("single", 5, 4))
    rows.append(("zeros", 1, 0))
    rows.append(("zeros", 2, 0))
    return rows


def test_exclusive_prefix_sums_match_brute_force_across_chunks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    for chunk in (1, 4, 50, 1 << 20):
        got = {
            (r.k, r.o): (r.before, r.doubled)
            for r in exclusive_prefix_sums(df, ["k"], "o", {"before": F.col("v"), "doubled": F.col("v") * 2}, chunk).collect()
        }
        expected = {}
        for k in {r[0] for r in rows}:
            running = 0
            for _, o, v in sorted(r for r in rows if r[0] == k):
                expected[(k, o)] = (running, 2 * running)
                running += v
        assert got == expected


def test_dense_index_is_gapless_in_key_order(spark):
    keys = [f"ref-{i:05d}" for i in random.Random(3).sample(range(100_000), 500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted((r.n, r.k) for r in dense_index(df, ["k"], "n", start=1001, num_partitions=7).collect())
    assert [n for n, _ in got] == list(range(1001, 1001 + len(keys)))
    assert [k for _, k in got] == sorted(keys)


def test_allocation_with_small_chunks_matches_sequential_model(spark, data_dir):
    t = load_shop_tables(spark, f"{data_dir}/sf0.001")
    lines = promotion.script_lines(t.order_entry)
    run = promotion.promote(t, lines, promotion.PROFILES["script"], chunk_size=7)
    _compare(spark, t, run, _script_shortage, 1001)


def test_rejected_orders_leave_the_rounds(spark):
    """Order 10 waits for a chain of orders; meanwhile 40 orders too large for the rest of variant 99 are settled."""
    chain = [(i, v, 1, 1) for i in range(1, 11) for v in (i, i + 1)]
    crowd = [(10, 99, 1, 2), *((i, 99, 2, 2) for i in range(12, 52))]
    rows = [*chain, (11, 99, 1, 2), *crowd]
    run = allocation.allocate(spark.createDataFrame(rows, "orank bigint, variant_key bigint, d bigint, stock bigint"), sequential_rows=30)
    left, accepted = {v: s for _, v, _, s in rows}, {}
    for orank in sorted({r[0] for r in rows}):
        lines = [r for r in rows if r[0] == orank]
        accepted[orank] = all(d <= left[v] for _, v, d, _ in lines)
        for _, v, d, _ in lines:
            left[v] -= d * accepted[orank]
    decided = {r.orank: r.accepted for r in run.decisions.collect()}
    assert all(decided.get(orank, True) == fits for orank, fits in accepted.items())
    assert run.rounds == 2
