"""How quality filters interact: what each removes in every order in which they can run.

A document's failures are one bit mask. Documents are counted by mask first, at most ``2 ** filters``
cells for each part of the table; then each cell, not each document, is folded over all orders of the
filters. A part's result is the elementwise sum of what its cells gave.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.store import stored

BLANKS = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _text_failures(text: Column, words: Column) -> Column:
    """The filters that judge a text alone: short, repetitive, shouting, full of signs."""
    n_words = F.size(words).cast("long")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        n_words < 100,
        F.size(F.array_distinct(words)) * F.lit(100).cast("long") < n_words * 80,
        capitals * F.lit(100).cast("long") > F.length(text) * F.lit(10).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails[1:], 1)), F.when(fails[0], 1).otherwise(0))


def failure_cells(documents: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """``part, mask, n, good, toxic``: documents by the filters they fail, with those labelled so.

    The last filter fails a text that a smaller doc_id has too. Equal texts are counted together before
    one of them is found to be the first, so a text's many copies are never brought to one place.
    A null id comes after all others; a null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))
    judged = (
        documents.select(F.col("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"))
        .select("doc_id", "part", "text", words.alias("words"))
        .select("doc_id", "part", _text_failures(F.col("text"), F.col("words")).alias("mask"), F.sha2("text", 256).alias("digest"))
    )
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    known = judged.join(marks, "doc_id", "left").select(
        "doc_id", "part", "mask", "digest",
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
    )
    alike = ["digest", "part", "mask", "good", "toxic"]
    by_id = known.groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    copies = stored(
        by_id.groupBy(*alike).agg(
            F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first")
        ),
        "text-copies",
    )
    firsts = copies.groupBy("digest").agg(F.min("first").alias("first_of_all"))
    passing = F.when(F.col("first_of_all").isNull(), F.col("n")).when(F.col("first") == F.col("first_of_all"), F.col("n_first")).otherwise(0)
    split = copies.join(firsts, "digest").select("part", "mask", "good", "toxic", "n", passing.alias("passing"))
    cells = split.select(
        "part", "good", "toxic",
        F.inline(
            F.array(
                F.struct(F.col("mask"), F.col("passing").alias("n")),
                F.struct((F.col("mask") + (1 << 4)).alias("mask"), (F.col("n") - F.col("passing")).alias("n")),
            )
        ),
    )
    return (
        cells.where("n > 0")
        .groupBy("part", "mask")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
        )
    )


def _folded(orders: Column, filters: str) -> Column:
    """A cell's counts after every step of every order, as one array of structs."""
    n_orders = 1
    for i in range(2, len(filters) + 1):
        n_orders *= i
    zero = F.lit(0).cast("long")

    def after_step(order: Column):
        def add(state: Column, step: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1), F.instr(F.lit(filters), F.substring(order, step, F.lit(1))) - 1)
            fails, gone = F.col("mask").bitwiseAND(bit) != 0, state["gone"]
            count = {
                "kept": F.when(~gone & ~fails, F.col("n")),
                "removed": F.when(~gone & fails, F.col("n")),
                "redundant": F.when(gone & fails, F.col("n")),
                "unique_fails": F.when(F.col("mask") == bit, F.col("n")),
                "good_lost": F.when(~gone & fails, F.col("good")),
                "toxic_lost": F.when(~gone & fails, F.col("toxic")),
                # of the filters a document fails, each comes first in an equal share of the orders
                "shapley": F.when(fails, F.col("n") * F.expr(f"{n_orders} div bit_count(mask)")),
            }
            row = F.struct(
                order.alias("filter_order"), step.alias("step"), *[F.coalesce(count[c], zero).alias(c) for c in COUNTS]
            )
            return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(row)).alias("steps"))

        row_type = ", ".join(["filter_order: string", "step: int", *[f"{c}: bigint" for c in COUNTS]])
        start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{row_type}>>").alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(filters))), start, add, lambda state: state["steps"])

    return F.flatten(F.transform(orders, after_step))


def _added(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(x["filter_order"].alias("filter_order"), x["step"].alias("step"),
                                                  *[(x[c] + y[c]).alias(c) for c in COUNTS]))


def filter_interactions(documents: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """One row per part, filter order and step, with the counts of COUNTS; zeros included.

    Filters: A under 100 words, B under 80 % distinct words, C over 10 % capitals A-Z, D any of
    ``#$%&*|``, E the text of a smaller doc_id. ``removed`` is what the step's filter takes out there,
    ``redundant`` what fails it but went earlier, ``unique_fails`` what fails no other filter, and
    ``shapley`` the filter's removals summed over all orders. A null part is the empty string; an empty
    table gives no rows. A document with several labels counts as good or toxic if one of them says so.
    """
    orders = F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])
    folded = failure_cells(documents, labels, part_col).select("part", _folded(orders, FILTERS).alias("steps"))
    cells = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))  # at most 32 for each part
    rest = F.slice("cells", F.lit(2), F.size("cells"))
    return cells.select("part", F.inline(F.aggregate(rest, F.element_at("cells", 1), _added)))
