"""Fuzzy line deduplication by MinHash, with DataFrame operations only.

Lines are alike by the exact Jaccard similarity of their ``CHARACTERS``-character shingles, taken at every
character. Candidates come from longer shingles at word starts (at each character in scripts without
spaces), which unlike lines seldom share. Their nine minimum hashes stand in a three by three grid; the
twelve triples with one hash of each row, each column, or in line are the bands.

Lines that share a band are first compared with the band's first and last line, which links most groups of
copies. Bands whose lines are still in several groups are then compared pair by pair, in tiles of bounded
size; each tile gives a spanning forest. Union-find over the links gives groups of lines, of which the
first occurrence stays.

Equal lines are collapsed first. Hashes travel between tasks, not texts: only lines that share a band
with another line are read again for the comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.components import connected_components
from merchflow.llm.store import id_and_text, probably_in, stored, surely_not_in, unused_name

CHARACTERS = 5
EVERY_CHARACTER = rf"(?s)(?=(.{{{CHARACTERS}}}|^.+))"  # a shorter line is one shingle
SHINGLE = 8
WORD_START = rf"(?<![0-9A-Za-zÀ-ɏ])(?=(\S.{{0,{SHINGLE - 1}}}))"
BANDS = ((0, 1, 2), (3, 4, 5), (6, 7, 8), (0, 3, 6), (1, 4, 7), (2, 5, 8), (0, 4, 8), (1, 5, 6), (2, 3, 7), (0, 5, 7), (1, 3, 8), (2, 4, 6))
TILE_LINES = 256


def shingle_hashes(line: Column) -> Column:
    """A hash of each word-start shingle of a line, to find candidates."""
    return F.transform(F.regexp_extract_all(line, F.lit(WORD_START), F.lit(1)), lambda s: F.xxhash64(s))


def character_shingles(line: Column) -> Column:
    """A hash of each distinct shingle of a line, to compare lines exactly."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(EVERY_CHARACTER), F.lit(1)), lambda s: F.xxhash64(s)))


def _alike(x: Column, y: Column, similarity: float) -> Column:
    """Whether two sets of shingles have at least this Jaccard similarity; sets of too different sizes aren't compared."""
    shared = F.array(F.size(F.array_intersect(x, y)))
    return (F.least(F.size(x), F.size(y)) >= F.lit(similarity - 1e-9) * F.greatest(F.size(x), F.size(y))) & F.exists(
        shared, lambda both: both >= F.lit(similarity) * (F.size(x) + F.size(y) - both)
    )


def band_minima(hashes: Column) -> Column:
    """Nine minimum hashes: each orders the shingles by bits further down in the same hash."""

    def lowest(skipped_bits: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.shiftleft(h, skipped_bits)))

    return F.array(*[lowest(6 * i) for i in range(9)])


def bands_of(minima: Column) -> Column:
    """One hash per band, from its number and its three minimum hashes."""
    return F.array(*[F.xxhash64(F.lit(n), *[F.get(minima, F.lit(i)) for i in band]) for n, band in enumerate(BANDS)])


def _with(value: Column, body) -> Column:
    """``body(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _tile_links(lines: Column, similarity: float) -> Column:
    """(a, b) links that join the components of all alike lines of one tile.

    Lines are taken in one by one. Each is compared with those before it that aren't in its group yet,
    and the groups it is alike to become one. Only the groups' numbers are carried along. Two lines
    that share several bands are compared in the first of them.
    """
    return _with(
        F.transform(lines, lambda x: character_shingles(x["line"])), lambda shingles: _folded_links(lines, shingles, similarity)
    )


def _folded_links(lines: Column, shingles: Column, similarity: float) -> Column:
    def take_in(roots: Column, place: Column) -> Column:
        new = F.get(lines, place)

        def joins(root: Column, i: Column) -> Column:
            old = F.get(lines, i)
            return (
                (root != new["component"])
                & ((old["own"] != new["own"]) | new["diagonal"])
                & (F.get(F.array_intersect(old["bands"], new["bands"]), F.lit(0)) == new["band"])
                & _alike(F.get(shingles, i), F.get(shingles, place), similarity)
            )

        def merged(joined: Column) -> Column:
            low = F.array_min(joined)
            moved = F.transform(roots, lambda root: F.when(F.array_contains(joined, root), low).otherwise(root))
            return F.concat(F.when(F.size(joined) > 1, moved).otherwise(roots), F.array(low))

        return _with(F.array_distinct(F.concat(F.array(new["component"]), F.filter(roots, joins))), merged)

    def links(roots: Column) -> Column:
        pairs = F.transform(roots, lambda root, i: F.struct(F.get(lines, i)["component"].alias("a"), root.alias("b")))
        return F.array_distinct(F.filter(pairs, lambda pair: pair["a"] != pair["b"]))

    return F.aggregate(F.sequence(F.lit(0), F.size(lines) - 1), F.array().cast("array<bigint>"), take_in, links)


def _links_within_bands(banded: DataFrame, parts: DataFrame, texts: DataFrame, similarity: float, tile_lines: int) -> DataFrame:
    """Links (a, b) between components of ``parts`` that have alike lines in one band.

    ``banded`` has the lines of all bands of three or more. A band with more than ``tile_lines`` lines is
    cut into a grid of tiles, so that each pair of its lines meets in one of them.
    """
    members = stored(
        banded.join(parts, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component")), "band-members"
    )
    open_bands = stored(
        members.groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("band", F.ceil(F.col("n") / tile_lines).cast("int").alias("side")),
        "open-bands",
    )
    own = F.pmod(F.xxhash64("node"), F.col("side")).cast("int")
    tiled = (
        members.join(open_bands, "band")
        .select("band", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("side") - 1)).alias("other"))
        .join(texts, "node")
        .select(
            F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
            F.struct("component", "own", (F.col("own") == F.col("other")).alias("diagonal"), "band", "bands", "line").alias("x"),
        )
    )
    return (
        tiled.groupBy("tile").agg(F.collect_list("x").alias("lines"))
        .select(F.explode(_tile_links(F.col("lines"), similarity)).alias("link"))
        .select("link.a", "link.b")
    )


def _lines(documents: DataFrame) -> DataFrame:
    """Each line that isn't blank: doc_id, doc (a hash of the row), place, line, and the line's hash."""
    line = F.lower(F.trim("line"))
    return (
        documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .select("doc_id", "doc", "place", line.alias("line"))
        .where(F.col("line") != "")
        .withColumn("node", F.xxhash64("line"))
    )


def repeated_lines(documents: DataFrame, similarity: float = 0.8, tile_lines: int = TILE_LINES) -> DataFrame:
    """doc, places: for each document with repeated lines, those that go."""
    lines = _lines(documents)
    signed = lines.withColumn("hashes", shingle_hashes(F.col("line"))).withColumn("minima", band_minima(F.col("hashes")))
    distinct = stored(
        signed.select("node", F.struct("doc_id", "doc", "place").alias("at"), bands_of(F.col("minima")).alias("bands"))
        .groupBy("node")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands")),
        "distinct-lines",
    )
    banded = distinct.select("node", F.explode("bands").alias("band"))
    shared = stored(
        banded.groupBy("band")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high"),
        "shared-bands",
    )
    links = stored(
        probably_in(banded, "band", shared.select("band"))
        .join(shared, "band")
        .select("node", F.explode(F.array("low", "high")).alias("other"))
        .where("node != other")
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct(),
        "line-candidates",
    )
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = probably_in(lines.select("node", "line"), "node", ends).dropDuplicates(["node"]).join(ends, "node")
    texts = stored(texts.join(distinct.select("node", "bands"), "node"), "candidate-lines")
    alike = (
        links.join(texts.select(F.col("node").alias("a"), F.col("line").alias("x")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("line").alias("y")), "b")
        .where(
            F.exists(
                F.array(F.struct(character_shingles(F.col("x")).alias("x"), character_shingles(F.col("y")).alias("y"))),
                lambda pair: _alike(pair["x"], pair["y"], similarity),
            )
        )
        .select("a", "b")
    )
    near_ends = stored(connected_components(alike), "line-groups")
    larger = shared.where("n > 2").select("band")
    crowded = probably_in(banded, "band", larger).join(larger, "band")
    joined = stored(connected_components(_links_within_bands(crowded, near_ends, texts, similarity, tile_lines)), "joined-groups")
    parts = (
        near_ends.unionByName(joined.select("node", F.col("node").alias("component")))
        .distinct()
        .join(joined.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
        .select("node", F.coalesce("whole", "component").alias("component"))
    )
    grouped = distinct.join(parts, "node", "left").where("n > 1 or component is not null")
    repeated = stored(grouped.select("node", "first", F.coalesce("component", "node").alias("component")), "repeated-lines")
    stays = stored(repeated.groupBy("component").agg(F.min("first").alias("stays")), "first-lines")
    verdicts = stored(repeated.join(stays, "component").select("node", "stays"), "staying-lines")
    return (
        probably_in(lines.select("doc_id", "doc", "place", "node"), "node", verdicts.select("node"))
        .join(verdicts, "node")
        .where(~F.struct("doc_id", "doc", "place").eqNullSafe(F.col("stays")))
        .groupBy("doc")
        .agg(F.collect_set("place").alias("places"))
    )


def deduplicate_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """The input with repeated lines taken out of its text column; all rows and columns stay.

    Lines are compared without case and outer white space. Of each group of alike lines the first one
    stays, by doc_id and place. Blank lines always stay. A text that loses all its lines becomes empty,
    a null text stays null. Identical rows count as one document and keep the same lines. An empty
    table gives an empty result.
    """
    plain = id_and_text(documents, id_col, text_col)
    gone = stored(repeated_lines(plain, similarity), "gone-lines")
    doc = F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    key, places = unused_name(documents, "doc"), unused_name(documents, "places")
    marked = documents.withColumn(key, doc)
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda line, i: ~F.array_contains(F.col(places), i))
    changed = (
        probably_in(marked, key, gone.select("doc"))
        .join(gone.select(F.col("doc").alias(key), F.col("places").alias(places)), key, "left")
        .withColumn(text_col, F.when(F.col(places).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
    )
    same = surely_not_in(marked, key, gone.select("doc"))
    return same.select(*documents.columns).unionByName(changed.select(*documents.columns))
