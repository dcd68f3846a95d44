"""Deduplication and decontamination against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from merchflow.llm import decontamination, exact_dedup, line_dedup, simhash
from merchflow.llm.components import connected_components

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ran tel sim vok nud".split()]


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _documents(spark, rows):
    """Rows with columns that clash with those an operator adds."""
    rows = [(i, t, 1, "x", True) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, node int, component_id string, kept boolean")


def _components(nodes, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2001 + i) for i in range(50)]  # a chain and a hub
    rows = connected_components(spark.createDataFrame([*pairs, (None, 3), (5, 5)], "a long, b long")).collect()
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    assert dict(rows) == _components(nodes, [p for p in pairs if p[0] != p[1]]) and len(rows) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates(spark):
    texts = ["a b", "a \t\n b", "a  b ", None, "", " ", "A b", "x" * 100_000, "a b", *["many copies"] * 200]
    rows = list(enumerate(texts)) + [(3, None)]  # a repeated row
    out = exact_dedup.exact_duplicates(_documents(spark, rows), fan_in=4, rounds=2).collect()
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    assert len(out) == len(rows)
    for r in out:
        same = [i for i, _ in rows if norm[i] == norm[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()
    assert exact_dedup.exact_duplicates(_documents(spark, rows).limit(0)).count() == 0


def _slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [None, "", " \n", "One", "one", "É one two", "x y " * 5000]
    for _ in range(12):
        words = _sentence(rng, 150).split()
        for _ in range(8):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    out = simhash.simhash_groups(_documents(spark, enumerate(texts))).collect()
    prints = {i: _slow_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.fingerprint for r in out} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in out} == _components(prints, links)
    assert simhash.simhash_groups(_documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_fingerprint_links_find_every_near_pair(spark):
    """Random fingerprints and neighbours at every distance up to six, with crowded anchors in tiles."""
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    for base in values[:40]:
        for distance in range(7):
            values.append(base ^ sum(1 << b for b in rng.sample(range(64), distance)))
    values = sorted(set(values))
    nodes = spark.createDataFrame(
        [(i, int(np.array(v, np.uint64).view(np.int64))) for i, v in enumerate(values)], "node long, fingerprint long"
    )
    near = [(a, b) for a, b in itertools.combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 4]
    for tile_rows in (3, 8192):
        found = simhash.fingerprint_links(nodes, 4, tile_rows).collect()
        assert _components(range(len(values)), found) == _components(range(len(values)), near)


def test_alike_lines_go_but_the_first(spark):
    rng = random.Random(4)
    lines = [_sentence(rng, 60) for _ in range(40)]
    changed = [" ".join([*line.split()[:-1], "other"]) for line in lines]
    rows = [(i, f"{lines[i]}\n\n{_sentence(rng, 25)}") for i in range(40)]
    rows += [(100 + i, f"  {changed[i].upper()}\nown line {i} {_sentence(rng, 12)}") for i in range(40)]
    rows += [(200, None), (201, ""), (202, lines[0]), (203, "z" * 50_000), (203, "z" * 50_000)]
    docs = _documents(spark, rows)
    out = line_dedup.deduplicate_lines(docs)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    before = dict(rows)
    assert out.count() == len(rows)
    assert all(texts[i] == before[i] for i in range(40))
    assert all(texts[100 + i] == before[100 + i].split("\n")[1] for i in range(40))
    assert (texts[200], texts[201], texts[202], texts[203]) == (None, "", "", "z" * 50_000)
    assert line_dedup.deduplicate_lines(docs.limit(0)).count() == 0


def _kept_lines(lines: list[str]) -> set[int]:
    """The first line of each group, by comparing all pairs."""
    shingles = [{t[i : i + 5] for i in range(max(1, len(t) - 4))} for t in lines]
    near = [
        (a, b) for a, b in itertools.combinations(range(len(lines)), 2)
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    return set(_components(range(len(lines)), near).values())


def test_variants_of_one_line_go_though_unlike_each_other(spark):
    """One line and 60 variants, each alike to it alone, and unrelated lines with one beginning."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=5)) for _ in range(100)]
    lines = [" ".join(words)]
    for i in range(60):
        at = 10 + i % 8 * 10
        lines.append(" ".join([*words[:at], *(f"{rng.randrange(10**5):05}" for _ in range(8)), *words[at + 8 :]]))
    lines += [" ".join(words[:50]) + " " + _sentence(rng, 50) for _ in range(10)]
    expected = _kept_lines(lines)
    assert len(expected) == 11 and len(_kept_lines(lines[1:61])) > 1
    docs = _documents(spark, enumerate(lines))
    for tile_lines in (7, 256):
        gone = line_dedup.repeated_lines(docs.select("doc_id", "text"), tile_lines=tile_lines)
        assert gone.count() == len(lines) - len(expected)
    kept = {r.doc_id for r in line_dedup.deduplicate_lines(docs).collect() if r.text}
    assert kept == expected


def test_a_line_with_one_changed_word_goes(spark):
    words = "back door lamp fire wind rain gold milk sand ship tree bird fish road hill moon star leaf salt corn".split()
    changed = [*words[:10], "jump", *words[11:]]
    out = line_dedup.deduplicate_lines(_documents(spark, [(1, " ".join(words)), (2, " ".join(changed))]))
    assert {r.doc_id: r.text for r in out.collect()} == {1: " ".join(words), 2: ""}


def test_minhash_bands_find_alike_lines(spark):
    """At least 95 of 100 pairs of lines with a similarity from 0.8 to 0.9 share a band."""
    rng = random.Random(9)
    rows = []
    for i in range(300):
        words = _sentence(rng, 40).split()
        other = list(words)
        for place in rng.sample(range(40), 1 + i % 2):
            other[place] = "changed"
        rows.append((" ".join(words), " ".join(other)))
    hashes = spark.createDataFrame(rows, "a string, b string").select(
        *[F.array_distinct(line_dedup.shingle_hashes(F.col(c))).alias(c) for c in "ab"]
    )
    bands = hashes.select("a", "b", *[line_dedup.bands_of(line_dedup.band_minima(F.col(c))).alias(f"band_{c}") for c in "ab"])
    found = []
    for r in bands.collect():
        a, b = set(r.a), set(r.b)
        if 0.8 <= len(a & b) / len(a | b):
            found.append(bool(set(r.band_a) & set(r.band_b)))
    assert len(found) > 100 and sum(found) >= 0.95 * len(found)


def test_benchmark_items_are_found_with_other_values(spark):
    question = "On the long road Alice drives {} km with {} heavy boxes and then Alice sells {} boxes to {} in the old town."
    plain = "Every small river finds its own way down to the wide grey sea in the end."
    items = spark.createDataFrame(
        [(1, question.format(12, 30, 30, "Bob")), (2, plain), (3, "Seven quiet words stand here alone today."), (4, None), (5, "")],
        "item_id long, text string",
    )
    other = question.replace("Alice", "Carla")
    rows = [
        (10, "Some text before. " + question.format(12, 30, 30, "Bob") + " And after."),
        (11, "Intro.\n" + other.format(99, 45, 45, "Dave")),
        (12, other.format(99, 45, 46, "Dave")),  # thirty became two different numbers
        (13, plain.upper()),
        (14, "Words. seven quiet words stand here alone today"),
        (15, "Every small river finds its own way to nothing at all, and no more is said."),
        (16, None), (17, ""), (18, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"), (None, plain), (19, plain), (19, plain),
    ]
    found = decontamination.benchmark_leaks(_documents(spark, rows), items).collect()
    got = {(r.doc_id, r.item_id): r.changed_values for r in found}
    assert got == {(10, 1): False, (11, 1): True, (14, 3): False, (19, 2): False} | {(13, 2): False} and len(found) == len(got)
    assert decontamination.benchmark_leaks(_documents(spark, rows), items.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(_documents(spark, rows).limit(0), items).count() == 0


def test_short_items_are_found_in_mid_sentence_and_with_many_values(spark):
    tom = "Tom buys 12 red apples today. Tom eats 3 of them now. Tom keeps how many?"
    long_sum = "Add 1 + 2 + 3 + 4 + 5 , then take 6 - 7 - 8 - 9"
    items = [
        "What is the capital city of France?", "Compute 15 * 24", "Who Wrote The Long Green River Song?", tom, long_sum, "Part 7",
    ]
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [
        (10, "Question 5 What is the capital city of France?"), (11, "now Compute 15 * 24 please"), (12, "Compute 16 * 25"),
        (13, "as asked, Who Wrote The Long Green River Song?"), (14, tom.replace("Tom", "Ben").replace("12", "40")),
        (15, tom.replace("Tom eats", "Ben eats")),  # one name became two
        (16, "Compute 16 + 25"), (17, "Compute 16 *"), (18, "It says: compute 3 * 3."), (19, "Part 8 of 9"), (22, "see part 7"),
        (20, "Now add 9 + 8 + 7 + 6 + 5 , then take 4 - 3 - 2 - 1 please"), (21, "Add 9 + 8 + 7 + 6 + 5 , then take 4 - 3 + 2 - 1"),
    ]
    found = decontamination.benchmark_leaks(_documents(spark, rows), items).collect()
    assert {(r.doc_id, r.item_id): r.changed_values for r in found} == {
        (10, 0): False, (11, 1): False, (12, 1): True, (13, 2): False, (14, 3): True,
        (18, 1): True, (20, 4): True, (22, 5): False,
    }
