"""Encoding, scores, licences, archive records: against other libraries, round trips and planted rows."""

from __future__ import annotations

import base64
import gzip
import os
import random
import textwrap
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from merchflow.llm import byte_bpe, licenses, quality, token_files, toxicity, warc
from merchflow.session import fresh_work_path

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    None, "", " ", "\n\n", "'s it's 'll x'lll", "a  b \n\n c\t d", "<|endoftext|> text", "漢字 ½Ⅷ９ \x1c\x85 a", "🙂🙂 👍🏽",
    "ab" * 3000, "the same", "the same",
]


def _random_texts(n: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choice("ab 's\n\t1é漢.,' rRelvtdm½ 🙂") for _ in range(rng.randint(0, 40))) for _ in range(n)]


def _documents(spark, texts):
    """Rows with columns that clash with those an operator adds."""
    rows = [(i, t, "x", 0.1, True) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score double, kept boolean")


def test_bpe_equals_tiktoken_and_decodes_back(spark):
    texts = ODD + _random_texts(300)
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encoded_documents(_documents(spark, texts), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == other.encode_ordinary(text) and r.n_tokens == len(ids)
        assert bytes(r.decoded).decode() == text


def test_token_files_hold_every_document_in_order(spark):
    texts = ODD + _random_texts(300)
    definition = os.path.join(FOLDER, "byte_bpe_50k.json")
    other = Tokenizer.from_file(definition)
    other.encode_special_tokens = True
    path = fresh_work_path(spark, "test-token-files")
    token_files.write_token_files(_documents(spark, texts).repartition(3), path, definition, end_id=2, block_tokens=500)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for r, text in zip(rows, texts, strict=True):
        ids = [*other.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    some = token_files.read_token_files(spark, path, doc_ids=[3, 250]).collect()
    assert sorted(some) == [rows[3], rows[250]]


def test_token_files_of_an_empty_table(spark):
    path = fresh_work_path(spark, "test-token-files")
    token_files.write_token_files(_documents(spark, ["x"]).limit(0), path, os.path.join(FOLDER, "byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, path).count() == 0


WORDS = "garden river window letter summer market kitchen picture morning corner paper station".split()


def _labelled(spark, n: int, mark):
    """Invented sentences; every third is label 1 and changed by ``mark``."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(20)]
        rows.append((i, " ".join(mark(words, rng) if i % 3 == 0 else words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def _insulted(words, rng):  # made-up rude words for the test
    return words[:9] + [rng.choice(["blockhead", "nitwit"])] + words[9:]


def test_disguised_words_are_restored_and_scored(spark):
    docs = _labelled(spark, 300, _insulted)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, docs.where(~held_out).select("doc_id", "label"))
    scored = toxicity.score_documents(docs, model).join(docs, "doc_id").where(held_out).collect()
    assert all(r.predicted == r.label for r in scored)

    restored = toxicity.Restorer(model.characters)
    assert restored("you n1tw1t and b l o c k h e a d or nitwiiiit") == "you nitwit and blockhead or nitwit"
    assert restored("a plain letter in 2024, at 10:30") == "a plain letter in 2024, at 10:30"
    # made-up disguises: signs at either end, three in a row, spaced signs, and spaced words side by side
    assert restored("nitw17 8lockhead b10ckh34d") == "nitwit blockhead blockhead"
    assert restored("n 1 t w 1 t") == "nitwit" and restored("n i t w i t g a r d e n") == "nitwit garden"
    assert restored("garden! river") == "garden! river"
    odd = _documents(spark, [None, "", "a n1tw1t in the garden", "x" * 50_000])
    scores = {r.doc_id: r.score for r in toxicity.score_documents(odd, model).collect()}
    assert scores[0] == scores[1] < 0.5 < scores[2] and 0 <= scores[3] <= 1


def test_scores_without_labels_or_rows(spark):
    docs, none = _documents(spark, ["a b", None]), _labelled(spark, 1, _insulted).select("doc_id", "label").limit(0)
    for module in (toxicity, quality):
        plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        model = module.train(plain, none)
        assert [r.score for r in module.score_documents(docs, model).collect()] == [0.5, 0.5]
        assert module.score_documents(docs.limit(0), model).count() == 0


def test_quality_vote_on_held_out_documents(spark):
    docs = _labelled(spark, 300, lambda words, rng: [w + "%%%" for w in words])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, docs.where(~held_out).select("doc_id", "label"))
    scored = quality.score_documents(docs, model).join(docs, "doc_id").where(held_out).collect()
    assert sum(r.predicted == r.label for r in scored) >= 0.95 * len(scored)
    vectors = np.stack([quality.term_vector(r.text) for r in scored[:5]])
    near = quality._unit(vectors @ model.projection) @ model.neighbours.T
    for row, score in zip(near, quality.vote(vectors, model, voters=7)):
        best = np.argsort(-row, kind="stable")[:7]
        weight = np.exp(30.0 * (row[best].astype(float) - 1))
        assert score == pytest.approx((weight * model.labels[best]).sum() / weight.sum(), abs=1e-3)


def test_licenses(spark):
    apache = licenses.SENTENCES["apache-header"] + ";\n# " + licenses.SENTENCES["apache-comply"] + "."
    bsd = [licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    wrapped = bsd[2].replace(" this list", "\n *    this list")
    texts = {
        "Some words.\nReleased under the MIT License.": ["MIT"],
        "no end\nLicensed under CC BY-NC 4.0.\nmore": ["CC-BY-NC-4.0"],
        "# " + apache: ["Apache-2.0"],
        f" * {bsd[0]}:\n *\n * 1. {bsd[1]}.\n * 2. {wrapped}.\n * 3. {bsd[3]}.": ["BSD-3-Clause"],
        f"{bsd[0]}:\n{bsd[1]}.\n{bsd[2]}.": ["BSD-2-Clause"],
        f"{bsd[2]}.\n{bsd[1]}.\n{bsd[0]}.": [],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"],
        "We talk about the MIT License here.": [],
    }
    odd = [None, "", "x. " * 20_000]
    rows = licenses.find_licenses(_documents(spark, [*texts, *odd])).collect()
    assert [r.licenses for r in sorted(rows)] == [*texts.values(), [], [], []]


def test_whole_license_files(spark):
    """Each licence as its usual file, wrapped at 80 characters, and without line breaks."""
    known = licenses.SENTENCES
    files = {
        "MIT": [known["mit-grant"] + ":", known["mit-notice"] + ".", known["mit-warranty"] + "."],
        "ISC": [known["isc-grant"] + "."],
        "BSD-2-Clause": [known["bsd-grant"] + ":", "1. " + known["bsd-source"] + ".", "2. " + known["bsd-binary"] + "."],
        "Apache-2.0": [known["apache-header"] + "; " + known["apache-comply"] + "."],
        "GPL-3.0-or-later": [known["gpl3-grant"] + "."],
        "GPL-2.0-or-later": [known["gpl2-grant"] + "."],
    }
    texts, expected = [], []
    for name, parts in files.items():
        whole = "\n\n".join(["Copyright (c) 2020 Jane Doe", *(textwrap.fill(p, 80) for p in parts)])
        texts += [whole, whole.replace("Doe\n\n", "Doe\n"), " ".join(whole.split())]
        expected += [[name]] * 3
    rows = licenses.find_licenses(_documents(spark, texts)).collect()
    assert [r.licenses for r in sorted(rows)] == expected


def test_pages_with_tags_left_open():
    assert warc.plain_text("<html><head><title>T</title><meta charset=utf-8><body><p>One") == "One"
    assert warc.plain_text("<head><title>T</title><link href=x><p>One<p>Two") == "One\nTwo"
    assert warc.plain_text("<p>One <svg width=1 /> two<p>Three") == "One two\nThree"
    assert warc.plain_text("<head><style>a</style></head><p>One<svg><text>x</text></svg><script>no()") == "One"


def test_known_sentences_have_a_cue():
    for sentence in licenses.SENTENCES.values():
        assert any(cue in sentence.lower() for cue in licenses.CUES)


def test_licenses_with_other_names_and_expressions(spark):
    known = licenses.SENTENCES
    names = known["bsd-names"].replace("the copyright holder", "Example Inc.")
    bsd = "\n".join([known["bsd-grant"] + ":", *(f"{n}. {x}." for n, x in enumerate([known["bsd-source"], known["bsd-binary"], names], 1))])
    texts = {
        "Copyright (c) 2020, Example Inc.\nAll rights reserved.\n\n" + bsd: ["BSD-3-Clause"],
        bsd.replace("Neither the name of Example Inc. nor the names of its contributors may", "The name of the author may not"): ["BSD-3-Clause"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nimport x": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause */": ["BSD-3-Clause", "GPL-2.0-only"],
        "This software is licensed under the MIT License.": ["MIT"],
        "The whole project is distributed under the terms of the Mozilla Public License 2.0.": ["MPL-2.0"],
        "This software is not licensed under the MIT License.": [],
        known["lgpl21-grant"] + ".": ["LGPL-2.1-or-later"],
        known["agpl3-grant"] + ".": ["AGPL-3.0-or-later"],
        known["unlicense-release"] + ".": ["Unlicense"],
        f"Copyright (c) 2020 {'Jane Doe, ' * 60} {known['boost-grant']}:": ["BSL-1.0"],
        f"{known['zlib-warranty']}. In no event will the authors be held liable.\n\n{known['zlib-grant']}:": ["Zlib"],
    }
    rows = licenses.find_licenses(_documents(spark, list(texts))).collect()
    assert [r.licenses for r in sorted(rows)] == list(texts.values())


def _kinds_and_text(headers: str, body: bytes) -> tuple[list[str], bytes]:
    """Record types derived from a response made up for the test, and the text of the last record."""
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    made = warc.derive({"record_id": "<urn:uuid:1>", "target_uri": None, "date": None, "block": block, "payload_digest": None})
    return [m["warc_type"] for m in made], made[-1]["record"].split(b"\r\n\r\n", 1)[1].strip()


def test_encoded_payloads():
    page, both = "<p>Größe</p><p>two</p>".encode(), ["metadata", "conversion"]
    text = "Größe\ntwo".encode()
    packed = gzip.compress(page)
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(packed[i : i + 9]), packed[i : i + 9]) for i in range(0, len(packed), 9)) + b"0\r\n\r\n"
    assert _kinds_and_text("Content-Type: text/html\r\nContent-Encoding: gzip", packed) == (both, text)
    assert _kinds_and_text("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", chunked) == (both, text)
    assert _kinds_and_text("Content-Encoding: deflate", zlib.compress(page)) == (both, text)
    assert _kinds_and_text("Content-Encoding: deflate", zlib.compress(page)[2:-4]) == (both, text)
    assert _kinds_and_text("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page) == (both, text)
    assert _kinds_and_text("Content-Type: image/png", b"\x89PNG<p>x")[0] == ["metadata"]
    assert _kinds_and_text("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02")[0] == ["metadata"]


@pytest.mark.parametrize("part", ["<title>", "<svg ", "<a ", "<!--", "<html lang", "<p", "<noscript>x"])
def test_unfinished_tags_take_linear_time(part):
    begin = time.monotonic()
    _kinds_and_text("Content-Type: text/html", part.encode() * 200_000)
    assert time.monotonic() - begin < 10


def test_long_texts_without_breaks():
    """One word of many letters encodes as in the tiktoken library; spaced digits stay as they are."""
    bpe, draw = byte_bpe.load(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")), random.Random(5)
    other = tiktoken.Encoding("x", pat_str=r"[\s\S]+", mergeable_ranks=bpe.ids, special_tokens={})
    for letters, size in (("etaoinshrdlu", 100_000), ("ab", 30_000), ("a", 100_001), ("é漢x", 20_000)):
        text = "".join(draw.choices(letters, k=size))
        assert bpe.encode([text])[0].tolist() == other.encode_ordinary(text)
    digits = " ".join(draw.choices("01345789", k=500_000))
    restorer = toxicity.Restorer(np.zeros((toxicity.CLASSES,) * 3))
    begin = time.monotonic()
    assert restorer(digits) == digits
    restorer(digits[:40_001] + " x")
    assert time.monotonic() - begin < 30


def test_archive_records(spark):
    page = b"<html lang=en><head><title>A &amp; B</title></head><body><p>One</p><script>no()</script><p>Two <a href='x'>three</a>"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: x"
    rows = [
        (1, "<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", head + b"\r\n\r\n" + page, "sha1:ABC", "clash"),
        (2, None, None, None, None, None, None),
    ]
    responses = spark.createDataFrame(
        rows, "page_id long, record_id string, target_uri string, date string, block binary, payload_digest string, record string"
    )
    made = warc.derived_records(responses, keep=("page_id",)).collect()
    assert [(r.page_id, r.warc_type) for r in made] == [(1, "metadata"), (1, "conversion"), (2, "metadata"), (2, "conversion")]
    for r in made:
        fields, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        values = dict(line.split(": ", 1) for line in fields.decode().split("\r\n")[1:])
        body = rest[: int(values["Content-Length"])]
        assert rest[len(body) :] == b"\r\n\r\n" and warc.digest(body) == values["WARC-Block-Digest"] == r.block_digest
        assert values.get("WARC-Refers-To") == r.refers_to
        if r.page_id == 1 and r.warc_type == "conversion":
            assert body == b"One\nTwo three"
        if r.page_id == 1 and r.warc_type == "metadata":
            assert b"source-payload-digest: sha1:ABC\r\nsource-header: HTTP/1.1 200 OK" in body and b"title: A & B" in body
