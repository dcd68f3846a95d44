"""Derived WARC records: what a web archive keeps beside the pages it captured.

Each response record gives a metadata record (its source headers, digest, title, language and number of
links) and, if it holds text, a conversion record (its plain text). Both name the response in WARC-Refers-To. Record
identifiers follow from the response's, so that a repeated run writes the same records. The ``record``
column holds whole records; written one after another they are a WARC file.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPENS_HIDDEN = re.compile(r"(?i)<(?:!--|(script|style|noscript|template|svg|title)\b)")
BREAKS = re.compile(r"(?i)<(?:br|/?(?:p|div|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|blockquote|pre))\b[^>]*>")
TAG = re.compile(r"(?s)</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"(?i)<title[^<>]*>")
LANGUAGE = re.compile(r"""(?i)<html[^<>]*\blang=["']?([\w-]+)""")
LINK = re.compile(r"(?i)<a\s[^<>]*\bhref=")
TEXT_TYPE = re.compile(r"text/|application/(?:xhtml|xml|json|javascript|[\w.-]+\+(?:xml|json))")
CHARSET = re.compile(r"(?i)^content-type:[^\r\n]*charset=[\"']?([\w-]+)", re.M)


def without_hidden(page: str) -> str:
    """The page without comments and the elements whose text isn't shown.

    A head needs no rule of its own: of what may stand in it, only these elements hold text. Without an end
    tag, comments, scripts and styles go on to the end of the page; other elements lose only their tag.
    """
    kept, at, ends = [], 0, {}
    for opening in OPENS_HIDDEN.finditer(page):
        if opening.start() < at:
            continue
        kept.append(page[at : opening.start()])
        name = (opening[1] or "").lower()
        tag_end = page.find(">", opening.end()) + 1 if name else opening.end()
        if name and page[tag_end - 2 : tag_end] == "/>":
            at = tag_end
            continue
        if name not in ends:
            ends[name] = re.finditer(rf"(?i)</{name}\s*>" if name else "-->", page)
            ends[name, "next"] = next(ends[name], None)
        while (end := ends[name, "next"]) and end.start() < opening.end():
            ends[name, "next"] = next(ends[name], None)
        if end:
            at = end.end()
        elif name in ("", "script", "style") or not tag_end:
            return " ".join(kept)
        else:
            at = tag_end
    return " ".join([*kept, page[at:]])


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    shown = without_hidden(page)
    tags_end = shown.rfind(">") + 1  # no tag ends after it
    text = TAG.sub("", BREAKS.sub("\n", shown[:tags_end])) + shown[tags_end:]
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """A SHA-1 digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, source: dict, content_type: str, body: bytes) -> tuple[str, str, bytes]:
    """(record id, block digest, whole record) of a record derived from the response ``source``."""
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + (source['record_id'] or ''))}>"
    block = digest(body)
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Date", source["date"]), ("WARC-Refers-To", source["record_id"]),
        ("WARC-Target-URI", source["target_uri"]), ("WARC-Block-Digest", block), ("Content-Type", content_type),
        ("Content-Length", str(len(body))),
    ]
    head = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields if v)
    return name, block, f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def _one_line(value: str) -> str:
    return re.sub(r"[\r\n]+\s*", " ", value)


def header(headers: str, name: str) -> str:
    """The value of an HTTP header in lower case; empty where it is absent."""
    found = re.search(rf"(?im)^{name}:[ \t]*([^\r\n]*)", headers)
    return found[1].strip().lower() if found else ""


def joined_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; a body whose first chunk has no size is as it was."""
    parts, at = [], 0
    while (line_end := body.find(b"\r\n", at, at + 1000)) >= 0:
        try:
            size = int(body[at:line_end].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(parts)
        parts.append(body[line_end + 2 : line_end + 2 + size])
        at = line_end + 4 + size
    return b"".join(parts) or body


def decoded_payload(headers: str, body: bytes) -> bytes | None:
    """The payload without its transfer and content encodings; None if one of them is unknown.

    Of a damaged or cut off payload, what can be read counts. One that isn't compressed, whatever its
    headers say, is as it was: some archives store payloads decoded under their old headers.
    """
    if "chunked" in header(headers, "transfer-encoding"):
        body = joined_chunks(body)
    for encoding in reversed(header(headers, "content-encoding").split(",")):
        encoding = encoding.strip()
        if encoding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
        elif encoding not in ("", "identity"):
            return None
    return body


def _inflated(body: bytes) -> bytes:
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # gzip or zlib by its head, then bare deflate
        stream, parts = zlib.decompressobj(window), []
        try:
            for at in range(0, len(body), 65_536):
                parts.append(stream.decompress(body[at : at + 65_536]))
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def page_title(page: str) -> str:
    opening = TITLE.search(page)
    end = re.compile("(?i)</title").search(page, opening.end()) if opening else None
    return " ".join(html.unescape(page[opening.end() : end.start()]).split()) if end else ""


def derive(source: dict) -> list[dict]:
    """The records derived from one response (HTTP head, empty line, payload).

    Every response gives a metadata record. A conversion record follows if the payload is text that can be
    decoded; without a Content-Type it counts as text.
    """
    head, gap, payload = (source["block"] or b"").partition(b"\r\n\r\n")
    if not gap:
        head, payload = b"", head
    headers = head.decode("latin-1")
    charset, content_type = CHARSET.search(headers), header(headers, "content-type")
    content = decoded_payload(headers, payload) if not content_type or TEXT_TYPE.match(content_type) else None
    try:
        page = (content or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = (content or b"").decode("utf-8", "replace")
    language = LANGUAGE.search(page)
    facts = [
        ("source-payload-digest", source["payload_digest"] or digest(payload)),
        *(("source-header", line) for line in headers.split("\r\n") if line),
        ("title", page_title(page)),
        ("language", language[1] if language else ""),
        ("links", str(len(LINK.findall(page))) if content is not None else ""),
    ]
    about = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in facts if v).encode()
    records = [("metadata", "application/warc-fields", about)]
    if content is not None:
        records.append(("conversion", "text/plain; charset=utf-8", plain_text(page).encode()))
    made = []
    for kind, content_type, body in records:
        name, block, whole = record(kind, source, content_type, body)
        made.append({"warc_type": kind, "record_id": name, "block_digest": block, "record": whole})
    return made


DERIVED = "array<struct<warc_type: string, record_id: string, block_digest: string, record: binary>>"
ARROW_DERIVED = pa.list_(
    pa.struct([("warc_type", pa.string()), ("record_id", pa.string()), ("block_digest", pa.string()), ("record", pa.binary())])
)


def _derived(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for sources in batches:
        yield pa.array([derive(s.as_py()) for s in sources], ARROW_DERIVED)


def derived_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per derived record, two for a response that holds text: the columns in ``keep``, refers_to, warc_type, record_id, block_digest, record.

    ``responses`` has record_id, target_uri, date (as the record writes it), block (binary: HTTP head, empty
    line and payload) and payload_digest. Null fields are left out of the records; a null or empty block
    gives records of an empty page. Repeated responses give repeated records; an empty table an empty result.
    """
    source = F.struct("record_id", "target_uri", "date", F.col("block").cast("binary").alias("block"), "payload_digest")
    kept = [F.col(c).alias(f"_kept_{i}") for i, c in enumerate(keep)]
    rows = responses.select(*kept, F.col("record_id").alias("refers_to"), F.explode(F.arrow_udf(_derived, DERIVED)(source)).alias("r"))
    return rows.select(*[F.col(f"_kept_{i}").alias(c) for i, c in enumerate(keep)], "refers_to", "r.*")
