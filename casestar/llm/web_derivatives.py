"""Metadata and plain-text conversion records derived from captured web pages, in WARC form.

Every page yields two records that refer to its response record: a ``metadata``
record with the page's title, language and links, and a ``conversion`` record
with its text.  Both keep the response's address and payload digest, and carry a
digest of their own block.  Record ids are name-based UUIDs of the address, the
page id and the payload, so a repeated run gives the same ids and links.

Null pages are empty ones: their text is empty and their metadata has no title,
language or link.  A null address is left out of the headers.  Repeated rows give
records with equal ids.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text of the page; one left open reaches to the end.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_HEAD = re.compile(r"<head\b.*?</head\s*>", re.S | re.I)
_BREAK = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    r"|section|table|td|th|tr|ul)\b[^>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_RECORDS = (
    "page_id long, warc_type string, record_id string, refers_to string, target_uri string, content_type string, "
    "refers_to_payload_digest string, block_digest string, content_length long, block string"
)


def page_text(page: str) -> str:
    """The visible text of a page, one line for each block element."""
    page = _HEAD.sub("", _HIDDEN.sub("", page))
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page.replace("\n", " "))))
    return _LINES.sub("\n", _SPACES.sub(" ", text)).strip()


def _join(address: str, link: str) -> str:
    try:
        return urljoin(address, link)
    except ValueError:  # no valid address; kept as it stands
        return link


def page_fields(page: str, address: str) -> str:
    """Title, language and links of a page as lines of ``name: value``."""
    shown = _HIDDEN.sub("", page)
    plain = lambda value: " ".join(html.unescape(value).split())
    fields = [("title", plain(m[1])) for m in _TITLE.finditer(shown)][:1]
    fields += [("language", m[1]) for m in _LANGUAGE.finditer(shown)][:1]
    fields += [("outlink", _join(address, plain(m[1] or m[2] or m[3] or ""))) for m in _LINK.finditer(shown)]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            content, address = page["html"] or "", page["url"]
            payload = digest(content.encode())
            response = _record_id("response", address, page["page_id"], payload)
            for kind, content_type, block in (
                ("metadata", "application/warc-fields", page_fields(content, address or "")),
                ("conversion", "text/plain; charset=utf-8", page_text(content)),
            ):
                raw = block.encode()
                record = _record_id(kind, response)
                rows.append((page["page_id"], kind, record, response, address, content_type, payload, digest(raw), len(raw), block))
        yield pa.record_batch(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=_NAMES
        )


_NAMES = [field.split()[0] for field in _RECORDS.split(", ")]
_TYPES = [pa.int64() if field.endswith("long") else pa.string() for field in _RECORDS.split(", ")]


def derive_records(pages: DataFrame) -> DataFrame:
    """The two derived records of every page (``page_id``, ``url``, ``html``)."""
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(_derive, _RECORDS)


def record_text(date: str) -> Column:
    """A whole record as text but for its two closing line ends; ``date`` is the WARC-Date."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("warc_type")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")),
        F.coalesce(line("WARC-Target-URI", F.col("target_uri")), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.col("refers_to_payload_digest")),
        line("WARC-Block-Digest", F.col("block_digest")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.col("content_length").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )


def write_warc(records: DataFrame, path: str, date: str) -> None:
    """Write records as gzipped WARC files, one for each partition."""
    text = records.select(record_text(date).alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
