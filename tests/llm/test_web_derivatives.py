from __future__ import annotations

import glob
import gzip

from casestar.llm.web_derivatives import derive_records, digest, page_text, write_warc

# A page made up for the test.
PAGE = (
    '<!DOCTYPE html><html lang="en"><head><title>A &amp; B</title><script>var t="</p>";</script></head><body><!-- <p>no</p> -->'
    "<a href='/x?a=1&amp;b=2'>Go</a><p>One  <b>t</b>wo &lt;3\nmore<br>next</p><script>open"
)


def test_text_and_fields(spark):
    rows = [(1, "http://h.example/a/", PAGE, "x"), (2, None, None, "x"), (None, "::", "", "x"), (1, "http://h.example/a/", PAGE, "x")]
    got = derive_records(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING, block STRING")).collect()
    assert len(got) == 2 * len(rows) and page_text(PAGE) == "Go\nOne two <3 more\nnext"
    metadata, conversion = [next(r for r in got if r.page_id == 1 and r.warc_type == kind) for kind in ("metadata", "conversion")]
    assert metadata.block == "title: A & B\r\nlanguage: en\r\noutlink: http://h.example/x?a=1&b=2\r\n"
    assert conversion.block == page_text(PAGE) and conversion.block_digest == digest(conversion.block.encode())
    assert metadata.refers_to == conversion.refers_to and metadata.record_id != conversion.record_id
    assert conversion.refers_to_payload_digest == digest(PAGE.encode())


def test_files_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://h.example/{k}", f"<p>é {k}</p>") for k in range(5)], "page_id LONG, url STRING, html STRING")
    records = derive_records(pages)
    write_warc(records, str(tmp_path / "warc"), "2024-01-01T00:00:00Z")
    read = {}
    for name in glob.glob(str(tmp_path / "warc" / "*.gz")):
        data = gzip.open(name).read()
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            first, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert first == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n" and digest(rest[:size]) == fields["WARC-Block-Digest"]
            read[fields["WARC-Record-ID"]] = (fields["WARC-Refers-To"], fields["WARC-Type"], rest[:size].decode())
            data = rest[size + 4 :]
    assert read == {r.record_id: (r.refers_to, r.warc_type, r.block) for r in records.collect()}
