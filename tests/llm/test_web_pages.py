"""Main text and WARC derivatives of small made-up pages."""

from __future__ import annotations

import gzip
import glob

import pytest

from ratecraft.llm import html_leaves, main_text, warc_derivatives
from ratecraft.workspace import fresh_path

PAGE = """<html><head><title>T</title><script>if (a<b) x="</p>"</script></head><body><header><a href=/>Site</a></header>
<nav><ul><li>Home<li>News</ul></nav><div id=cookie-notice>Cookies!</div><article class="story"><h1>A &amp; B</h1>
<p>One<br>two <b>bold</b>.<p>Three.<div class="ad">Buy</div><p>End.</article>
<section class="comments"><div class="comment"><p>Nice post</p></div></section><form><label>Name</label></form><footer>&copy; x</footer>"""


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a<svg><path d=x><text>no</text><p>b<p>c", "a\nb\nc"),
        ("<p>a<svg><path d=x><text>no</text></svg>b<svg/>c", "a\nb\nc"),
        ("<p>a<object data=x>b<p>c", "a\nb\nc"),
        ("<p>a<script>b<p>c", "a"),
        ("<p>if <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> then", "if x=1 then"),
        ("<p>if <math><mi>x</mi><p>b", "if x\nb"),
    ],
)
def test_formulas_stay_and_unclosed_drawings_end(html, text):
    assert html_leaves.plain_text(html) == text


def test_main_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<"), (5, PAGE.replace("Three", "3 " * 20000))], "page_id long, html string")
    got = {r.page_id: r.main_text for r in main_text.extract_main_text(pages, main_text.fit_labeller(pages)).collect()}
    assert got[1] == "A & B\n\nOne two bold.\n\nThree.\n\nEnd." and got[2] == got[3] == ""
    assert len(got[5]) > 40000


def test_derivatives_refer_to_their_response(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n" + gzip.compress(b"<p>caf\xc3\xa9<p>b")
    source = {"WARC-Type": "response", "WARC-Target-URI": "http://a.example/", "WARC-Payload-Digest": "sha1:ABC"}
    rows = [("<r1>", source, http), ("<r2>", source, None), (None, source, http), ("<r3>", {"WARC-Type": "request"}, http), ("<r4>", None, http)]
    records = warc_derivatives.build_derivatives(spark.createDataFrame(rows, "record_id string, headers map<string,string>, block binary"))
    got = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert set(got) == {(i, t) for i in ("<r1>", "<r2>") for t in ("metadata", "conversion")}
    text, about = got["<r1>", "conversion"], got["<r1>", "metadata"]
    assert text.block == "café\nb" and text.headers["Content-Length"] == "7" and text.headers["WARC-Refers-To"] == "<r1>"
    assert "source-payload-digest: sha1:ABC\r\n" in about.block and f"derived-conversion: {text.record_id}\r\n" in about.block
    path = fresh_path(spark, "test_warc")
    warc_derivatives.write_warc(records, path)
    written = b"".join(gzip.open(f).read() for f in glob.glob(f"{path.removeprefix('file:')}/*.gz"))
    assert written.count(b"WARC/1.1\r\nWARC-Type: ") == 4 and "\r\n\r\ncafé\nb\r\n\r\n".encode() in written
