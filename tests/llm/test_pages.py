"""Operators on web pages, on made-up pages."""

from __future__ import annotations

import hashlib

from tallyfold.llm import warc

PAGE = """<html><body class=home><header>Site</header><div id="cookie-notice">We use</div><div class=menu><a href=x>Home</a></div>
<main class="no-sidebar"><h1>T &lt;1&gt;</h1><p>One <b>bold</b>text<br>two<p>Three &nbsp; four<ul><li>a<li>b</ul><aside>no</aside>
<section class="comments"><article>me too</article></section><form>q</form><script>var x = "</p>";</script></main><footer>c</footer>"""


def test_archive_round_trip(spark, tmp_path):
    long_page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = [(1, "http://a/1", long_page), (2, "http://a/2", long_page), (9, "http://a b/\r\n9", long_page), (4, None, "short"), (5, "u", "short"), (6, "u", None), (6, "u", None)]
    path = str(tmp_path / "warc")
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.assemble_transactions(warc.read_records(spark, path, with_body=True)).collect()
    assert len(rows) == len(pages) and all(r.request and r.metadata for r in rows)
    kinds = sorted((r.response.kind, r.response.payload_bytes, r.response.payload_digest) for r in rows)
    want = [("revisit" if i in (1, 2) else "response", len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages]
    assert kinds == sorted(want)
    assert {r.response.body for r in rows if r.response.kind == "response"} == {long_page, "short", ""}


def test_revisits_name_the_page_they_repeat(spark, tmp_path):
    texts = ["a" * 1200, "b" * 1500, "é" * 500, "c" * 999, None, ""]
    pages = [(i, f"http://h/{i}", texts[i % 2 if i < 40 else i % 6]) for i in range(60)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    want = {}
    for i, _, html in pages:
        last = max(j for j, _, other in pages if (other or "") == (html or ""))
        want[i] = last if len((html or "").encode()) >= 1000 and last != i else None
    got = warc.archived_pages(spark, str(tmp_path)).collect()
    assert {r.page_id: r.refers_to for r in got} == want and len(got) == len(pages)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)


def test_revisits_of_rare_and_missing_responses(spark):
    rows = [("r1", 1, "response", None), ("r2", 2, "response", None), ("v0", 5, "revisit", "gone"), ("v1", 6, "revisit", "r2")]
    rows += [(f"w{i}", 10 + i, "revisit", "r1") for i in range(8)]
    captures = spark.createDataFrame(rows, "capture_id string, page_id long, record_type string, original string")
    for heavy in (1, 3, 1000):
        got = {r.page_id: r.refers_to for r in warc.find_originals(captures, heavy).collect()}
        assert got == {1: None, 2: None, 5: None, 6: 2} | {10 + i: 1 for i in range(8)}
    assert warc.find_originals(captures.limit(0)).count() == 0
