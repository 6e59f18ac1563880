"""URL verdicts, web archives and vector search on small invented rows."""

from __future__ import annotations

import base64
import hashlib
import os

from pyspark.sql import functions as F

from canvass.llm import url_templates, vector_search, warc


def test_url_rules_and_templates(spark):
    rows = [(1, None), (2, "no scheme"), (3, "http://A.Org/x?y"), (4, "https://b.net/q/1#t"), (5, "x://a.org"), (6, "x://a.org/no/2")]
    rows += [(100 + i, f"http://a.org/{'bad' if i % 2 else 'fine'}/{i}") for i in range(200)]
    rules = [url_templates.Rule("a.org/fine/", "allow"), url_templates.Rule("a.org/bad/1", "block")]
    got = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(got) == len(rows)
    assert (got[1].host, got[1].path, got[2].host) == ("", "", "")
    assert (got[3].host, got[3].path, got[5].path) == ("a.org", "/x", "")
    assert (got[100].rule, got[100].verdict) == ("a.org/fine/", "allow")
    assert (got[103].rule, got[103].verdict) == (None, "block")


def test_templates_tell_branches_apart_at_any_depth(spark):
    rows = [(i, f"http://a.org/a/b/c/d/e/{'bad' if i % 2 else 'fine'}/{i}") for i in range(200)]
    rules = [url_templates.Rule("a.org/a/b/c/d/e/fine/1", "allow"), url_templates.Rule("a.org/a/b/c/d/e/bad/1", "block")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    for r in url_templates.judge_urls(pages, rules).collect():
        assert r.verdict == ("block" if r.page_id % 2 else "allow") and r.template.startswith("/*/*/*/*/*/")
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


def test_archives_keep_records_with_markers_inside(spark, scratch):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    html = ["a" * 50, None, "", f"x{fake}y", fake, "a" * 50, "WARC/1.", "é" * 9000]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    warc.write_warc(pages.repartition(2), path)
    records = {int(r.record_id[10:-1]): r for r in warc.read_warc(spark, path).collect()}
    assert sorted(records) == list(range(len(html)))
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = min(j for j, t in enumerate(html) if (t or "") == (text or ""))
        assert records[i].type == ("response" if first == i else "revisit")
        assert records[i].digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if first == i:
            assert (records[i].payload_bytes, records[i].payload_digest) == (len(data), records[i].digest)
        else:
            assert records[i].refers_to == f"<urn:page:{first}>"


def test_marker_in_url_loses_no_record(spark, scratch):
    """Made-up URLs and payloads that hold the record marker, some thousands of times."""
    rows = [(i, "http://h/WARC/1.1/spec" if i % 3 == 0 else f"http://h/{i}", f"page {i}\r\n") for i in range(12)]
    rows += [(20, "http://h/WARC/1.", "WARC/1.1\r\n" * 3000), (21, "http://h/z", "x\nWARC/1.0\r\n\r\n" * 2000), (22, None, "end")]
    path = os.path.join(scratch, "archive")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = {int(r.record_id[10:-1]): r for r in warc.read_warc(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(rows)
    for page, url, html in rows:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (got[page].url, got[page].payload_bytes, got[page].payload_digest) == (url or "", len(html), digest)


def test_empty_archive(spark, scratch):
    path = os.path.join(scratch, "archive")
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_warc(spark, path).count() == 0


def test_neighbours_equal_brute_force(spark):
    vectors = {i: [(i * 7 + d * i) % 11 - 5 for d in range(6)] for i in range(300)} | {i: [1] * 6 for i in range(300, 340)}
    rows = [*vectors.items(), (900, None), (901, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.top_products(df, F.col("vec_id") % 20 == 0, k=5, shard_rows=90, leaf_size=8, query_rows=7)
    want = set()
    for q in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in got.collect()} == want
    assert vector_search.top_products(df.limit(0), F.lit(True)).count() == 0
    odd = spark.createDataFrame([([1.5, None],), ([float("nan")],), ([float("-inf")],), (None,), ([0.5],)], "v array<double>")
    assert [r[0] for r in odd.select(vector_search.quantise(F.col("v"))).collect()] == [None] * 4 + [[128]]
