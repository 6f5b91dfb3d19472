"""Archives read back what was written; URL verdicts follow the rules. All pages are made up."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from sensorwatch.llm.archives import lookup, read_records, write_archives
from sensorwatch.llm.hosts import DAMPING, judge_urls, spread
from sensorwatch.session import run_folder


def test_archive_round_trip(spark):
    same = "<p>zażółć</p>" * 20
    rows = [(i, f"http://h{i % 7}.example.org/p/{i}?q=ü", f"page {i} " * (i % 90)) for i in range(300)]
    rows += [(1000, "http://a.net/", same), (1001, "http://b.net/", same), (1001, "http://b.net/", same), (1002, None, None),
             (None, "no scheme\r\nX: 1", same), (1003, "", "tiny"), (1004, "", "tiny"), (1005, "x://y", "long " * 300_000)]
    pages = spark.createDataFrame([(*r, b"") for r in rows], "page_id long, url string, html string, payload binary")
    folder = run_folder(spark, "archive-test")
    directory = write_archives(pages, folder)
    got = read_records(directory, folder).collect()
    assert len(got) == len(rows)
    html = {(r[0], r[1]): r[2] or "" for r in rows}
    for r in got:
        payload = html[r.page_id, r.url].encode()
        assert r.payload_digest == hashlib.sha256(payload).hexdigest() and r.payload_bytes == len(payload)
        revisit = r.page_id == 1001
        assert (r.record_type, r.refers_to) == (("revisit", 1000) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload or len(payload) == 0
    found = lookup(directory, folder, ["http://h3.example.org/p/3?q=ü", "http://absent.org/"]).collect()
    assert [r.page_id for r in found] == [3]
    assert read_records(write_archives(pages.limit(0), run_folder(spark, "archive-test")), folder).count() == 0


def test_url_verdicts(spark):
    link = '<a href="http://{}/x">to</a>'
    rows = [
        (1, "http://Bad.NET/a?b", link.format("friend.io")), (2, "https://sub.example.net/en/x#f", ""), (3, "http://example.net/de/", ""),
        (4, "http://www.example.com/de/1", ""), (5, "http://good.org/fr/1", link.format("liked.io")), (6, "http://notexample.com/de/", ""),
        (7, "http://liked.io/", ""), (8, "http://fan.io/", link.format("bad.net")), (9, None, None), (10, "nothing", ""), (10, "nothing", ""),
        (None, "x://net", link.format("a" * 100_000)), (11, "http://net", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = judge_urls(pages)
    assert got.count() == len(rows)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert found[1] == ("bad.net", "/a", "net/", "block")
    assert found[2] == ("sub.example.net", "/en/x", "example.net/en/", "allow")
    assert found[3] == ("example.net", "/de/", "net/", "block")
    assert found[4] == ("www.example.com", "/de/1", "example.com/de/", "block")
    assert found[5] == ("good.org", "/fr/1", "org/fr/", "allow")
    assert found[6][2] is None
    assert found[7][2:] == (None, "allow") and found[8][2:] == (None, "block")
    assert found[9] == ("", "", None, "allow") and found[10] == ("", "", None, "allow")
    # A rule's path begins with "/", which a bare host does not have.
    assert found[11] == ("net", "", None, found[11][3])
    assert judge_urls(pages.limit(0)).count() == 0


def test_few_ruled_pages_speak_for_their_host(spark):
    rules = (("block", "io", "/bad/"), ("allow", "io", "/good/"))
    paths = {"pills.io": ["bad/1", "2", "3", "4"], "fine.io": ["good/1", "2", "3", "4"], "mixed.io": ["bad/1", "good/1", "good/2", "good/3", "2"]}
    rows = [(f"http://{host}/{path}", "") for host, own in paths.items() for path in own]
    rows.append(("http://fan.com/", '<a href="http://pills.io/2">to</a>'))
    pages = spark.createDataFrame(rows, "url string, html string").withColumn("page_id", F.monotonically_increasing_id())
    verdicts = {(r.host, r.verdict) for r in judge_urls(pages, rules).where("rule is null").collect()}
    assert verdicts == {("pills.io", "block"), ("fine.io", "allow"), ("mixed.io", "allow"), ("fan.com", "block")}


def test_one_bad_page_does_not_block_a_large_host_nor_its_neighbours(spark):
    rows = [(f"http://big.com/{i}", "") for i in range(300)] + [("http://big.com/bad/", "")]
    rows += [("http://shop.co.uk/bad/", ""), ("http://shop.co.uk/1", ""), ("http://school.co.uk/1", "")]
    rows += [("http://www.shop.co.uk/1", "")]       # a subdomain shares in the standing of its site
    pages = spark.createDataFrame(rows, "url string, html string").withColumn("page_id", F.monotonically_increasing_id())
    rules = (("block", "com", "/bad/"), ("block", "uk", "/bad/"))
    verdicts = {(r.host, r.verdict) for r in judge_urls(pages, rules).where("rule is null").collect()}
    assert verdicts == {("big.com", "allow"), ("shop.co.uk", "block"), ("www.shop.co.uk", "block"), ("school.co.uk", "allow")}


def test_ranks_equal_a_dense_calculation(spark):
    rng = np.random.default_rng(2)
    links = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    seeds = rng.random(12)
    table = spark.createDataFrame([("k", str(a), str(b), int(links[a, b])) for a, b in zip(*np.nonzero(links))], "kind string, a string, b string, n long")
    start = spark.createDataFrame([("k", str(i), float(w)) for i, w in enumerate(seeds)], "kind string, host string, weight double")
    share = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    want = np.linalg.solve(np.eye(12) - DAMPING * share.T, (1 - DAMPING) * seeds / seeds.sum())
    got = {r["host"]: r["rank"] for r in spread(table, start, settled=1e-9).collect()}
    assert np.allclose([got[str(i)] for i in range(12)], want, atol=1e-7)
