"""Web archives, url verdicts and license scans on small tables made up for the tests."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from risklake.llm import licenses, url_trust, warc


def test_archives_round_trip_at_any_split(spark, scratch):
    page = b"<p>" + os.urandom(3000) + warc.MAGIC * 5 + b"WARC/1.1" + b"</p>"
    rows = [(1, "http://a/1", page), (2, "http://a/2", page), (3, None, page), (4, "line\nbreak", b"small"), (5, "u", b"small"),
            (6, "u", None), (7, "u", b""), (None, None, b"y" * 2000), (8, "big", b"z" * (17 << 20))]
    table = spark.createDataFrame(rows, "id bigint, url string, payload binary").repartition(3)
    warc.write_archives(table, f"{scratch}/w", date="2026-01-01T00:00:00Z")
    for split in (1 << 26, 777):
        found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/w", split).collect()}
        assert len(found) == len(rows)
        assert {k: r.refers_to for k, r in found.items() if r.refers_to} == {"1": "3", "2": "3"}
        assert bytes(found["3"].payload) == page and found["1"].payload is None
        assert found["1"].payload_bytes == len(page) and found["1"].payload_digest == found["3"].payload_digest
        assert found["8"].payload_bytes == 17 << 20 and found["6"].payload_bytes == 0
        assert found["4"].url == "line%0Abreak" and found[None].record_type == "response"
    whole = b"".join(gzip.decompress(open(f"{scratch}/w/{n}", "rb").read()) for n in os.listdir(f"{scratch}/w") if n.startswith("part"))
    assert whole.count(b"WARC/1.1\r\n") == len(rows)


RULES = [("org/", "allow"), ("bad.org/es/", "block"), ("com/", "block")]


def test_rules_and_trust(spark):
    def link(*hosts):
        return "".join(f'<a class="x" href="https://{h}/p">x</a>' for h in hosts)

    rows = [(1, "https://WWW.Good.org/a?b#c", link("friend.net")), (2, "http://bad.org/es/1", None), (3, "https://bad.org", ""),
            (4, "http://spam.com/x", ""), (5, "http://farm.net/", link("spam.com", "spam.com")), (6, "http://friend.net#t", ""),
            (7, None, None), (8, "no host", link("spam.com")), (9, "http://notorg/x", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("host", F.lit("clash"))
    found = {r.page_id: r for r in url_trust.judge_urls(pages, RULES).collect()}
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {
        1: ("org/", "allow"), 2: ("bad.org/es/", "block"), 3: (None, "block"), 4: ("com/", "block"), 5: (None, "block"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}
    assert (found[1].host, found[1].path, found[3].path, found[8].host) == ("www.good.org", "/a", "", "")
    assert found[6].trust > 0 and found[5].distrust > 0
    assert url_trust.judge_urls(pages.limit(0), RULES).collect() == []


def test_distrust_reaches_hosts_far_from_a_seed(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">x</a>') for i in range(20)] + [(20, "http://h20.net/", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = url_trust.judge_urls(pages, [("h20.net/", "block")]).collect()
    assert {r.verdict for r in found} == {"block"} and len(found) == 21


def test_license_of_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License.\nmore"), (2, "a/b/c.txt", "nothing"), (3, "a/b/d/LICENSE.md", "All rights reserved."),
            (4, "a/b/d/e.txt", None), (5, "a/b/d/f.txt", "x\n  licensed under the APACHE license, version 2.0\n"), (6, "z.txt", ""),
            (7, None, "All rights reserved."), (8, "ab/x.txt", "this license is a word in a long line that names none of them")]
    files = spark.createDataFrame(rows, "file_id bigint, path string, text string").withColumn("license", F.lit("clash"))
    found = {r.file_id: (r.license, r.inherited_from) for r in licenses.scan(files).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", "a"), 3: ("proprietary", None), 4: ("proprietary", "a/b/d"), 5: ("Apache-2.0", None),
                     6: (None, None), 7: ("proprietary", None), 8: (None, None)}
    assert licenses.scan(files.limit(0)).collect() == []


def test_whole_license_files_and_headers(spark):
    texts = dict(licenses.full_texts())
    bsd = texts["BSD-3-Clause"].replace("<year>, <copyright holders>", "2019, A Company made up for this test")
    comment = "".join(f" * {line}\n" for line in texts["BSD-3-Clause"].split("\n"))
    gpl = "# you can redistribute it and/or modify it under the terms of the GNU\n# General Public License as published by the Free\n" \
          "# Software Foundation; either version 2 of the License, or (at your\n# option) any later version.\n\nimport os\n"
    rows = [(1, "a/LICENSE", bsd), (2, "a/code.c", "int x;"), (3, "b/code.c", f"/*\n{comment} */\nint x;"), (4, "b/other.py", gpl),
            (5, "c/LICENSE", bsd), (6, "c/COPYING", "All rights reserved."), (7, "c/x", None)]
    rows += [(10 + n, f"{name}/COPYING", text + " extra words") for n, (name, text) in enumerate(texts.items())]
    found = {r.file_id: r.license for r in licenses.scan(spark.createDataFrame(rows, "file_id bigint, path string, text string")).collect()}
    assert [found[n] for n in range(1, 7)] == ["BSD-3-Clause", "BSD-3-Clause", "BSD-3-Clause", "GPL-2.0", "BSD-3-Clause", "proprietary"]
    assert [found[10 + n] for n in range(len(texts))] == list(texts)


def test_an_empty_tree(spark):
    assert licenses.scan(spark.createDataFrame([], "file_id bigint, path string, text string")).collect() == []
