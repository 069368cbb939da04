"""Web pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import time
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest

from enrollview.llm import html_text, url_filter, warc_archives
from enrollview.llm.url_filter import UrlRule

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<div id="main" class="post post-%d"><h1>News &amp; more</h1><p class="ad">Buy<p>First <b>bold</b>
line &lt;b&gt;<script>if (a < b) { "</div>" }</script><!-- <p>no</p> --> goes on<ul><li>one<li>two</ul>
<form><input name="q">Search</form><div class="comments"><p>I disagree at great length with all that was said</div></div>
<aside>Aside</aside><footer>&copy;</footer></body></html>"""


def test_main_text_by_the_consensus_of_a_host(spark):
    short = '<body><div class="post post-9">Brief.</div><div class="about">A long word about this site and all who write for it.</div></body>'
    rows = [(i, f"https://News.example.org/{i}", PAGE % i) for i in range(5)] + [(9, "https://news.example.org/9", short.replace("<body>", '<body class="has-sidebar">'))]
    rows += [(20, None, "plain &eacute; text"), (21, "http://a.example/", None), (22, "http://a.example/", ""), (23, "http://b.example/", "<p>x<div"), (0, "https://News.example.org/0", PAGE % 0)]
    found = html_text.main_texts(spark.createDataFrame([(*r, "host") for r in rows], "page_id long, url string, html string, host string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert texts[0] == texts[4] == "News & more\nFirst bold line <b> goes on\none\ntwo"
    assert [texts[i] for i in (20, 21, 22, 23)] == ["plain é text", "", "", "x<div"]
    assert all(r.n_chars == len(r.text) for r in found)


def test_text_of_a_short_article_is_not_that_of_a_longer_box(spark):
    long = '<html><body><div class="text">{}</div><div class="box">About this site, which is read by many.</div></body></html>'
    rows = [(i, "http://c.example/", long.format("A whole article about many things, told at length. " * 3)) for i in range(3)] + [(3, "http://c.example/", long.format("Brief."))]
    found = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Brief."


def _text_of(page: str) -> str:
    blocks = html_text.read_blocks(page)
    return html_text.text_at(blocks, html_text.best_container(blocks))


def test_elements_around_the_content_are_no_asides():
    story = "<p>A story of some length, told in one go.</p>"
    told = "A story of some length, told in one go."
    comments = f'<div class="comments"><article class="comment-body">{"I disagree at length. " * 20}</article></div>'
    sidebar = '<div class="sidebar">Weather: fair</div>'
    assert _text_of(f'<body><div class="layout has-sidebar"><article>{story}</article>{sidebar}{comments}</div></body>') == told
    assert _text_of(f'<body><div class="no-ads"><main>{story}</main></div>{comments}</body>') == told
    assert _text_of(f'<body><div class="no-ads"><article>{story}</article></div></body>') == told
    assert _text_of(f'<body><form action="/"><nav>Menu</nav><div class="text">{story}</div>{sidebar}{comments}</form></body>') == told
    assert _text_of(f'<body><div class="text">{story}</div>{sidebar}{comments}<form>Search</form></body>') == told


def test_title_and_lead_beside_the_body_of_an_article_stay(spark):
    inner = f'<h1>Title</h1><p>Lead</p><div class="body"><p>{"The story goes on. " * 20}</p></div><p>End</p>'
    box = '<div class="box">About this site, which is read by many.</div>'
    pages = [f"<body><article>{inner}</article>{box}</body>", f"<body><main>{inner}</main>{box}</body>", f'<body><div class="post">{inner}</div>{box}</body>']
    rows = [(10 * i + j, f"http://host{i}.example/{j}", page) for i, page in enumerate(pages) for j in range(3)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n")[:2] + r.text.split("\n")[3:] for r in found} == {i: ["Title", "Lead", "End"] for i, _, _ in rows}


def test_names_that_repeat_a_heading_drop_nothing_of_an_article():
    kept = [
        '<h2 id="social-impact">Social impact</h2>',
        '<h2 id="related-work">Related work</h2>',
        '<h2 id="search">Search</h2>',
        '<p class="share-price">The share price rose.</p>',
        '<section id="header-files">Header files are short.</section>',
    ]
    dropped = '<div id="comments">I disagree.</div><div class="social-share">Tell a friend</div><p class="advert">Buy now</p><nav>Menu</nav><div class="ad-slot">Buy</div>'
    page = f'<body><div id="site-header">News</div><article><p>{"The story goes on. " * 9}</p>{"".join(kept)}{dropped}</article></body>'
    lines = _text_of(page).split("\n")
    assert lines[1:] == ["Social impact", "Related work", "Search", "The share price rose.", "Header files are short."]


@pytest.mark.parametrize("element", ["<div>", "<div>x", '<div class="ad">x', "<nav><article>x", "<div></span>x", "<p><td>x"])
def test_pages_that_never_close_their_elements(element):
    page = f"<body><div>{'Some text that stands first. ' * 9}</div>" + element * (20_000 // element.count("<"))
    start = time.process_time()
    blocks = html_text.read_blocks(page)
    text = html_text.text_at(blocks, html_text.whole_container(blocks, html_text.best_container(blocks)))
    assert text
    assert time.process_time() - start < 3


RULES = (UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/"))


def test_the_longest_rule_decides(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "HTTP://WWW.Example.NET/en/1?q=://": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://x.org/fr": ("x.org", "/fr", None, "allow"),
        "https://x.org?fr/": ("x.org", "", None, "allow"),
        "x.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None, "x") for i, url in enumerate(cases)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean, branch string"), RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, bad boolean"), RULES).count() == 0


def test_templates_of_bad_pages_are_blocked(spark):
    rows = [(i, f"http://a.example/{'spam' if i % 4 == 0 else 'news' if i % 4 == 1 else 'blog'}/{i}/{i * 7}", i % 4 == 0 if i % 3 else None) for i in range(800)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), ()).toPandas()
    assert found.groupby("template").verdict.unique().map(list).to_dict() == {"/spam/*/*": ["block"], "/news/*/*": ["allow"], "/blog/*/*": ["allow"]}


def test_a_bad_section_among_many_is_blocked(spark):
    rows = [(i, f"http://a.example/s{i % 100}/{i}", i % 100 == 7 if i % 3 else None) for i in range(6000)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), ()).collect()
    assert {r.page_id % 100 for r in found if r.verdict == "block"} == {7}
    assert all(r.verdict == "block" for r in found if r.page_id % 100 == 7)


def test_templates_without_labels_are_judged_like_those_above(spark):
    rows = [(i, f"http://a.example/{'spam' if i % 2 else 'news'}/{'old' if i % 3 else 'new'}/{i}", i % 2 == 1 if i % 3 else None) for i in range(1200)]
    rows += [(5000, "http://b.example/x", None), (5001, "http://a.example", None), (5002, None, None)]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), ()).collect()}
    assert len(found) == len(rows)
    assert all(found[i].verdict == ("block" if i % 2 else "allow") for i in range(1200))
    assert {found[i].template for i in (3, 9)} == {"/spam/new/*"} and found[3].purity < 0.1
    assert [found[i].purity is None for i in (5000, 5001, 5002)] == [True, False, True]


def test_pages_come_back_from_their_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archives, "RANGE_BYTES", 3000)
    same, rows = "é" * 600, [(i, f"http://x.example/{i} b\n", f"<p>{i}</p>" * (i * 20)) for i in range(60)]
    rows += [(100 + i, None, same) for i in range(4)] + [(200, "u", "short"), (201, "u", "short"), (202, "u", None), (203, "u", ""), (None, None, same), (103, None, same)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    archives = warc_archives.write_archives(frame, str(tmp_path / "warc"))
    found = warc_archives.read_archives(archives).collect()
    payloads = {i: (html or "").encode() for i, _, html in rows}
    assert sorted(str(r.page_id) for r in found) == sorted(str(i) for i, _, _ in rows)
    for r in found:
        payload = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = r.page_id in (None, 100, 101, 102)
        assert (r.record_type, r.refers_to) == (("revisit", 103) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert warc_archives.read_archives(warc_archives.write_archives(frame.limit(0), str(tmp_path / "none"))).count() == 0


def test_records_follow_the_standard_and_are_indexed(spark, tmp_path):
    frame = spark.createDataFrame([(1, "http://b.example:80/x?q=1", "é" * 600), (2, "http://a.b.example/", "é" * 600)], "page_id long, url string, html string")
    path = warc_archives.write_archives(frame.coalesce(1), str(tmp_path), datetime(2024, 5, 6, 7, 8, 9)).first().archive
    with zipfile.ZipFile(path) as archive:
        data, lines = archive.read("archive/data.warc.gz"), archive.read("indexes/index.cdx").decode().splitlines()
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert resource["hash"] == "sha256:" + hashlib.sha256(archive.read(resource["path"])).hexdigest()
    assert [line.split(" ")[:2] for line in lines] == [["example,b,a)/", "20240506070809"], ["example,b:80)/x?q=1", "20240506070809"]]
    ids = {}
    for line in lines:
        entry = json.loads(line.split(" ", 2)[2])
        record = gzip.decompress(data[int(entry["offset"]) :][: int(entry["length"])]).decode()
        assert f"WARC-Target-URI: {entry['url']}\r\n" in record and "WARC-Date: 2024-05-06T07:08:09Z\r\n" in record
        ids[entry["mime"]] = re.findall(r"WARC-(?:Record-ID|Refers-To): (\S+)", record)
    assert ids["warc/revisit"][1] == ids["text/html"][0]


@pytest.mark.parametrize("index", [None, "indexes/index.cdx.gz"])
def test_archives_of_other_tools_are_read(spark, tmp_path, monkeypatch, index):
    monkeypatch.setattr(warc_archives, "RANGE_BYTES", 300)
    monkeypatch.setattr(warc_archives, "_WALK_BYTES", 50)
    # Made-up records with lower-case names, other record types and no digest.
    blocks = [("warcinfo", b"software: x"), *(("response", b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\n" + b"page %d " % i * i * 9) for i in range(5)), ("revisit", b"HTTP/1.1 200 OK\r\n\r\n")]
    heads = [f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Target-URI:http://x.example/{i}\r\ncontent-length: {len(block)}\r\n\r\n" for i, (kind, block) in enumerate(blocks)]
    records = [gzip.compress(head.encode() + block + b"\r\n\r\n") for head, (_, block) in zip(heads, blocks)]
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as archive:
        archive.writestr("archive/rec-1.warc.gz", b"".join(records))
        if index:
            entries = [{"filename": "rec-1.warc.gz", "offset": sum(map(len, records[:i])), "length": len(records[i])} for i in range(1, 7)]
            archive.writestr(index, gzip.compress("".join(f"example,x)/ 2024 {json.dumps(e)}\n" for e in entries).encode()))
    found = warc_archives.read_archives(spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "archive string")).collect()
    assert {r.url[-1]: r.payload and bytes(r.payload) for r in found} == {str(i + 1): b"page %d " % i * i * 9 for i in range(5)} | {"6": None}
    assert all(r.page_id is None and (r.payload is None or r.payload_digest == hashlib.sha1(r.payload).hexdigest()) for r in found)


@pytest.mark.parametrize("zip64", [False, True])
def test_members_are_located_in_zip_and_zip64_directories(zip64):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for name, data in (("a", b"first"), ("b/c", b"second" * 9)):
            with archive.open(name, "w", force_zip64=zip64) as member:
                member.write(data)
        archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        archive.comment = b"a comment"
    data = file.getvalue()
    members = warc_archives.archive_members(pa.PythonFile(io.BytesIO(data), "r"))
    assert {name: data[at : at + n] for name, (at, n) in members.items()} == {"a": b"first", "b/c": b"second" * 9}
    with pytest.raises(ValueError):
        warc_archives.archive_members(pa.PythonFile(io.BytesIO(b"no archive"), "r"))
