"""Operators on web pages and vectors against plain versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter

import numpy as np
import pytest

from ticketyard.llm.code_search import nearest_codes, sign_code
from ticketyard.llm.near_vectors import _directions, collisions, near_vectors
from ticketyard.llm.page_text import extract_text
from ticketyard.llm.web_archives import INFLATED, _Inflated, archive_pages

PAGE = (
    '<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>'
    '<div class="cookie-notice">We use cookies</div><div class="post-{n}"><h1>Title &amp; {n}</h1><p>First <b>para</b>graph<br>with&nbsp;more  text.'
    '<p>Second one</p><script>var t = "</p>";</script><!-- <p>gone</p> --></div><div class="sidebar"><p>Side</p></div>'
    '<section id="comments"><p>A reader writes more than the article itself has to say, again and again and again.</p></section></body></html>'
)


def test_archives_return_every_payload(spark):
    rows = [(3, "http://a/3", "same"), (1, "http://a/1", "same"), (2, None, None), (5, "http://a/5", ""), (4, "u v", "é\r\n\r\nWARC/1.1\r\n"), (None, "x", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = archive_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    refers = {3: 1, 5: 2}
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, "revisit" if page_id in refers else "response", refers.get(page_id)] += 1
    assert Counter(map(tuple, found)) == expected
    assert archive_pages(pages.limit(0)).count() == 0


def test_archives_inflate_in_bounded_pieces():
    content = bytes(50 << 20) + b"end\r\n"
    archive = _Inflated(io.BytesIO(gzip.compress(content) + gzip.compress(b"next\r\n")))
    assert archive.fill() and len(archive.held) <= INFLATED
    assert archive.until(b"\r\n") == content
    assert archive.take(6) == b"next\r\n"
    assert archive.until(b"\r\n") is None


def test_pages_keep_the_article_alone(spark):
    rows = [(i, f"http://host/{i}", PAGE.replace("{n}", str(i))) for i in range(3)] + [(7, None, None), (8, "http://other", "plain <b>text"), (9, "http://host/9", "<p>short</p>")]
    found = dict(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    expected = {i: f"Title & {i}\nFirst paragraph with more text.\nSecond one" for i in range(3)}
    assert found == expected | {7: "", 8: "plain text", 9: "short"}


def test_pages_keep_text_around_a_nested_container(spark):
    """Most pages have all their text in div.body, and one has more outside it."""
    page = '<body><div class="post">{}<div class="body"><p>{}</p></div></div></body>'
    rows = [(i, f"http://host/{i}", page.format("", f"{i} " + "inner " * 80)) for i in range(5)]
    rows.append((9, "http://host/9", page.format("<p>" + "outer " * 150 + "</p>", "inner " * 83)))
    found = dict(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert found[9] == ("outer " * 150).strip() + "\n" + ("inner " * 83).strip()
    assert found[1] == "1 " + ("inner " * 80).strip()


@pytest.mark.parametrize("pages", [1, 4])
def test_pages_keep_unequal_sibling_blocks(spark, pages):
    page = (
        '<body><div class="top">The Site | Daily</div><div class="post"><div class="intro"><p>{0} {1}</p></div><div class="body"><p>{0} {2}</p></div></div>'
        '<div class="links"><a href="/">Elsewhere</a></div><div class="bottom">All rights reserved.</div></body>'
    )
    intro, body = ("intro " * 50).strip(), ("body " * 140).strip()
    rows = [(i, f"http://host/{i}", page.format(i, intro, body)) for i in range(pages)]
    found = dict(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text").collect())
    for i in range(pages):
        assert f"{i} {intro}\n{i} {body}" in found[i]
        assert pages == 1 or found[i] == f"{i} {intro}\n{i} {body}"


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int | None, list[float | None] | None]]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 64))
    out = [(i, (centres[i % 30] + rng.normal(size=64) * 0.15).tolist()) for i in range(200)]
    out += [(300 + i, out[0][1]) for i in range(20)]
    return out + [(400, None), (401, [0.0] * 64), (402, [None, *[1.0] * 63]), (403, [float("nan")] * 64), (404, []), (405, [2 * v for v in out[1][1]])]


def test_near_vectors_match_all_pairs(spark, vectors):
    usable = {i: np.array(v) for i, v in vectors if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = np.array(list(usable))
    x = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = x @ x.T >= 0.95
    group = ids.copy()
    for _ in ids:
        group = np.array([group[row].min() for row in linked])
    expected = {int(i): (int(n) - 1, int(g), bool(g == i)) for i, n, g in zip(ids, linked.sum(axis=1), group)}
    expected |= {i: (0, i, True) for i, _ in vectors if i not in usable}
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert {r[0]: tuple(r[1:]) for r in near_vectors(table, 0.95).collect()} == expected


@pytest.mark.parametrize("size", [1, 254, 255, 256, 257, 65_536])
def test_collisions_count_the_lines_whose_windows_hold_a_vector(size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(4, 16))
    x, y = (centres[rng.integers(0, 4, n)] + rng.normal(size=(n, 16)) * 0.2 for n in (20, size))
    y[size // 2 :] = y[0]
    lines = _directions(16)[2]
    expected = sum((np.abs(a[:, None] - b[None]) <= 0.3).astype(int) for a, b in zip((x @ lines).T, (y @ lines).T))
    found = collisions(x, y, 0.3)
    assert (found == expected).all() and found.nbytes == found.size


def test_nearest_codes_match_a_full_scan(spark, vectors):
    codes = {i: sum(1 << b for b, c in enumerate(v[:64]) if c is not None and c > 0) for i, v in vectors if v is not None}
    table = spark.createDataFrame(vectors, "id long, embedding array<double>").select("id", sign_code("embedding").alias("code"))
    found = nearest_codes(table.where("id % 20 = 0"), table, k=7).collect()
    for query in (i for i in codes if i % 20 == 0):
        expected = sorted(((codes[query] ^ c).bit_count(), i) for i, c in codes.items() if i != query)[:7]
        assert [(r.distance, r.id) for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == expected
    few = table.where("id < 3")
    assert nearest_codes(few, few, k=7).count() == 6
    assert nearest_codes(table.limit(0), table, k=7).count() == 0


@pytest.mark.parametrize(("part", "left"), [
    ('<p>a <svg class="i"/> b</p><p>c</p>', "a b\nc"),
    ('<p>a <svg><text>x</text></svg>b</p>', "a b"),
    ("<p>a <button>Go</p><p>c</p>", "a\nc"),
    ('<p>a <object data="a"> b</p><p>c</p>', "a b\nc"),
    ("<p>a <math><mi>x</mi></math></p>", "a x"),
    ('<section class="related-work"><p>b</p></section>', "b"),
    ('<div class="share-price">b</div><table class="search-times"><tr><td>c</table><div class="hidden-gems">d</div>', "b\nc\nd"),
    ('<p class="advert">b<p>c</p><p>d <span class="ad">buy <span>x</span> now</span> e</p>', "c\nd e"),
    ('<ul><li class="ad-slot">b<li>c</ul><blockquote class="comment"><p>x</p><p>y</p></blockquote><p>d', "c\nd"),
    ('<div class="site-footer"><p>b</p></div><h2 id="comments">On comments</h2>', "On comments"),
])
def test_articles_lose_nothing_but_parts_beside_them(spark, part, left):
    page = f"<body><nav>Menu</nav><article><h1>Title</h1>{part}</article><footer>Foot</footer></body>"
    found = extract_text(spark.createDataFrame([(1, "http://h/1", page)], "page_id long, url string, html string")).first()
    assert found.text == f"Title\n{left}"
