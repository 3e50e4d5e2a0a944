"""Operators over pages and vectors on rows made up for the tests."""

import numpy as np
import pytest

from emberline.llm import html, urls, vectors

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></ul></nav><div class="ad">Buy</div><article><h1>Title {0}</h1>
<p>Fish &amp; chips,   {0}<br>cheap<p>Second <b>bold</b>{1}<div class="comments"><p>Reader says</div>
<form><p>Mail</form></article><footer>&copy; x</footer></body></html>"""


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://a.org/{i}", PAGE.format(i, "<ul><li>one<li>two</ul>" if i % 2 else "")) for i in range(12)]
    rows += [(20, None, None), (21, "http://b.org", ""), (22, "http://b.org/x", "<div>" * 3000 + "deep" + "</div>" * 3000),
             (23, "http://a.org/23", "<p>no article here</p>"), (24, "http://c.org", "<article>cut &amp; of<p>f <a hr")]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_article_text(pages):
    got = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert got[2] == "Title 2\n\nFish & chips, 2 cheap\n\nSecond bold"
    assert got[3] == "Title 3\n\nFish & chips, 3 cheap\n\nSecond bold\n\none\n\ntwo"
    assert got[20] == got[21] == ""
    assert got[22] == "deep" and got[23] == "no article here" and got[24] == "cut & of\n\nf"


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><article>{}</article><div class="sidebar">Menu</div></body>',
    '<body class="sidebar"><div>{}</div><nav>Menu</nav></body>',
    '<head><title>T</title><body><div class="no-comments"><article class="post sponsored">{}</article></div>',
    '<div class="with-banner"><div class="banner">Buy</div>{}</div><div class="share">Share</div>',
    '<div class="layout-sidebar-left">{}<div class="comments"><p>Reader says a lot more than the article does, and then some</p></div></div>',
    '<form id="page"><div class="header">Site</div><main class="header-fixed"><div class="content-header-fixed"><article>{}</article></div></main></form>',
    '<div class="banner"><article>{}</article><div class="comments"><article class="comment">Reader says</article></div></div>',
    '<div>{}</div><aside><article>Teaser</article></aside><div class="comments-area">Reader says</div>'])
def test_containers_named_after_their_asides_keep_the_article(page):
    assert html.main_text(page.format("<h1>Title</h1><p>The text of the article"), None) == "Title\n\nThe text of the article"


@pytest.mark.parametrize("page", [
    '<div class="top">My site</div><div id="post-{0}"><h1>Title {0}</h1><p>Text {0} of the article</p></div><div class="author">By writer {0}</div>',
    '<div class="top">My site</div><div class="content"><h1>Title {0}</h1><div class="text"><p>Text {0} of the article</p></div></div>',
    '<div class="top">My site</div><div id="a{0}" class="a{0} post"><div><h2>Title {0}</h2></div><section><p>Text {0} of the article</p></section></div>'])
def test_hosts_without_article_elements_keep_headline_and_text(spark, page):
    page = page.replace("of the article", "of the article, " + "which says much more than its headline does, " * 20)
    rows = [(i, f"http://a.org/{i}", f"<html><body>{page.format(i)}</body></html>") for i in range(10)]
    for r in html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text.startswith(f"Title {r.page_id}\n\nText {r.page_id} of the article") and "writer" not in r.text


def test_asides_are_left_out_at_any_depth():
    page = "<div>" * 500 + "<p>Text</p><aside><div><p>Beside</p></div></aside><p>More</p>" + "</div>" * 500 + "<p>End</p>"
    assert html.main_text(page, None) == "Text\n\nMore\n\nEnd"


def test_wrapper_has_slots_and_optional_parts():
    wrapper = html.parse("<div><p>Always</p><p>one</p></div>")
    html.align(wrapper, html.parse("<div><p>Always</p><p>two</p><p>more</p><hr></div>"))
    assert html.expression(wrapper) == "<#page><div><p>Always</p>(<p>#</p>)+(<hr></hr>)?</div></#page>"


def test_rules_and_url_parts(spark):
    rows = [(1, "HTTP://A.Example.ORG/es/x?q#f"), (2, "http://example.org/en/12"), (3, "http://x.com/fr/"), (4, "http://x.com/de/1"),
            (5, None), (6, "no-url"), (7, "http://org?x"), (8, "http://myorg/")]
    pages = spark.createDataFrame([(i, u, "") for i, u in rows], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(pages, urls.RULES).collect()}
    assert got == {1: ("a.example.org", "/es/x", "example.org/es/"), 2: ("example.org", "/en/12", "example.org/en/1"),
                   3: ("x.com", "/fr/", "com/fr/"), 4: ("x.com", "/de/1", "com/de/"), 5: ("", "", None), 6: ("", "", None),
                   7: ("org", "", None), 8: ("myorg", "/", None)}


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = '<a href="http://{}/">x</a>'.format
    rows = [(1, "http://good.org/", link("friend.net")), (2, "http://friend.net/", ""), (3, "http://fan.net/", link("bad.com")),
            (4, "http://bad.com/de/", ""), (5, "http://alone.net/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, urls.RULES).collect()}
    assert got == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow"}


@pytest.mark.parametrize("block_rows", [8192, 25])
def test_vector_links_match_all_pairs(spark, block_rows):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 8))
    points = [(centres[i % 12] + random.normal(size=8) * 0.25).tolist() for i in range(150)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = [*enumerate(points), (3, points[3]), *((200 + i, v) for i, v in enumerate(odd))]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=block_rows).collect()
    unit = np.array([v for _, v in rows[:151]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    ids = np.array([i for i, _ in rows[:151]])
    root = ids.copy()
    for _ in range(151):
        root = np.array([min(root[i], root[near[i]].min(initial=10**6)) for i in range(151)])
    want = sorted([(int(i), int(n), int(r)) for i, n, r in zip(ids, near.sum(1), root)] + [(200 + i, 0, 200 + i) for i in range(6)])
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == want


def test_vectors_of_each_length_are_linked(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [2.0, 0.1, 0.0]), (4, [1.0, 0.0]), (5, [3.0, 0.0]), (6, [1.0])]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 4), (5, 1, 4), (6, 0, 6)]


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html.extract_text(pages).count() == 0 and urls.judge_urls(pages, urls.RULES).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
