"""Corpus operators on pages, URLs and vectors; all rows are made up."""

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import urls, vectors, webtext


def test_article_without_its_surroundings():
    html = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
      <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>One <b>two
      three<br>four<p>Five &copy;</p><div id="comments"><p>First!</p></div></article><aside>More</aside><footer>End</footer></body></html>"""
    assert [b for _, b in webtext.text_blocks(html)] == ["Head & line", "One two three four", "Five ©"]
    assert webtext.text_blocks(None) == webtext.text_blocks("") == []


@pytest.mark.parametrize("html, want", [
    ('<article><p>One<p class="share">Share this<p>Two</p><p>Three</p></article>', ["One", "Two", "Three"]),
    ('<article><ul><li>One<li class="ad">Buy<ul><li>Now</ul><li>Two</ul><p>Three</article>', ["One", "Two", "Three"]),
    ('<article><dl><dt class="ad">Buy<dd>One</dl><table><tr><td class="ad">Buy<td>Two<tr class="ad"><td>Buy<tr><td>Three</table></article>', ["One", "Two", "Three"]),
    ('<div><article>One<div><p class="share">Share</div>Two<span class="ad">Buy</article>Three</div>', ["One", "Two", "Three"]),
    ('<body><p>One</p><b class="ad"><p>Buy</b>Two', ["One", "Two"])])
def test_skipped_elements_end_without_end_tag(html, want):
    assert [b for _, b in webtext.text_blocks(html)] == want


@pytest.mark.parametrize("page", [
    '<div class="site has-sidebar"><article><p>One</p></article></div>',
    '<div class="no-sidebar"><p>One</p></div>',
    '<form action="/x"><input name="q"><div><main><p>One</p></main></div></form>',
    '<div class="page-menu-open">Menu<article><p>One</p></article></div>',
    '<article><p>One</p></article><div class="comments"><article><p>A reader</p></article></div>',
    '<article><p>One</p><form><p>Mail</p></form></article><div class="sidebar"><article>Teaser</article></div>'])
def test_elements_around_the_article_are_not_skipped(page):
    """Made-up pages laid out in common ways."""
    blocks = webtext.text_blocks(f"<html><body>{page}</body></html>")
    assert [text for _, text in blocks if text != "Menu"] == ["One"]


def test_runs_shared_by_pages_are_boilerplate():
    shared = "all rights reserved by the makers of this site".split()
    pages = [[f"w{i}{k}" for k in range(20)] + shared for i in range(3)]
    assert [c.tolist() for c in webtext.repeated(pages)] == [[False] * 20 + [True] * 9] * 3
    assert not any(c.any() for c in webtext.repeated([pages[0]] * 5))


def test_pages_without_a_marked_article(spark):
    body = "<body><div>{} {}</div><div>all rights reserved by the makers of this site</div></body>"
    rows = [(i, "http://h.example/" + str(i), body.format("page", " ".join(f"w{i}{k}" for k in range(20)))) for i in range(4)] + [(9, None, None), (9, None, None)]
    got = {r["page_id"]: r["text"] for r in webtext.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == "" and all(got[i].startswith(f"page w{i}0") and "rights" not in got[i] for i in range(4))


@pytest.mark.parametrize("size", [5, 300])
def test_boilerplate_within_marked_articles(spark, size):
    """A made-up notice on most pages goes, a quotation on a few and copies stay."""
    notice, quote = "this made-up notice stands in most articles of the site", "what three pages quote from one made-up book is text"
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    page = lambda i: f"<article><p>{own(i)}</p>{f'<p>{notice}</p>' if i % 5 else ''}{f'<p>{quote}</p>' if i < 2 or i == size - 1 and size > 5 else ''}</article>"
    rows = [(i, f"http://h.example/{i}", page(i)) for i in range(size)]
    rows += [(1000 + i, f"http://copies.example/{i}", f"<article><p>{own(1)}</p><p>{i}</p></article>") for i in range(5)]
    got = {r["page_id"]: r["text"] for r in webtext.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows) and not any("notice" in t for t in got.values())
    assert all(got[i].startswith(own(i)) for i in range(size)) and got[0] == f"{own(0)}\n{quote}"
    assert all(got[1000 + i] == f"{own(1)}\n{i}" for i in range(5))


def test_boilerplate_of_a_large_host(spark):
    notice = "<div>this made-up notice stands on few pages of the site</div>"
    rows = [(i, f"http://h.example/{i}", f"<body><div>{' '.join(f'w{i}x{k}' for k in range(12))}</div>{notice if i % 200 == 0 else ''}</body>") for i in range(1000)]
    rows += [(2000 + i, f"http://h.example/copy{i}", "<body><div>equal pages count once however many of them a site has</div></body>") for i in range(200)]
    got = {r["page_id"]: r["text"] for r in webtext.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 1200 and not any("notice" in t for t in got.values())
    assert all(got[i].startswith(f"w{i}x0 ") for i in range(1000)) and all(got[2000 + i].startswith("equal") for i in range(200))


def test_longest_rule_decides(spark):
    rows = {"https://www.example.com/en/1": "www.example.com/en/", "https://EXAMPLE.com/en/1?q": "example.com/en/", "http://a.example.com/de/": "com/",
            "http://a.net/fr/x": "net/fr/", "http://a.net/de/x": None, "no host": None, None: None, "http://badcom/": None}
    df = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r["page_id"]: r for r in urls.judge_urls(df).collect()}
    assert [got[i]["rule"] for i in range(len(rows))] == list(rows.values())
    assert (got[1]["host"], got[1]["path"], got[5]["host"], got[5]["path"]) == ("example.com", "/en/1", "", "")
    assert {r["verdict"] for r in got.values()} == {"allow", "block"}


def test_models_read_whole_urls(spark):
    learnt = [f"http://example.com/{k}/{i}?topic={w}" for i in range(60) for k, w in (("de", "story"), ("en", "casino"))]
    asked = ["http://b.org/x?topic=story", "http://b.org/x?topic=casino", "b.org/x?topic=story", "b.org/x?topic=casino"]
    df = spark.createDataFrame(list(enumerate(asked + learnt)), "page_id long, url string")
    got = [r["score"] for r in urls.judge_urls(df).where("page_id < 4").orderBy("page_id").collect()]
    assert got[0] > got[1] and got[2] > got[3]


def test_models_count_every_url(spark):
    """Made-up URLs; more of them than a model would need."""
    learnt = [(i, f"http://example.com/{'en' if i % 3 else 'de'}/{i}") for i in range(30_000)]
    labelled = spark.createDataFrame(learnt, "id int, address string").selectExpr("address", "if(id % 3 = 0, 'allow', 'block') verdict")
    model = urls.fit(labelled)
    for kind, part in ((model.accepted, [u for i, u in learnt if i % 3 == 0]), (model.rejected, [u for i, u in learnt if i % 3])):
        want = urls.Markov.of(part)
        assert (kind.totals == want.totals).all() and (kind.kinds == want.kinds).all() and (kind.seen == want.seen).all()
    assert model.ratio(["http://example.com/de/7"])[0] > model.threshold > model.ratio(["http://example.com/en/7"])[0]


def test_models_tell_kinds_of_urls_apart():
    good, bad = ([f"{w}.example/{k}/{i}" for i in range(200)] for w, k in (("news", "story"), ("casino", "win")))
    model = urls.UrlModel(urls.Markov.of(good), urls.Markov.of(bad))
    assert model.ratio(["news.example/story/999"])[0] > 0 > model.ratio(["m.casino.example/win/5"])[0]


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 32))
    data = np.concatenate([base, base[:20] + rng.normal(size=(20, 32)) * 0.1, base[:5], np.repeat(base[:1], 200, 0) + rng.normal(size=(200, 32)) * 0.05]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [1.0])]
    got = {r["vec_id"]: r for r in vectors.near_vectors_of(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [got[i]["n_links"] for i in range(len(data))] == near.sum(1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))
    assert got[80]["component_id"] == 0 and not got[80]["kept"]


def test_links_within_a_dense_cluster(spark):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    centre, own = unit(rng.normal(size=(1, 64))), unit(rng.normal(size=(20_000, 64)))
    data = unit(0.9 ** 0.5 * centre + 0.1 ** 0.5 * own)
    data[:1000] = unit(data[1000:2000] + 0.28 * unit(rng.normal(size=(1000, 64))))
    data = data.astype(np.float32)
    table = pa.table({"rep": np.arange(len(data)), "copies": np.ones(len(data), np.int64), "embedding": pa.array(list(data), pa.list_(pa.float32()))})
    exact = unit(data.astype(float))
    want = {(i + int(a), i + int(b)) for i in range(0, len(data), 1000) for a, b in zip(*np.nonzero(np.triu(exact[i:i + 1000] @ exact[i:].T >= 0.95, 1)))}
    got = [(r["a"], r["b"]) for r in vectors.near_pairs(spark.createDataFrame(table)).collect()]
    assert len(got) == len(set(got)) and set(got) <= want
    assert len(want) > 900 and len(want - set(got)) <= len(want) / 1000


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert webtext.extract_texts(pages).count() == urls.judge_urls(pages).count() == 0
    assert vectors.near_vectors_of(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
