"""All pages here are made up for the tests, apart from those of the tables."""

import html
import itertools
import re

import numpy as np
import pytest

from cropsentinel.llm import main_text

LONG = "Here stands a sentence of the article that says something about the weather. " * 4


@pytest.fixture(scope="module")
def trees(spark, data_root):
    return main_text.fit_element_trees(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


def test_articles_of_the_tables_come_back_whole(spark, data_root):
    sf = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    for row in main_text.page_main_text(spark, sf).collect():
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", pages[row.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        assert row.text.split() == " ".join(blocks).split()
        assert row.text == "\n\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


def test_parts_around_the_article_go(trees):
    page = f"""<body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies.</div>
    <div id="sidebar"><p>{LONG}</p></div><main><h1>Title &amp; more</h1><p title="a > b">First&nbsp;<i>text</i>
    here.</p><script>x("</p>")</script><div class="advertisement">Buy this now</div><p>Short.<p>{LONG}<form>Name: <input></form>
    <ul><li>one<li>two</ul></main><section class="comments"><p>{LONG}</p></section><footer>Imprint</footer>"""
    want = ["Title & more", "First text here.", "Short.", LONG.strip(), "one", "two"]
    assert main_text.extract_texts([page], trees) == ["\n\n".join(want)]


def test_chapters_named_like_other_parts_stay(trees):
    page = f"""<nav id="menu"><a href="/">Home</a></nav><article><h1>Title</h1><p>{LONG}</p><h2 id="related-work">Related work</h2>
    <p>{LONG}</p><h2 id="search">Search</h2><p data-id="sidebar">{LONG}</p><section id="social-history"><h2>Social history</h2><p>{LONG}</p>
    </section><section id="discussion"><p>{LONG}</p></section><div id="related"><h3>More</h3><a href="/1">One more page to read</a></div>
    <section id="comments"><h2>Comments</h2><p>{LONG}</p></section></article>"""
    prose = LONG.strip()
    want = ["Title", prose, "Related work", prose, "Search", prose, "Social history", prose, prose]
    assert main_text.extract_texts([page], trees) == ["\n\n".join(want)]


@pytest.mark.parametrize("tag", ["video", "audio", "canvas", "select", "svg"])
def test_elements_left_open_do_not_swallow_the_page(trees, tag):
    page = f"<article><h1>Title</h1><p>{LONG}</p><{tag}><p>{LONG}</p></article>"
    assert main_text.extract_texts([page], trees) == ["\n\n".join(["Title", LONG.strip(), LONG.strip()])]


@pytest.mark.parametrize("name", ["partner-box", "outbrain-unit", "ad-slot", "sponsoredContent"])
def test_adverts_inside_the_article_go(trees, name):
    page = f'<article><h1>Title</h1><p>{LONG}</p><div class="{name}"><p>Buy this now.</p></div><p>{LONG}</p></article>'
    assert main_text.extract_texts([page], trees) == ["\n\n".join(["Title", LONG.strip(), LONG.strip()])]


def test_pages_without_names_are_judged_by_shape(trees):
    links = "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(12))
    page = f"<div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div>"
    text = main_text.extract_texts([page], trees)[0]
    assert text.count("weather") == 8 and "Link" not in text


@pytest.mark.parametrize("name", ['class="content"', ""])
@pytest.mark.parametrize("count", [1, 3, 60])
def test_sites_without_article_tags_keep_their_text(spark, name, count):
    links = "".join(f'<tr><td><a href="/{i}">Link number {i}</a></td></tr>' for i in range(8))
    page = lambda i: f"""<table><tr><td><table>{links}</table></td><td><div {name}><h1>Title {i}</h1>
    {"".join(f"<p>{LONG}{k}</p>" for k in range(2 + i % 5))}</div></td></tr></table><div class="footer">Imprint</div>"""
    pages = spark.createDataFrame([(i, None, page(i)) for i in range(count)], "page_id long, url string, html string")
    for row in main_text.extract_main_text(pages).collect():
        paragraphs = [f"{LONG}{k}" for k in range(2 + row.page_id % 5)]
        assert row.text == "\n\n".join([f"Title {row.page_id}", *paragraphs])


@pytest.mark.parametrize("tag", ["p", "div"])
def test_one_long_paragraph_is_not_the_whole_article(tag):
    page = main_text.read_page(f"<div><{tag}>{LONG}</{tag}><{tag}>{LONG * 9}</{tag}></div><ul><li><a>Menu</a></li></ul>")
    assert main_text.density_labels(page).tolist() == [1, 1, 1, 1, 0, 0]
    cell = main_text.read_page(f"<table><tr><td>Weather today</td><td>{LONG}<br>{LONG}</td></tr></table>")
    assert main_text.density_labels(cell).tolist() == [1, 1, 1, 0, 1]


def test_formulas_and_objects_run_inside_a_line(trees):
    page = f"""<article><p>{LONG}</p><p>The area is <math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup></mrow>
    <annotation encoding="application/x-tex">a=r^2</annotation></semantics></math> as in <object data="x.svg"><param name="a">the
    drawing</object> here.</p></article>"""
    text = main_text.extract_texts([page], trees)[0]
    assert text.split("\n\n")[1] == "The area is a=r2 as in the drawing here."


def test_odd_pages(spark, trees):
    texts = [None, "", "<", "a < b", "<p", "<article><p>cut off in the mid", "<!-- <p>no</p>", "</div></p>", "<article>" * 3000 + "deep",
             '<p class="x>' * 200]
    assert main_text.extract_texts(texts, trees)[:3] == ["", "", "<"]
    pages = spark.createDataFrame([(i, None, t, 1) for i, t in enumerate(texts * 2)], "page_id long, url string, html string, text int")
    assert main_text.extract_main_text(pages).count() == 2 * len(texts)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_choice_equals_trying_all():
    rng = np.random.default_rng(3)
    for _ in range(40):
        page = main_text.Page(tag=["x"] * 8, parent=[-1, *(int(rng.integers(0, i)) for i in range(1, 8))])
        scores = rng.normal(size=8)
        ways = [w for w in itertools.product([False, True], repeat=7) if all((True, *w)[page.parent[i]] or not (True, *w)[i] for i in range(1, 8))]
        value = lambda way: sum(s for s, k in zip(scores[1:], way) if k)
        assert np.isclose(value(main_text.choose_elements(page, scores)[1:]), max(map(value, ways)))
