"""Main text of small made-up pages."""

from __future__ import annotations

import time

from alarmlens.llm.pages import extract_text, main_text

ARTICLE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
    '<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- x --><div class="ad">Buy a thing now</div>'
    '<article><h1>A &amp; B&nbsp;C</h1><p><b>First\n  part.<br><p>Second &lt;i&gt; <i>pa</i>rt &#233;</p><form><input>Name</form>'
    '<aside>Aside</aside><section class="comments"><p>Nice post</p></section></article><footer>&copy; 2020</footer></body></html>'
)


def test_an_article_without_its_surroundings():
    assert main_text(ARTICLE) == "A & B\xa0C\nFirst part.\nSecond <i> part é"


def test_a_page_without_article_element():
    words = "Plain words make up this rather long line of text. " * 5
    page = f'<div><a href="a">one</a></div><div id="x"><p>{words}</p><p>short</p><p>{words}</p></div><div><a>two</a> <a>three</a></div>'
    assert main_text(page) == "\n".join([words.strip(), "short", words.strip()])


def test_odd_pages(spark):
    pages = [None, "", "<p", "just text", "<article></article>", "<p>a</div></p>b", "<nav>never closed", ARTICLE.replace("</article>", "")]
    df = spark.createDataFrame([(k, None, p, "z") for k, p in enumerate(pages)], "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in extract_text(df).collect()}
    assert [rows[k].text for k in range(7)] == ["", "", "", "just text", "", "a\nb", ""]
    assert rows[7].text == main_text(ARTICLE)
    assert all(r.n_chars == len(r.text) for r in rows.values())


WORDS = "Plain words make up this rather long line of text. " * 5


def test_names_on_a_wrapper_do_not_drop_the_article():
    body = f"<p>{WORDS}</p><p>{WORDS}</p>"
    want = "\n".join([WORDS.strip()] * 2)
    aside = '<div class="sidebar">Links</div>'
    for names in ("content has-sidebar", "no-sidebar", "page sidebar", "header"):
        assert main_text(f'<div class="{names}"><article>{body}</article>{aside}</div>') == want
        assert main_text(f'<main><div class="{names}"><article>{body}</article>{aside}</div></main>') == want
        assert main_text(f'<section class="{names}">{body}{aside}</section>') == want
    comments = f'<section class="comments"><article>{WORDS * 2}</article></section>'
    assert main_text(f"<article>{body}{comments}</article>") == want
    assert main_text(f"<div>{body}</div>{comments.replace(WORDS * 2, WORDS)}") == want


def test_left_out_elements_end_without_end_tags():
    assert main_text(f'<article><p class="notice">Note<p>{WORDS}<p>{WORDS}</article>') == "\n".join([WORDS.strip()] * 2)
    assert main_text(f'<article><ul><li class="ad">Buy<li>{WORDS}</ul><p>end</article>') == f"{WORDS.strip()}\nend"
    assert main_text(f'<article><div><p class="notice">Note</div>{WORDS}</article>') == WORDS.strip()
    assert main_text(f"<html><head><title>T</title><body><p>{WORDS}") == WORDS.strip()


def test_an_introduction_beside_the_main_block_stays():
    page = f'<div><a>menu</a></div><div><h1>Title</h1><p>{WORDS}</p><div>{f"<p>{WORDS}</p>" * 8}</div></div>'
    assert main_text(page) == "\n".join(["Title", *[WORDS.strip()] * 9])


def test_left_out_elements_inside_a_line_do_not_end_it():
    assert main_text("<article><p>Hello <script>x</script>world</p><p>a<button>b</button>c</p></article>") == "Hello world\nac"
    assert main_text("<article><p>Hello <style>p{}</style><nav>x</nav>world</article>") == "Hello\nworld"


def test_ids_made_from_headings_do_not_drop_sections():
    sections = "".join(f'<section id="{name}"><h2>T</h2><p>{WORDS}</p></section>' for name in ("social-policy", "related-work"))
    comments = f'<div id="comments"><p>{WORDS}</p></div>'
    assert main_text(f"<article><p>{WORDS}</p>{sections}{comments}</article>") == "\n".join([WORDS.strip(), *["T", WORDS.strip()] * 2])


def test_what_stands_beside_an_article():
    body = f"<p>{WORDS}</p>"
    assert main_text(f'<main><h1>Title</h1><p><a href="/">Home</a></p><article>{body * 3}</article></main>') == "\n".join(["Title", *[WORDS.strip()] * 3])
    assert main_text(f"<div><article>{body * 3}</article><article>{body}<p>end</p></article></div>") == "\n".join([*[WORDS.strip()] * 4, "end"])


def test_time_grows_with_the_page_not_its_depth():
    start = time.perf_counter()
    assert main_text("<div id=x>a " * 16_000) == "\n".join(["a"] * 16_000)
    assert time.perf_counter() - start < 5
