"""Main text of pages written for the test."""

import time

import pytest

from regionlens.llm.page_text import main_text, with_main_text

LONG = "A sentence of an article that has quite a few words in it, as articles do."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(12)) + "</ul>"


def test_marked_article():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>x="</p>";</script></head>
    <body><nav>{MENU}</nav><div class="ad">Buy {LONG}</div><article><h1>Caf&eacute; &amp;  more</h1>
    <p><b>Start<br>here.<p>{LONG}</p><p>End.</p><div class="comments"><p>{LONG}</p></div></article>
    <footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(html) == f"Café & more\nStart here.\n{LONG}\nEnd."


def test_ratios_find_the_text_of_an_unmarked_page():
    html = f"<body><div>{MENU}</div><div><p>{LONG}</p><p>Short one.</p><p>{LONG} {LONG}</p></div><div>{MENU}</div>"
    assert main_text(html) == f"{LONG}\nShort one.\n{LONG} {LONG}"


def test_odd_pages(spark):
    cases = {None: "", "": "", "plain": "plain", "<p>": "", "<p>a<p>b": "a\nb", "<script>x": "", "a &lt; b &#8364; &unknown;": "a < b € &unknown;",
             "<article>" + "<p>word</p>" * 5000: "\n".join(["word"] * 5000), "<article><nav>x</nav>y": "y"}
    pages = spark.createDataFrame([(i, h, "old") for i, h in enumerate(cases)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in with_main_text(pages).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert with_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("start, end", [
    ('<article class="post category-social">', "</article>"),
    ('<article class="related">', "</article>"),
    ('<main id="comments" class="comments-open">', "</main>"),
    ('<div class="content-sidebar-wrap"><div class="has_menu">', "</div></div>"),
])
def test_wrappers_named_after_what_stands_beside_the_text(start, end):
    aside = "".join(f'<div class="{name}"><p>{LONG}</p></div>' for name in ("sidebar left", "cookie-banner", "x social_share"))
    assert main_text(f"<body>{start}<p>{LONG}</p>{aside}<p>{LONG}</p>{end}") == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("head", [
    "<head><title>T</title>", "<head><meta charset=utf-8><link rel=x><title>T</title>\n<body>",
    "<head><noscript><img src=x></noscript><style>p{}</style><script>1</script><body class=x>",
    "<head><title>T</title></head>", "<head><title>T</title></head><body>",
])
def test_head_without_end_tag(head):
    assert main_text(f"<!DOCTYPE html><html>{head}<p>{LONG}</p>") == LONG
    assert main_text(f"<!DOCTYPE html><html>{head}{LONG}") == LONG


def test_line_breaks_part_words():
    assert main_text("<p>a<br/>b<br />c<br>d</p>") == "a b c d"


def test_forms_around_the_text_stay_and_others_go():
    search = '<form action="/s"><label>Search</label><input name=q></form>'
    for body in (f"<article><p>{LONG}</p><p>End.</p></article>", f"<div><p>{LONG}</p><p>End.</p></div>"):
        page = f'<body><form id="aspnetForm"><nav>{MENU}</nav>{body}</form></body>'
        assert main_text(page).startswith(LONG)
    assert main_text(f"<body>{search}<article><p>{LONG}</p><form><p>{LONG}</p></form></article>{search}") == LONG
    assert main_text(f"<body>{search}<p>{LONG}</p><p>{LONG}</p>") == f"{LONG}\n{LONG}"


def test_headers_of_articles_and_all_articles():
    page = f"""<body><header><h1>Site</h1></header><article><header><h1>Headline</h1></header><p>{LONG} {LONG}</p>
    <footer>Filed under x</footer></article><article><p>Short.</p></article><footer>{LONG}</footer>"""
    assert main_text(page) == f"Headline\n{LONG} {LONG}\nShort."


@pytest.mark.parametrize("name", ["comment-list", "user-comments", "ad-slot", "cookie-bar", "comments_section", "share-box"])
def test_names_with_neutral_parts(name):
    assert main_text(f'<article><p>{LONG}</p><div class="{name}"><p>{LONG}</p></div></article>') == LONG


def test_many_end_tags_without_start():
    start = time.process_time()
    assert main_text("<div>" * 20_000 + f"<p>{LONG}" + "</section>" * 20_000) == LONG
    assert time.process_time() - start < 5
