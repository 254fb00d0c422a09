"""Articles come out of pages whole and without what surrounds them. All pages are made up."""

import time

from hyperweave.llm.page_text import extract_text, main_text

LONG = "This sentence is part of the article, which has several of them, each with a comma. And another one follows it."


def page(article, before="", after=""):
    return f"<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body>{before}{article}{after}</body></html>"


MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News, reviews, and more.</a></li></ul></nav>"
COMMENTS = f"<div id='comments'><article class='comment'><p>{LONG} {LONG}</p></article><p>{LONG}</p><p>{LONG}</p></div>"


def test_article_element_without_its_surroundings():
    article = f"<article><header class=header><h1>Short &amp; sweet</h1></header><p><b>{LONG}<br><p>One&nbsp;more\n\t line.<p>x</article>"
    around = f"<header><h2>Site</h2><p>{LONG}</p></header>{MENU}<div class='ad'>{LONG}</div>"
    after = f"{COMMENTS}<aside><p>{LONG}</p></aside><form><p>{LONG}</p></form><footer>&copy; {LONG}</footer>"
    expected = f"Short & sweet\n{LONG}\nOne more line.\nx"
    assert main_text(page(article, around, after)) == expected
    wrapped = f"<form id=main class='page with-sidebar'>{around}{article}{after}</form>"  # some sites wrap all in a form
    assert main_text(page(wrapped)) == expected


def test_article_without_an_element_of_its_own():
    content = f"<div id=story><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><ul><li>first point<li>second <i>po</i>int</ul><p>End.</p></div>"
    links = "<div><ul>" + "<li><a href=x>Some other page of this site</a></li>" * 5 + "</ul></div>"
    got = main_text(page(content, links, f"<div class='cookie-notice'><p>{LONG}</p></div>{COMMENTS}<div>Imprint</div>"))
    assert got == f"Title\n{LONG}\n{LONG}\nfirst point\nsecond point\nEnd."


def test_scripts_comments_and_broken_markup():
    article = (
        f"<article><script>var x = '<p>no</p>';</script><!-- <p>no</p> --><p title='a > b'>{LONG}</p></span></p>"
        f"<P CLASS=x>1 < 2 &lt; 3 &#233;</P><style>no</style><p>don't<textarea>no</textarea></p><svg><text>no</text></svg>"
    )
    assert main_text(page(article)) == f"{LONG}\n1 < 2 < 3 é\ndon't"
    assert main_text(f"<article><p>{LONG}</p><p>cut off<a href='x") == f"{LONG}\ncut off"


def test_short_article_and_pages_without_one():
    assert main_text(page("<article><p>Hi.</p></article>", MENU, f"<footer>{LONG}</footer>")) == "Hi."
    assert main_text(page("", MENU, f"<footer>{LONG}</footer>")) == ""
    assert main_text(None) == main_text("") == main_text("<p>") == main_text("<script>") == ""
    assert main_text("no markup at all") == "no markup at all"


def test_long_and_deep_pages_take_time_in_proportion():
    start = time.process_time()
    assert main_text("<div>" * 100_000 + LONG) == LONG
    assert main_text("<a b='" * 100_000) == ""
    assert main_text("<" * 300_000).strip("<") == ""
    assert len(main_text(f"<article>{f'<p>{LONG}</p>' * 30_000}</article>")) == 30_000 * (len(LONG) + 1) - 1
    assert time.process_time() - start < 60


def test_columns_and_null_pages(spark):
    rows = [(1, f"<article><p>{LONG}</p></article>", "kept"), (1, None, None), (None, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, at string")
    got = extract_text(pages).collect()
    assert [(r.page_id, r.at, r.text) for r in got] == [(1, "kept", LONG), (1, None, ""), (None, "x", "")]
    assert extract_text(pages.limit(0)).count() == 0
